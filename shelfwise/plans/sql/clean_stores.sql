SELECT * FROM st
