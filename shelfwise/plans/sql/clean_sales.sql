SELECT * FROM s
