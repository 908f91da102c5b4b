SELECT * FROM hol
