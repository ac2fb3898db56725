SELECT * FROM cj
