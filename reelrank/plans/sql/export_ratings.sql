SELECT * FROM ratings
