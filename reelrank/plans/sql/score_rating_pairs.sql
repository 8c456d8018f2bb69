SELECT ratings.*, list_dot_product(x, y) AS score
FROM ratings JOIN user_vectors USING (user_id) JOIN movie_vectors USING (movie_id)
