SELECT ratings.*, title, genres
FROM ratings SEMI JOIN target_users USING (user_id) LEFT JOIN listed USING (movie_id)
