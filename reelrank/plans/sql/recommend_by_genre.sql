SELECT user_id, genre,
       row_number() OVER (PARTITION BY user_id, genre ORDER BY score DESC, movie_id)::INT AS rank,
       movie_id, score
FROM candidates SEMI JOIN target_users USING (user_id) JOIN movie_genres USING (movie_id)
QUALIFY rank <= 6
