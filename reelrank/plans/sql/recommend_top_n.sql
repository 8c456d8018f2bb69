SELECT user_id, rank, movie_id, score, title, genres
FROM ranked SEMI JOIN target_users USING (user_id) JOIN listed USING (movie_id)
WHERE rank <= 6
