SELECT request_id, user_id, rank, movie_id, score, title, genres, poster_url, rating_label, summary
FROM forms JOIN (SELECT * FROM ranked WHERE rank <= 12) USING (user_id) JOIN cards USING (movie_id)
WHERE status = 'ok' AND rank <= k
