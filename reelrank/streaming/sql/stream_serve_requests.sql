SELECT request_id, user_id, rank, movie_id, score, title
FROM forms
JOIN (SELECT * FROM ranked_unseen WHERE rank <= 12) USING (user_id) JOIN listed USING (movie_id)
WHERE status = 'ok' AND rank <= k
