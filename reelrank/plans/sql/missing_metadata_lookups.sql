WITH slots AS (SELECT * FROM ranked SEMI JOIN target_users USING (user_id) WHERE rank <= 12)
SELECT search_key, CASE WHEN response_id IS NULL THEN 'never_fetched' ELSE 'failed' END AS reason,
       count(DISTINCT movie_id) AS n_movies, count(rank) AS n_slots
FROM listed LEFT JOIN latest_answers USING (search_key) LEFT JOIN slots USING (movie_id)
WHERE search_key IS NOT NULL AND n_hits IS NULL GROUP BY ALL
