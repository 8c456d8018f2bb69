SELECT coalesce(genre, '(none)') AS genre, count(*) AS n_scored, count(DISTINCT user_id) AS n_users,
       avg(rating) AS mean_rating, avg(score) AS mean_score,
       sqrt(avg((score - rating) ** 2)) AS rmse
FROM scored LEFT JOIN movie_genres USING (movie_id) GROUP BY 1
