SELECT movie_id, listed.movie_id IS NOT NULL AS in_catalog, title,
       count(rating) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating,
       stddev_pop(rating) AS stddev_rating, min(ts) AS first_ts, max(ts) AS last_ts
FROM listed FULL JOIN valid USING (movie_id) GROUP BY ALL
