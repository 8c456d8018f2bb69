SELECT floor(2 * score)::BIGINT AS half_stars, count(*) AS n_ratings,
       count(*) / (SELECT count(*) FROM scored) AS share, avg(score) AS mean_score,
       avg(rating) AS mean_rating, avg((rating >= 4)::INT) AS liked_share
FROM scored GROUP BY 1
