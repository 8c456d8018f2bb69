SELECT DATE '1970-01-01' + floor(ts / 86400)::INT AS day,
       count(score) AS n_scored, count(*) - count(score) AS n_dropped,
       avg(score - rating) AS mean_error, sqrt(avg((score - rating) ** 2)) AS rmse
FROM predicted WHERE ts IS NOT NULL GROUP BY day
