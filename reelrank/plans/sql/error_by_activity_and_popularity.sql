WITH banded AS (
    SELECT *,
           (10 ** floor(log10(count(*) OVER (PARTITION BY user_id) + 0.5)))::BIGINT AS user_band,
           (10 ** floor(log10(count(*) OVER (PARTITION BY movie_id) + 0.5)))::BIGINT AS movie_band
    FROM predicted
)
SELECT user_band, movie_band, count(score) AS n_scored, count(*) - count(score) AS n_dropped,
       avg(score - rating) AS mean_error, sqrt(avg((score - rating) ** 2)) AS rmse
FROM banded GROUP BY ALL
