WITH earlier AS (
    SELECT * FROM valid WHERE ts IS NULL OR ts < 1672531200
), tests AS (
    SELECT rating, score AS model, global_mean,
           coalesce(by_user, global_mean) AS user_mean,
           coalesce(by_movie, global_mean) AS movie_mean
    FROM (SELECT *, (SELECT coalesce(avg(rating), 0) FROM earlier) AS global_mean FROM scored)
    LEFT JOIN (SELECT user_id, avg(rating) AS by_user FROM earlier GROUP BY 1) USING (user_id)
    LEFT JOIN (SELECT movie_id, avg(rating) AS by_movie FROM earlier GROUP BY 1) USING (movie_id)
    WHERE ts >= 1672531200
), errors AS (
    SELECT predictor, guess - rating AS miss
    FROM tests UNPIVOT (guess FOR predictor IN (model, global_mean, user_mean, movie_mean))
)
SELECT predictor, count(miss) AS n_test, sqrt(avg(miss ** 2)) AS rmse, avg(abs(miss)) AS mae
FROM (SELECT unnest(['model', 'global_mean', 'user_mean', 'movie_mean']) AS predictor)
LEFT JOIN errors USING (predictor) GROUP BY predictor
