SELECT (SELECT count(*) FROM ratings) - count(*) AS n_invalid,
       count(score) AS n_scored, count(*) - count(score) AS n_dropped,
       count(*) FILTER (cold_user) AS n_cold_user, count(*) FILTER (cold_movie) AS n_cold_movie,
       sqrt(avg((score - rating) ** 2)) AS rmse, avg(abs(score - rating)) AS mae
FROM predicted
