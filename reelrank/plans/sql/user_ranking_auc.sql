WITH levels AS (
    SELECT user_id, score, count(*) FILTER (rating >= 4) AS liked,
           count(*) FILTER (rating < 4) AS other
    FROM scored GROUP BY ALL
), contests AS (
    SELECT user_id, sum(a.liked * b.other * (sign(a.score - b.score) + 1) / 2) AS wins
    FROM levels a JOIN levels b USING (user_id) WHERE a.liked > 0 AND b.other > 0 GROUP BY user_id
)
SELECT user_id, sum(liked)::BIGINT AS n_liked, sum(other)::BIGINT AS n_other,
       any_value(wins) / (n_liked * n_other) AS auc
FROM levels LEFT JOIN contests USING (user_id) GROUP BY user_id
