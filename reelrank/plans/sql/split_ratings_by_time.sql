WITH numbered AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS n,
           row_number() OVER (PARTITION BY user_id ORDER BY ts NULLS FIRST, movie_id, rating) AS seq
    FROM valid
)
SELECT user_id, seq, movie_id, rating, ts,
       CASE WHEN seq > n - n // 5 THEN 'test' ELSE 'train' END AS subset
FROM numbered
