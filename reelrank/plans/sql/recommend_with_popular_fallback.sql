WITH chart AS (
    SELECT movie_id, count(user_id) AS n_fans
    FROM listed LEFT JOIN likes USING (movie_id) GROUP BY movie_id
), cold AS (
    SELECT DISTINCT user_id FROM target_users ANTI JOIN user_vectors USING (user_id)
    WHERE user_id IS NOT NULL
)
SELECT user_id, rank, movie_id, score, n_fans, 'model' AS source
FROM ranked_unseen SEMI JOIN target_users USING (user_id) JOIN chart USING (movie_id)
WHERE rank <= 10
UNION ALL
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY n_fans DESC, movie_id)::INT AS rank,
       movie_id, NULL, n_fans, 'popular'
FROM (SELECT * FROM cold, chart) ANTI JOIN seen USING (user_id, movie_id)
QUALIFY rank <= 10
