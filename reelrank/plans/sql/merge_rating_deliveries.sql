WITH votes AS (
    SELECT user_id, movie_id, rating, ts, true AS was_stored FROM valid
    UNION ALL
    SELECT user_id, movie_id, rating, ts, false FROM delivered_ratings WHERE status = 'accepted'
)
SELECT user_id, movie_id, rating, ts,
       CASE WHEN was_stored THEN 'kept'
            WHEN bool_or(was_stored) OVER (PARTITION BY user_id, movie_id) THEN 'updated'
            ELSE 'inserted' END AS change
FROM votes
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, rating DESC, was_stored DESC) = 1
