WITH saved AS (
    SELECT line ->> 'uid' AS uid, (line ->> 'rank')::INT AS model_rank,
           floor((line ->> 'timestamp')::BIGINT / 1000)::BIGINT AS saved_ts
    FROM model_metadata
), newer AS (
    SELECT * FROM valid WHERE ts >= (SELECT saved_ts FROM saved)
)
SELECT *,
       (SELECT count(*) FROM newer) AS n_newer_ratings,
       (SELECT count(*) FROM user_factors) AS n_user_vectors,
       (SELECT count(*) FROM movie_factors) AS n_movie_vectors,
       (SELECT count(DISTINCT user_id) FROM valid ANTI JOIN user_vectors USING (user_id))
       AS n_cold_users,
       (SELECT count(DISTINCT user_id) FROM newer SEMI JOIN user_vectors USING (user_id))
       AS n_stale_users,
       (SELECT count(*) FROM listed ANTI JOIN movie_vectors USING (movie_id)) AS n_cold_movies,
       (SELECT count(*) FROM movie_vectors ANTI JOIN listed USING (movie_id)) AS n_unlisted_movies
FROM saved
