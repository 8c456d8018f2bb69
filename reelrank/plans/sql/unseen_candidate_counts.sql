WITH everyone AS (
    SELECT user_id FROM ratings WHERE user_id IS NOT NULL UNION SELECT id FROM user_factors
), unseen AS (
    SELECT * FROM (SELECT user_id, movie_id FROM everyone, listed)
    ANTI JOIN seen USING (user_id, movie_id)
)
SELECT user_id,
       (SELECT count(*) FROM seen WHERE user_id = everyone.user_id) AS n_seen,
       (SELECT count(*) FROM unseen WHERE user_id = everyone.user_id) AS n_unseen,
       (SELECT count(*) FROM candidates WHERE user_id = everyone.user_id) AS n_scorable
FROM everyone
