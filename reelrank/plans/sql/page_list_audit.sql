WITH entries AS (
    SELECT user_id, rank,
           CASE WHEN listed.movie_id IS NULL THEN 'unlisted'
                WHEN seen.movie_id IS NULL THEN 'fresh' ELSE 'seen' END AS kind
    FROM ranked LEFT JOIN listed USING (movie_id) LEFT JOIN seen USING (user_id, movie_id)
    WHERE rank <= 6
)
SELECT user_id, count(*) FILTER (kind = 'unlisted') AS n_unlisted,
       count(*) FILTER (kind = 'seen') AS n_seen, count(*) FILTER (kind = 'fresh') AS n_fresh,
       min(rank) FILTER (kind = 'fresh') AS first_fresh_rank
FROM user_vectors LEFT JOIN entries USING (user_id) GROUP BY user_id
