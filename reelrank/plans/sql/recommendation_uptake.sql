WITH suggestions AS (
    SELECT request_id, epoch_us(requested_at) AS shown_at, user_id, rank, movie_id
    FROM forms JOIN (SELECT * FROM ranked WHERE rank <= 12) USING (user_id)
    SEMI JOIN listed USING (movie_id)
    WHERE status = 'ok' AND rank <= k
), credits AS (
    SELECT request_id, rank, rating
    FROM (SELECT *, row_number() OVER () AS row_id FROM live_ratings WHERE rating BETWEEN 0.5 AND 5)
    JOIN suggestions USING (user_id, movie_id)
    WHERE epoch_us(received_at) - shown_at BETWEEN 0 AND 168 * 3600000000 - 1
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY shown_at DESC, request_id DESC) = 1
)
SELECT make_timestamp(shown_at)::DATE AS day, rank,
       count(DISTINCT request_id) AS n_shown,
       count(DISTINCT request_id) FILTER (rating IS NOT NULL) AS n_rated,
       count(DISTINCT request_id) FILTER (rating >= 4) AS n_liked,
       avg(rating) AS mean_rating
FROM suggestions LEFT JOIN credits USING (request_id, rank)
GROUP BY ALL
