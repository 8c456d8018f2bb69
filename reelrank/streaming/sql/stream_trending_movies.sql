WITH counts AS (
    SELECT DATE '1970-01-01' + (floor(ts / 86400) - days_back)::INT AS window_start, movie_id,
           count(DISTINCT user_id) AS n_fans
    FROM (SELECT *, unnest(range(7)) AS days_back FROM valid SEMI JOIN listed USING (movie_id))
    WHERE rating >= 4 AND ts IS NOT NULL GROUP BY ALL
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY n_fans DESC, movie_id)::INT AS rank,
       movie_id, n_fans
FROM counts QUALIFY rank <= 10
