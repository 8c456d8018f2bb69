WITH counts AS (
    SELECT search_key, count(*) AS n_responses, count(*) FILTER (n_hits > 0) AS n_good
    FROM answers GROUP BY search_key
), latest_good AS (
    SELECT search_key, response_id, poster_path, vote_average, overview
    FROM answers WHERE n_hits > 0
    QUALIFY row_number() OVER (
        PARTITION BY search_key ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT * FROM counts LEFT JOIN latest_good USING (search_key)
