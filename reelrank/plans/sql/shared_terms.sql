-- Terms that the other definitions build on.
WITH valid AS (
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5
), seen AS (
    SELECT DISTINCT user_id, movie_id FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
), seen_before_model AS (
    SELECT DISTINCT user_id, movie_id FROM ratings WHERE ts IS NULL OR ts < 1672531200
), likes AS (
    SELECT DISTINCT user_id, movie_id FROM valid WHERE rating >= 4
), listed AS (
    SELECT DISTINCT movie_id, title, genres, string_split(title, ' (')[1] AS search_key FROM movies
), movie_genres AS (
    SELECT DISTINCT * FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
    WHERE genre <> ''
), user_vectors AS (
    SELECT id AS user_id, features::DOUBLE[] AS x, sqrt(list_dot_product(x, x)) AS x_length
    FROM user_factors
), movie_vectors AS (
    SELECT id AS movie_id, features::DOUBLE[] AS y, sqrt(list_dot_product(y, y)) AS y_length
    FROM movie_factors
), predicted AS (
    SELECT valid.*, list_dot_product(x, y) AS score, x IS NULL AS cold_user, y IS NULL AS cold_movie
    FROM valid LEFT JOIN user_vectors USING (user_id) LEFT JOIN movie_vectors USING (movie_id)
), scored AS (
    SELECT * FROM predicted WHERE score IS NOT NULL
), all_scores AS NOT MATERIALIZED (
    SELECT user_id, movie_id, list_dot_product(x, y) AS score FROM user_vectors, movie_vectors
), ranked AS (
    SELECT user_id,
           row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id)::INT AS rank,
           movie_id, score
    FROM all_scores
), candidates AS NOT MATERIALIZED (
    SELECT * FROM all_scores
    SEMI JOIN listed USING (movie_id) ANTI JOIN seen USING (user_id, movie_id)
), ranked_unseen AS (
    SELECT user_id,
           row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id)::INT AS rank,
           movie_id, score
    FROM candidates
), lists_when_saved AS (
    SELECT user_id, movie_id,
           row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id)::INT AS rank
    FROM all_scores
    SEMI JOIN listed USING (movie_id) ANTI JOIN seen_before_model USING (user_id, movie_id)
    QUALIFY rank <= 10
), ranked_neighbours AS (
    SELECT user_id,
           row_number() OVER (
               PARTITION BY user_id ORDER BY round(similarity, 9) DESC, neighbour_id)::INT AS rank,
           neighbour_id, similarity
    FROM (
        SELECT a.user_id, b.user_id AS neighbour_id,
               list_dot_product(a.x, b.x) / (a.x_length * b.x_length) AS similarity
        FROM user_vectors a, user_vectors b
        WHERE a.user_id IN (SELECT user_id FROM target_users)
          AND a.user_id <> b.user_id AND a.x_length > 0 AND b.x_length > 0
    )
), forms AS (
    SELECT *,
           CASE WHEN user_id IS NULL THEN 'bad_user_id'
                WHEN k NOT BETWEEN 4 AND 12 THEN 'bad_k' ELSE 'ok' END AS status
    FROM (
        SELECT DISTINCT request_id, requested_at, coalesce(k, 6) AS k,
               TRY_CAST(regexp_extract(user_text, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS user_id
        FROM rec_requests
    )
), answers AS (
    SELECT response_id, search_key, fetched_at,
           CASE WHEN json_valid(body) THEN body::JSON END AS document,
           CASE WHEN json_type(document, '$.results') = 'ARRAY'
                THEN json_array_length(document, '$.results')::INT END AS n_hits,
           document ->> '$.results[0].poster_path' AS poster_path,
           (document ->> '$.results[0].vote_average')::DOUBLE AS vote_average,
           document ->> '$.results[0].overview' AS overview
    FROM search_responses
), latest_answers AS (
    SELECT * FROM answers
    QUALIFY row_number() OVER (
        PARTITION BY search_key ORDER BY fetched_at DESC, response_id DESC) = 1
), cards AS (
    SELECT listed.*,
           CASE WHEN poster_path <> '' THEN 'https://img.example/w500' || poster_path
                ELSE 'https://img.example/none' END AS poster_url,
           CASE WHEN n_hits > 0 THEN '⭐ ' || coalesce(vote_average::VARCHAR, 'N/A')
                ELSE 'N/A' END AS rating_label,
           CASE WHEN length(overview) > 120 THEN substring(overview, 1, 120) || '...'
                WHEN overview IS NOT NULL THEN overview
                WHEN n_hits > 0 AND NOT json_exists(document, '$.results[0].overview')
                THEN 'Sin descripción.'
                ELSE 'Sin descripción disponible.' END AS summary
    FROM listed LEFT JOIN latest_answers USING (search_key)
), rating_fields AS (
    SELECT file_name, line,
           [regexp_replace(field, '^"(.*)"$', '\1') FOR field IN string_split(line, ',')] AS f
    FROM rating_lines
), delivered_ratings AS (
    SELECT file_name,
           TRY_CAST(regexp_extract(f[1], '^[0-9]+$') AS BIGINT) AS user_id,
           TRY_CAST(regexp_extract(f[2], '^[0-9]+$') AS BIGINT) AS movie_id,
           TRY_CAST(regexp_extract(f[3], '^[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS rating,
           TRY_CAST(regexp_extract(f[4], '^[0-9]+$') AS BIGINT) AS ts,
           CASE WHEN line IN ('', 'userId,movieId,rating,timestamp') THEN 'skipped'
                WHEN len(f) = 4 AND user_id IS NOT NULL AND movie_id IS NOT NULL
                 AND rating BETWEEN 0.5 AND 5 AND (ts IS NOT NULL OR f[4] = '') THEN 'accepted'
                ELSE 'rejected' END AS status
    FROM rating_fields
), movie_fields AS (
    SELECT file_name, line_no,
           [nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"')
                        ELSE field END, '')
            FOR field IN [regexp_extract(line, pattern, 1), regexp_extract(line, pattern, 2),
                          regexp_extract(line, pattern, 3)]] AS f
    FROM (SELECT *, replace('^F,F,F$', 'F', '([^,"]*|"(?:[^"]|"")*")') AS pattern FROM movie_lines)
), delivered_movies AS (
    SELECT file_name, line_no, TRY_CAST(regexp_extract(f[1], '^[0-9]+$') AS BIGINT) AS movie_id,
           f[2] AS title, f[3] AS genres
    FROM movie_fields WHERE movie_id IS NOT NULL
)
