SELECT response_id, search_key,
       CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_body'
            WHEN n_hits IS NULL THEN 'no_results'
            WHEN n_hits = 0 THEN 'no_hits' ELSE 'hit' END AS outcome,
       n_hits, poster_path, vote_average, overview
FROM answers
