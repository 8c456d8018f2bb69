SELECT DATE '1970-01-01' + floor(epoch(requested_at) / 86400)::INT AS day,
       CASE WHEN status <> 'ok' THEN status
            WHEN x IS NULL THEN 'unknown_user' ELSE 'served' END AS outcome,
       count(*) AS n_requests, count(DISTINCT user_id) AS n_users
FROM forms LEFT JOIN user_vectors USING (user_id) GROUP BY ALL
