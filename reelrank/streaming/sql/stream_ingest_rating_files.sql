SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (status = 'skipped') AS n_skipped,
       count(*) FILTER (status = 'accepted') AS n_accepted,
       count(*) FILTER (status = 'rejected') AS n_rejected,
       min(ts) FILTER (status = 'accepted') AS first_ts,
       max(ts) FILTER (status = 'accepted') AS last_ts
FROM delivered_ratings GROUP BY file_name
