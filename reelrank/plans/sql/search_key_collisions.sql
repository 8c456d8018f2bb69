SELECT movie_id, search_key, title,
       TRY_CAST(regexp_extract(title, '\(([0-9]{4})\) *$', 1) AS INT) AS release_year,
       count(*) OVER (PARTITION BY search_key) AS n_movies
FROM listed WHERE title IS NOT NULL QUALIFY n_movies > 1
