WITH incoming AS (
    SELECT * FROM delivered_movies
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT movie_id, incoming.title, incoming.genres,
       CASE WHEN listed.movie_id IS NULL THEN 'inserted'
            WHEN incoming.title IS DISTINCT FROM listed.title
              OR incoming.genres IS DISTINCT FROM listed.genres THEN 'updated'
            ELSE 'kept' END AS change
FROM incoming LEFT JOIN listed USING (movie_id)
UNION ALL
SELECT movie_id, title, genres, 'kept' FROM listed ANTI JOIN incoming USING (movie_id)
