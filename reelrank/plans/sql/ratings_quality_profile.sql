UNPIVOT (
    SELECT count(*) AS total,
           count(*) - count(user_id) AS null_user,
           count(*) - count(movie_id) AS null_movie,
           count(*) - count(rating) AS null_rating,
           count(*) - count(ts) AS null_ts,
           count(*) FILTER (rating NOT BETWEEN 0.5 AND 5) AS out_of_range,
           count(*) FILTER (rating BETWEEN 0.5 AND 5 AND rating * 2 <> floor(rating * 2))
           AS off_grid,
           (SELECT count(movie_id) FROM ratings ANTI JOIN listed USING (movie_id))
           AS unlisted_movie,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) AS repeated_row,
           count(user_id) FILTER (movie_id IS NOT NULL) - (SELECT count(*) FROM seen)
           AS repeated_pair
    FROM ratings
) ON COLUMNS(*) INTO NAME check_name VALUE n_rows
