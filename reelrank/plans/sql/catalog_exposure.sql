WITH shown AS (
    SELECT movie_id, count(rank) AS n_lists, avg(rank) AS mean_rank
    FROM listed LEFT JOIN (SELECT * FROM ranked_unseen WHERE rank <= 10) USING (movie_id)
    GROUP BY movie_id
)
SELECT *, (SELECT count(*) FROM seen WHERE seen.movie_id = shown.movie_id) AS n_raters,
       sum(n_lists) OVER (ORDER BY n_lists DESC, movie_id) / nullif(sum(n_lists) OVER (), 0)
       AS cumulative_share
FROM shown
