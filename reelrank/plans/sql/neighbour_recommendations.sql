WITH votes AS (
    SELECT near.user_id, movie_id, count(*) AS n_neighbours
    FROM ranked_neighbours AS near JOIN likes ON likes.user_id = neighbour_id
    WHERE rank <= 50 GROUP BY ALL
)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id)::INT AS rank,
       movie_id, score, n_neighbours
FROM candidates JOIN votes USING (user_id, movie_id) QUALIFY rank <= 10
