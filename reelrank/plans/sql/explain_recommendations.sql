WITH lists AS (
    SELECT * FROM ranked_unseen SEMI JOIN target_users USING (user_id) WHERE rank <= 10
), members AS (
    SELECT * FROM movie_vectors SEMI JOIN listed USING (movie_id) WHERE y_length > 0
), reasons AS (
    SELECT user_id, a.movie_id, b.movie_id AS because_id,
           list_dot_product(a.y, b.y) / (a.y_length * b.y_length) AS similarity
    FROM (SELECT * FROM lists JOIN members USING (movie_id)) a
    JOIN (SELECT * FROM likes JOIN members USING (movie_id)) b USING (user_id)
    QUALIFY row_number() OVER (
        PARTITION BY user_id, a.movie_id ORDER BY round(similarity, 9) DESC, because_id) = 1
)
SELECT * FROM lists LEFT JOIN reasons USING (user_id, movie_id)
