WITH members AS (
    SELECT * FROM movie_vectors JOIN listed USING (movie_id) WHERE y_length > 0
), pairs AS (
    SELECT a.movie_id, b.movie_id AS similar_id,
           list_dot_product(a.y, b.y) / (a.y_length * b.y_length) AS similarity
    FROM members a, members b WHERE a.movie_id <> b.movie_id
), closest AS (
    SELECT *, row_number() OVER (
        PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, similar_id)::INT AS rank
    FROM pairs QUALIFY rank <= 10
)
SELECT closest.movie_id, rank, similar_id, similarity, title AS similar_title
FROM closest JOIN listed ON listed.movie_id = similar_id
