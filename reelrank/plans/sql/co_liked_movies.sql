WITH fans AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS n_fans FROM likes
), pairs AS (
    SELECT a.movie_id, b.movie_id AS other_id, count(*) AS n_common,
           n_common / (a.n_fans + b.n_fans - n_common) AS jaccard
    FROM fans a JOIN fans b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.n_fans, b.n_fans HAVING n_common >= 2
)
SELECT movie_id,
       row_number() OVER (PARTITION BY movie_id ORDER BY jaccard DESC, other_id)::INT AS rank,
       other_id, n_common, jaccard
FROM pairs QUALIFY rank <= 10
