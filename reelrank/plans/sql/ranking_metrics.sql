WITH relevant AS (
    SELECT DISTINCT user_id, movie_id FROM valid
    SEMI JOIN user_vectors USING (user_id) ANTI JOIN seen_before_model USING (user_id, movie_id)
    WHERE rating >= 4 AND ts >= 1672531200
), per_user AS (
    SELECT user_id, count(*) AS n_relevant, count(rank) AS n_hits,
           coalesce(sum(1 / log2(rank + 1)), 0) AS gain, min(rank) AS first_hit
    FROM relevant LEFT JOIN lists_when_saved USING (user_id, movie_id) GROUP BY user_id
)
SELECT user_id, n_relevant, n_hits, n_hits / 10 AS precision_at_10,
       n_hits / n_relevant AS recall_at_10,
       gain / list_sum([1 / log2(place + 2) FOR place IN range(least(10, n_relevant))])
       AS ndcg_at_10,
       coalesce(1 / first_hit, 0) AS reciprocal_rank
FROM per_user
