SELECT user_id,
       coalesce(list({'movie_id': movie_id, 'score': score} ORDER BY rank)
                FILTER (movie_id IS NOT NULL), []) AS recommendations
FROM user_vectors LEFT JOIN (SELECT * FROM ranked WHERE rank <= 12) USING (user_id)
GROUP BY user_id
