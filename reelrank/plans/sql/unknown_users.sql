SELECT user_id, count(*) AS n_requests,
       (SELECT count(*) FROM ratings WHERE ratings.user_id = forms.user_id) AS n_ratings
FROM forms ANTI JOIN user_vectors USING (user_id)
WHERE user_id IS NOT NULL GROUP BY user_id
