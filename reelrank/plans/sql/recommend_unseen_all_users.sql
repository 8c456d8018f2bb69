SELECT * FROM ranked_unseen WHERE rank <= 10
