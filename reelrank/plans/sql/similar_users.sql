SELECT * FROM ranked_neighbours WHERE rank <= 10
