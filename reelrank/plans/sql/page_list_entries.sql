SELECT * FROM ranked WHERE rank <= 12
