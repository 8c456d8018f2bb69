SELECT * EXCLUDE (line_no) FROM delivered_movies
