SELECT movie_id, search_key, poster_url, rating_label, summary FROM cards
