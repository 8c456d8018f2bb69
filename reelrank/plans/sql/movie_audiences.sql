SELECT movie_id,
       row_number() OVER (PARTITION BY movie_id ORDER BY score DESC, user_id)::INT AS rank,
       user_id, score
FROM candidates QUALIFY rank <= 10
