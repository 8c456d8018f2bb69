SELECT * EXCLUDE (status) FROM delivered_ratings WHERE status = 'accepted'
