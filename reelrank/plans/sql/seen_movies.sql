SELECT * FROM seen SEMI JOIN target_users USING (user_id)
