SELECT request_id, user_id, k, status FROM forms
