"""Explicit schemas for the input tables, so that reads skip schema inference."""

RATINGS = "user_id bigint, movie_id bigint, rating double, ts bigint"
MOVIES = "movie_id bigint, title string, genres string"
USERS = "user_id bigint"
LINES = "file_name string, line_no bigint, line string"
VECTORS = "id bigint, features array<float>"
MODEL_METADATA = "line string"
REQUESTS = "request_id bigint, requested_at timestamp, user_text string, k int"
RESPONSES = "response_id bigint, search_key string, fetched_at timestamp, body string"
SERVICE_REPLIES = "search_key string, attempt bigint, status int, body string"
LIVE_RATINGS = f"{RATINGS}, received_at timestamp"

BY_TABLE = {
    "ratings": RATINGS,
    "movies": MOVIES,
    "target_users": USERS,
    "rating_lines": LINES,
    "movie_lines": LINES,
    "user_factors": VECTORS,
    "movie_factors": VECTORS,
    "model_metadata": MODEL_METADATA,
    "rec_requests": REQUESTS,
    "search_responses": RESPONSES,
    "search_service": SERVICE_REPLIES,
    "live_ratings": LIVE_RATINGS,
}
