"""Explicit schemas for the stored tables. Schemas are never inferred from the files."""

RATINGS_SCHEMA = "user_id BIGINT, item_id BIGINT, rating DOUBLE"
TIMESTAMPED_RATINGS_SCHEMA = f"{RATINGS_SCHEMA}, rated_at TIMESTAMP"
RATING_QUARANTINE_SCHEMA = (
    "line_id BIGINT, file_name STRING, line STRING, reason STRING"
)
RECOMMENDATIONS_SCHEMA = (
    "user_id BIGINT, position BIGINT, item_id BIGINT, prediction DOUBLE"
)

INPUT_SCHEMAS = {
    "ratings": TIMESTAMPED_RATINGS_SCHEMA,
    "rating_lines": "line_id BIGINT, file_name STRING, line STRING",
    "movies": "item_id BIGINT, title STRING, genres STRING",
    "movie_lines": "line_id BIGINT, line STRING",
    "new_ratings": RATINGS_SCHEMA,
    "predictions": "user_id BIGINT, item_id BIGINT, prediction DOUBLE, model_name STRING",
    "user_factors": "user_id BIGINT, features ARRAY<FLOAT>",
    "item_factors": "item_id BIGINT, features ARRAY<FLOAT>",
}
