"""DuckDB reference queries for the ingest jobs."""

from reelrank.plans.shared_sql import (
    PARSED_RATINGS_CTES,
    PARSED_CATALOG_CTE,
    VALID_RATINGS_CTE,
)

LOAD_RATINGS = f"WITH {PARSED_RATINGS_CTES} SELECT line_id, user_id, item_id, rating FROM delivered"

LOAD_ITEMS = f"WITH {PARSED_CATALOG_CTE} SELECT line_id, item_id, title FROM listed"

NEW_USER_RATINGS = """
WITH checked AS (
    SELECT user_id, item_id, coalesce(rating BETWEEN 1 AND 5, false) AS on_scale,
           coalesce(item_id IN (SELECT item_id FROM movies), false) AS known
    FROM new_ratings WHERE user_id IS NOT NULL),
users AS (
    SELECT user_id, count(*) AS n_rows, count(*) FILTER (NOT on_scale) AS n_bad_ratings,
           count(*) FILTER (NOT known) AS n_unknown_items,
           count(DISTINCT item_id) FILTER (on_scale AND known) AS n_items,
           user_id IN (SELECT user_id FROM ratings WHERE user_id IS NOT NULL) AS id_taken
    FROM checked GROUP BY user_id)
SELECT *, n_items >= 10 AND NOT id_taken AS ready FROM users
"""

VALIDATE_RATING_FILES = f"""
WITH {PARSED_RATINGS_CTES}
SELECT file_name,
       CASE WHEN trim(line, ' ' || chr(9)) = '' THEN 'blank'
            WHEN len(fields) < 3 THEN 'too_few_fields'
            WHEN user_id IS NULL THEN 'bad_user_id'
            WHEN item_id IS NULL THEN 'bad_item_id'
            WHEN rating IS NULL OR NOT isfinite(rating) THEN 'bad_rating'
            WHEN rating < 0.5 OR rating > 5 THEN 'off_scale'
            ELSE 'ok' END AS verdict,
       count(*) AS n_lines, min(line_id) AS first_line_id
FROM rating_fields GROUP BY ALL
"""

AUDIT_RATINGS = f"""
WITH {VALID_RATINGS_CTE},
pairs AS (SELECT user_id, item_id, count(DISTINCT rating) AS n_values FROM rated GROUP BY ALL),
sizes AS (
    SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items, count(*) AS n_pairs FROM pairs)
SELECT (SELECT count(*) FROM ratings) AS n_rows,
       (SELECT count(*) FROM ratings) - (SELECT count(*) FROM rated) AS n_unusable,
       n_users, n_items, n_pairs, n_pairs / nullif(n_users * n_items, 0) AS density,
       (SELECT count(*) FROM rated) - (SELECT count(*) FROM (SELECT DISTINCT * FROM rated)) AS n_repeats,
       (SELECT count(*) FROM pairs WHERE n_values > 1) AS n_conflicting_pairs,
       (SELECT count(*) FROM rated WHERE rating < 0.5 OR rating > 5) AS n_off_scale,
       (SELECT count(*) FROM rated ANTI JOIN movies USING (item_id)) AS n_uncatalogued,
       (SELECT count(*) FROM movies ANTI JOIN rated USING (item_id)) AS n_unrated_items
FROM sizes
"""
