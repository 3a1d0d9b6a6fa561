"""DuckDB reference queries for the first run of each table maintenance job."""

from reelrank.plans.shared_sql import (
    PARSED_RATINGS_CTES,
    SPLIT_RATINGS_CTE,
    PARSED_CATALOG_CTE,
    VALID_RATINGS_CTE,
    VALID_NEW_RATINGS_CTE,
    UTC_TIME,
)

APPEND_RATINGS = f"""
WITH {VALID_RATINGS_CTE}, {SPLIT_RATINGS_CTE}, {VALID_NEW_RATINGS_CTE}
SELECT user_id, item_id, rating FROM labelled WHERE split = 'train'
UNION ALL SELECT user_id, item_id, rating FROM signed_up
"""

UPSERT_RATINGS = f"""
WITH {VALID_RATINGS_CTE}, {PARSED_RATINGS_CTES},
offers AS (
    SELECT user_id, item_id, rating, rated_at, true AS is_stored FROM rated
    UNION ALL SELECT user_id, item_id, rating, rated_at, false FROM delivered)
SELECT user_id, item_id, rating, rated_at,
       CASE WHEN is_stored THEN 'kept'
            WHEN bool_or(is_stored) OVER (PARTITION BY user_id, item_id) THEN 'updated'
            ELSE 'inserted' END AS action
FROM offers
QUALIFY row_number() OVER (
    PARTITION BY user_id, item_id ORDER BY rated_at DESC NULLS LAST, rating DESC, is_stored DESC) = 1
"""

MERGE_CATALOG = f"""
WITH {PARSED_CATALOG_CTE},
standing AS (FROM listed QUALIFY line_id = max(line_id) OVER (PARTITION BY item_id))
SELECT coalesce(m.item_id, s.item_id) AS item_id, coalesce(s.title, m.title) AS title,
       CASE WHEN m.item_id IS NULL THEN 'inserted'
            WHEN s.item_id IS NULL THEN 'retained'
            WHEN s.title = m.title THEN 'unchanged'
            ELSE 'updated' END AS action
FROM movies m FULL JOIN standing s ON m.item_id = s.item_id
"""

REFRESH_ITEM_STATS = f"""
WITH {VALID_RATINGS_CTE}, {PARSED_RATINGS_CTES}
SELECT item_id, count(*) AS n_ratings, avg(rating) AS avg_rating, count(*) FILTER (added) AS n_added
FROM (SELECT item_id, rating, false AS added FROM rated UNION ALL SELECT item_id, rating, true FROM delivered)
GROUP BY item_id
"""

ERASE_USERS = f"""
SELECT user_id, count(*) AS n_ratings,
       (SELECT count(*) FROM predictions p WHERE p.user_id = r.user_id) AS n_predictions,
       (SELECT count(*) FROM user_factors f WHERE f.user_id = r.user_id) AS n_vectors
FROM ratings r WHERE user_id IS NOT NULL GROUP BY user_id HAVING max({UTC_TIME}) < TIMESTAMP '2021-01-01'
"""
