"""DuckDB SQL equivalents of the streaming jobs' final output tables."""

from reelrank.plans.shared_sql import (
    CHART_CTE,
    PARSED_RATINGS_CTES,
    VALID_RATINGS_CTE,
    ITEM_STATS_CTE,
    UTC_TIME,
    VECTOR_CTES,
)

STREAM_LOAD_RATINGS = f"WITH {PARSED_RATINGS_CTES} SELECT DISTINCT user_id, item_id, rating, rated_at FROM delivered"

STREAM_TOP_RATED_ITEMS = f"WITH {VALID_RATINGS_CTE}, {ITEM_STATS_CTE}, {CHART_CTE} SELECT * FROM chart WHERE position <= 20"

STREAM_WEEKLY_CHART = f"""
WITH {VALID_RATINGS_CTE},
weekly AS (
    SELECT date_trunc('week', {UTC_TIME})::DATE AS week_start, item_id, count(*) AS n_ratings,
           avg(rating) AS avg_rating
    FROM rated WHERE rated_at IS NOT NULL GROUP BY ALL)
SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY n_ratings DESC, item_id) AS position,
       item_id, n_ratings, avg_rating
FROM weekly QUALIFY position <= 20
"""

STREAM_CURRENT_ITEM_STATS = f"""
WITH {VALID_RATINGS_CTE},
standing AS (
    FROM rated
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1)
SELECT item_id, count(*) AS n_users, avg(rating) AS avg_rating FROM standing GROUP BY item_id
"""

STREAM_MODEL_ERROR = f"""
WITH {VALID_RATINGS_CTE}, {VECTOR_CTES},
scored AS (
    SELECT date_trunc('month', {UTC_TIME})::DATE AS month, rating - list_dot_product(x, y) AS miss
    FROM rated LEFT JOIN user_vectors USING (user_id) LEFT JOIN item_vectors USING (item_id)
    WHERE rated_at IS NOT NULL)
SELECT month, count(*) AS n_ratings, count(miss) AS n_scored, sqrt(avg(miss * miss)) AS rmse
FROM scored GROUP BY month
"""
