"""DuckDB reference queries for the statistics jobs."""

from reelrank.plans.shared_sql import VALID_RATINGS_CTE, ITEM_STATS_CTE, UTC_TIME

ITEM_RATING_LISTS = f"WITH {VALID_RATINGS_CTE} SELECT item_id, list(rating ORDER BY rating) AS ratings FROM rated GROUP BY ALL"

ITEM_RATING_HISTOGRAMS = f"WITH {VALID_RATINGS_CTE} SELECT item_id, rating, count(*) AS n_ratings FROM rated GROUP BY ALL"

ITEM_STATS = f"WITH {VALID_RATINGS_CTE}, {ITEM_STATS_CTE} SELECT * FROM stats"

ITEM_STATS_WITH_TITLES = f"""
WITH {VALID_RATINGS_CTE}, {ITEM_STATS_CTE} SELECT item_id, title, n_ratings, avg_rating FROM stats JOIN movies USING (item_id)
"""

MIN_SUPPORT_FILTER = f"WITH {VALID_RATINGS_CTE}, {ITEM_STATS_CTE} SELECT * FROM stats WHERE n_ratings > 500"

USER_STATS = f"""
WITH {VALID_RATINGS_CTE}, {ITEM_STATS_CTE}
SELECT user_id, count(*) AS n_ratings, count(DISTINCT item_id) AS n_items, avg(rating) AS avg_rating,
       avg(stats.avg_rating) AS avg_item_rating, min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM rated JOIN stats USING (item_id) GROUP BY user_id
"""

RATING_BURSTS = f"""
WITH {VALID_RATINGS_CTE},
dated AS (
    SELECT *, {UTC_TIME}::DATE AS day, count(*) OVER (PARTITION BY user_id) = 1 AS one_time
    FROM rated WHERE rated_at IS NOT NULL),
busy_days AS (
    SELECT item_id, day, count(*) AS n_ratings, avg(rating) AS avg_rating, count(*) FILTER (one_time) AS n_one_time
    FROM dated GROUP BY ALL HAVING n_ratings >= 20)
SELECT b.item_id, b.day, n_ratings, avg_rating, count(d.rating) AS n_before, avg(d.rating) AS avg_before, n_one_time
FROM busy_days b LEFT JOIN dated d ON d.item_id = b.item_id AND d.day BETWEEN b.day - 28 AND b.day - 1
GROUP BY ALL HAVING 28 * n_ratings > 10 * n_before
"""
