"""DuckDB reference queries for the chart jobs."""

from reelrank.plans.shared_sql import (
    CHART_CTE,
    CHART_ORDER,
    PARSED_RATINGS_CTES,
    PARSED_CATALOG_CTE,
    VALID_RATINGS_CTE,
    ITEM_STATS_CTE,
    UTC_TIME,
)

CHART_FROM_LINES_CTES = f"""{PARSED_RATINGS_CTES}, {PARSED_CATALOG_CTE},
stats AS (SELECT item_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM delivered GROUP BY item_id),
chart AS (
    SELECT row_number() OVER (ORDER BY {CHART_ORDER}) AS position, item_id, title, avg_rating, n_ratings
    FROM stats JOIN listed USING (item_id) WHERE n_ratings > 500)"""

TOP_RATED_ITEMS = (
    f"WITH {CHART_FROM_LINES_CTES} SELECT * FROM chart WHERE position <= 20"
)

RATING_SHORTLIST = f"WITH {CHART_FROM_LINES_CTES} SELECT * EXCLUDE (n_ratings) FROM chart WHERE position <= 50"

RANKED_ITEMS = (
    f"WITH {VALID_RATINGS_CTE}, {ITEM_STATS_CTE}, {CHART_CTE} SELECT * FROM chart"
)

MOST_RATED_ITEMS = f"""
WITH {VALID_RATINGS_CTE}
SELECT row_number() OVER (ORDER BY count(*) DESC, item_id) AS position, item_id, title, count(*) AS n_ratings,
       count(DISTINCT user_id) AS n_users, avg(rating) AS avg_rating, median(rating) AS median_rating,
       stddev_pop(rating) AS stddev_rating
FROM rated JOIN movies USING (item_id) GROUP BY item_id, title QUALIFY position <= 50
"""

WEIGHTED_ITEM_RANKING = f"""
WITH {VALID_RATINGS_CTE},
scored AS (
    SELECT item_id, title, count(*) AS n_ratings, avg(rating) AS avg_rating,
           (sum(rating) + 500 * (SELECT avg(rating) FROM rated)) / (count(*) + 500) AS score
    FROM rated JOIN movies USING (item_id) GROUP BY item_id, title)
SELECT row_number() OVER (ORDER BY round(score, 9) DESC, item_id) AS position, * FROM scored
"""

GENRE_CHARTS = f"""
WITH {VALID_RATINGS_CTE}, {ITEM_STATS_CTE},
genres AS (
    SELECT DISTINCT item_id, title, lower(trim(unnest(string_split(genres, '|')), ' ')) AS genre FROM movies)
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY {CHART_ORDER}) AS position,
       item_id, title, avg_rating, n_ratings
FROM genres JOIN stats USING (item_id) WHERE genre <> '' AND n_ratings > 500 QUALIFY position <= 20
"""

MONTHLY_CHART_HISTORY = f"""
WITH {VALID_RATINGS_CTE},
dated AS (
    SELECT item_id, rating, date_trunc('month', {UTC_TIME})::DATE AS month FROM rated WHERE rated_at IS NOT NULL),
months AS (SELECT month, lag(month) OVER (ORDER BY month) AS month_before FROM (SELECT DISTINCT month FROM dated)),
standings AS (
    SELECT m.month, month_before, item_id, count(*) AS n_ratings, avg(rating) AS avg_rating
    FROM months m JOIN dated d ON d.month <= m.month GROUP BY ALL),
charts AS (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY {CHART_ORDER}) AS position
    FROM standings JOIN movies USING (item_id) WHERE n_ratings > 500 QUALIFY position <= 20)
SELECT c.month, c.position, c.item_id, c.n_ratings, c.avg_rating, p.position AS previous_position
FROM charts c LEFT JOIN charts p ON p.month = c.month_before AND p.item_id = c.item_id
"""
