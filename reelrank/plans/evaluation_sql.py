"""DuckDB reference queries for the evaluation jobs."""

from reelrank.plans.shared_sql import (
    VALID_PREDICTIONS_CTE,
    VALID_RATINGS_CTE,
    ITEM_STATS_CTE,
)

MATCHED_PREDICTIONS_CTES = f"""{VALID_RATINGS_CTE}, {VALID_PREDICTIONS_CTE},
matches AS (
    SELECT model_name, user_id, item_id, prediction, rating, pow(rating - prediction, 2) AS squared_error
    FROM predicted JOIN rated USING (user_id, item_id))"""

PREDICTION_ERRORS = f"WITH {MATCHED_PREDICTIONS_CTES} SELECT * FROM matches"

RMSE = f"""
WITH {MATCHED_PREDICTIONS_CTES},
errors AS (
    SELECT model_name, sqrt(avg(squared_error)) AS rmse, count(squared_error) AS n_scored
    FROM (SELECT DISTINCT model_name FROM predictions) LEFT JOIN matches USING (model_name) GROUP BY model_name)
SELECT *, rmse IS NOT NULL AND row_number() OVER (ORDER BY round(rmse, 9) NULLS LAST, model_name) = 1 AS is_best
FROM errors
"""

COMPARE_MODELS = f"""
WITH {VALID_RATINGS_CTE}, {VALID_PREDICTIONS_CTE},
scores AS (SELECT model_name, user_id, item_id, avg(prediction) AS score FROM predicted GROUP BY ALL),
duels AS (
    SELECT a.model_name AS model_a, b.model_name AS model_b,
           abs(rating - a.score) AS miss_a, abs(rating - b.score) AS miss_b
    FROM rated JOIN scores a USING (user_id, item_id) JOIN scores b USING (user_id, item_id)
    WHERE a.model_name < b.model_name)
SELECT model_a, model_b, count(*) AS n_shared,
       sqrt(avg(miss_a * miss_a)) AS rmse_a, sqrt(avg(miss_b * miss_b)) AS rmse_b,
       count(*) FILTER (miss_b - miss_a > 1e-9) AS n_a_closer, count(*) FILTER (miss_a - miss_b > 1e-9) AS n_b_closer
FROM duels GROUP BY ALL
"""

ERROR_BY_SUPPORT = f"""
WITH {MATCHED_PREDICTIONS_CTES}, {ITEM_STATS_CTE},
activity AS (SELECT user_id, count(*) AS n_given FROM rated GROUP BY user_id)
SELECT model_name,
       CASE WHEN n_ratings <= 200 THEN 'low' WHEN n_ratings <= 500 THEN 'middle' ELSE 'high' END AS item_band,
       CASE WHEN n_given <= 20 THEN 'low' WHEN n_given <= 100 THEN 'middle' ELSE 'high' END AS user_band,
       count(*) AS n_scored, sqrt(avg(squared_error)) AS rmse, avg(abs(rating - prediction)) AS mae
FROM matches JOIN stats USING (item_id) JOIN activity USING (user_id) GROUP BY ALL
"""

PREDICTION_CALIBRATION = f"""
WITH {MATCHED_PREDICTIONS_CTES}
SELECT model_name, least(greatest(floor(2 * prediction), 0), 10)::INT AS bin, count(*) AS n_scored,
       avg(prediction) AS avg_prediction, avg(rating) AS avg_rating, sqrt(avg(squared_error)) AS rmse
FROM matches GROUP BY ALL
"""

TOP_K_PREDICTIONS = f"""
WITH {VALID_PREDICTIONS_CTE}
SELECT model_name, user_id,
       row_number() OVER (PARTITION BY model_name, user_id ORDER BY prediction DESC, item_id) AS position,
       item_id, prediction
FROM predicted QUALIFY position <= 20
"""

RANKED_LISTS_CTE = """lists AS (
    SELECT model_name, user_id, item_id,
           row_number() OVER (PARTITION BY model_name, user_id ORDER BY max(prediction) DESC, item_id) AS position
    FROM offered GROUP BY model_name, user_id, item_id QUALIFY position <= 20)"""

RANKING_METRICS = f"""
WITH {VALID_RATINGS_CTE}, {VALID_PREDICTIONS_CTE}, offered AS (FROM predicted), {RANKED_LISTS_CTE},
likes AS (SELECT user_id, list(DISTINCT item_id) AS liked FROM rated WHERE rating >= 4 GROUP BY user_id),
users AS (
    SELECT model_name, user_id, len(liked) AS n_liked, count(*) FILTER (list_contains(liked, item_id)) AS hits,
           sum(list_contains(liked, item_id)::INT / log2(position + 1)) AS gain
    FROM lists JOIN likes USING (user_id) GROUP BY ALL),
ideals AS (SELECT n, sum(1 / log2(n + 1)) OVER (ORDER BY n) AS ideal FROM range(1, 21) t(n))
SELECT model_name, count(*) AS n_users, avg(hits / 20) AS precision_at_20, avg(hits / n_liked) AS recall_at_20,
       avg(gain / ideal) AS ndcg_at_20
FROM users JOIN ideals ON n = least(n_liked, 20) GROUP BY model_name
"""

RECOMMENDATION_COVERAGE = f"""
WITH {VALID_RATINGS_CTE}, {ITEM_STATS_CTE}, {VALID_PREDICTIONS_CTE}, offered AS (FROM predicted SEMI JOIN movies USING (item_id)), {RANKED_LISTS_CTE},
reach AS (
    SELECT model_name, count(DISTINCT user_id) AS n_users, count(*) AS n_entries, count(DISTINCT item_id) AS n_items,
           count(DISTINCT item_id) / (SELECT count(*) FROM movies) AS coverage,
           avg(coalesce(n_ratings, 0)) AS avg_popularity
    FROM lists LEFT JOIN stats USING (item_id) GROUP BY model_name),
shown AS (
    SELECT model_name, count(position) AS x, count(*) OVER (PARTITION BY model_name) AS n,
           row_number() OVER (PARTITION BY model_name ORDER BY count(position)) AS i
    FROM (FROM reach, movies) LEFT JOIN lists USING (model_name, item_id) GROUP BY model_name, item_id),
inequality AS (SELECT model_name, sum((2 * i - n - 1) * x) / sum(n * x) AS gini FROM shown GROUP BY model_name)
SELECT * FROM reach JOIN inequality USING (model_name)
"""

PREDICTIONS_WITH_COUNTS = f"""
WITH {VALID_RATINGS_CTE}, {ITEM_STATS_CTE}, {VALID_PREDICTIONS_CTE}
SELECT model_name, user_id, item_id, prediction, n_ratings FROM predicted JOIN stats USING (item_id)
"""

PREDICTIONS_WITH_TITLES = f"""
WITH {VALID_RATINGS_CTE}, {ITEM_STATS_CTE}, {VALID_PREDICTIONS_CTE}
SELECT model_name, user_id, item_id, prediction, n_ratings, title
FROM predicted JOIN stats USING (item_id) JOIN movies USING (item_id)
"""
