"""DuckDB reference queries for the holdout jobs."""

from reelrank.plans.shared_sql import CHART_CTE, SPLIT_RATINGS_CTE, VALID_RATINGS_CTE

SPLIT_CTES = f"""{VALID_RATINGS_CTE}, {SPLIT_RATINGS_CTE},
train AS (FROM labelled WHERE split = 'train'),
test AS (FROM labelled WHERE split = 'test'),
level AS (SELECT count(*) AS n_train, avg(rating) AS train_mean FROM train)"""

SPLIT_RATINGS = f"WITH {VALID_RATINGS_CTE}, {SPLIT_RATINGS_CTE} SELECT * FROM labelled"

HOLDOUT_PAIRS = f"WITH {VALID_RATINGS_CTE}, {SPLIT_RATINGS_CTE} SELECT user_id, item_id, split FROM labelled WHERE split <> 'train'"

GLOBAL_MEAN_RATING = f"WITH {SPLIT_CTES} SELECT * FROM level"

MEAN_PREDICTIONS = f"WITH {SPLIT_CTES} SELECT user_id, item_id, (SELECT train_mean FROM level) AS prediction FROM test"

BASELINE_RMSE = f"""
WITH {SPLIT_CTES},
errors AS (SELECT rating - (SELECT train_mean FROM level) AS miss FROM test)
SELECT *, (SELECT sqrt(avg(miss * miss)) FROM errors) AS rmse, (SELECT count(miss) FROM errors) AS n_scored
FROM level
"""

SPLIT_COLD_START = f"""
WITH {SPLIT_CTES}
SELECT split, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
       count(*) FILTER (NOT user_known) AS n_unknown_user, count(*) FILTER (NOT item_known) AS n_unknown_item,
       count(*) FILTER (user_known AND item_known) AS n_scorable
FROM (SELECT *, user_id IN (SELECT user_id FROM train) AS user_known,
             item_id IN (SELECT item_id FROM train) AS item_known FROM labelled)
GROUP BY split
"""

BIAS_ITERATION_TEMPLATE = """
items_{n} AS (
    SELECT item_id, sum(residual - coalesce(user_offset, 0)) / (count(*) + 5) AS item_offset
    FROM centred LEFT JOIN users_{before} USING (user_id) WHERE split = 'train' GROUP BY item_id),
users_{n} AS (
    SELECT user_id, sum(residual - item_offset) / (count(*) + 5) AS user_offset
    FROM centred JOIN items_{n} USING (item_id) WHERE split = 'train' GROUP BY user_id),
errors_{n} AS (
    SELECT {n} AS round_no, sqrt(avg(miss * miss) FILTER (split = 'train')) AS train_rmse,
           sqrt(avg(miss * miss) FILTER (split = 'test')) AS test_rmse, count(*) FILTER (split = 'test') AS n_test
    FROM (SELECT split, residual - coalesce(item_offset, 0) - coalesce(user_offset, 0) AS miss
          FROM centred LEFT JOIN items_{n} USING (item_id) LEFT JOIN users_{n} USING (user_id)))"""

BIAS_BASELINE_FIT = f"""
WITH {SPLIT_CTES},
centred AS (SELECT *, rating - (SELECT train_mean FROM level) AS residual FROM labelled),
users_0 AS (SELECT DISTINCT user_id, 0::DOUBLE AS user_offset FROM train),
{",".join(BIAS_ITERATION_TEMPLATE.format(n=n, before=n - 1) for n in range(1, 6))}
{" UNION ALL ".join(f"SELECT * FROM errors_{n}" for n in range(1, 6))}
"""

CHART_HIT_RATE = f"""
WITH {SPLIT_CTES},
stats AS (SELECT item_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM train GROUP BY item_id),
{CHART_CTE},
likes AS (SELECT DISTINCT user_id, item_id FROM test WHERE rating >= 4),
lists AS (
    SELECT user_id, item_id, row_number() OVER (PARTITION BY user_id ORDER BY position) AS place
    FROM (FROM (SELECT DISTINCT user_id FROM likes), chart) ANTI JOIN train USING (user_id, item_id)),
lengths AS (SELECT unnest([5, 10, 20]) AS k),
users AS (
    SELECT k, user_id, count(*) FILTER (place <= k) AS hits, count(*) AS n_liked
    FROM likes LEFT JOIN lists USING (user_id, item_id), lengths GROUP BY ALL)
SELECT k, count(user_id) AS n_users, coalesce(sum(hits), 0)::BIGINT AS n_hits,
       avg((hits > 0)::INT) AS hit_rate, avg(hits / n_liked) AS recall
FROM lengths LEFT JOIN users USING (k) GROUP BY k
"""
