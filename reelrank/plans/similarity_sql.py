"""DuckDB reference queries for the similarity jobs."""

from reelrank.plans.shared_sql import (
    ELIGIBLE_ITEMS_CTE,
    VALID_RATINGS_CTE,
    VALID_NEW_RATINGS_CTE,
    ITEM_STATS_CTE,
    VECTOR_CTES,
)

SIMILAR_ITEMS = f"""
WITH {VALID_RATINGS_CTE}, {ITEM_STATS_CTE}, {VECTOR_CTES}, {ELIGIBLE_ITEMS_CTE},
non_zero AS (SELECT item_id, y, sqrt(list_dot_product(y, y)) AS norm FROM item_vectors WHERE norm > 0),
cosines AS (
    SELECT a.item_id, b.item_id AS similar_item_id, list_dot_product(a.y, b.y) / (a.norm * b.norm) AS similarity
    FROM non_zero a, (FROM non_zero SEMI JOIN eligible USING (item_id)) b WHERE a.item_id <> b.item_id)
SELECT item_id,
       row_number() OVER (PARTITION BY item_id ORDER BY round(similarity, 9) DESC, similar_item_id) AS position,
       similar_item_id, similarity
FROM cosines QUALIFY position <= 20
"""

NEIGHBOUR_CTES = f"""{VALID_RATINGS_CTE}, {ITEM_STATS_CTE},
user_means AS (SELECT user_id, avg(rating) AS mean FROM rated GROUP BY user_id),
centred AS (
    SELECT user_id, item_id, avg(rating) - mean AS v
    FROM rated JOIN user_means USING (user_id) GROUP BY user_id, item_id, mean),
cosines AS (
    SELECT a.item_id, b.item_id AS neighbour_id, count(*) AS n_common,
           sum(a.v * b.v) / sqrt(sum(a.v * a.v) * sum(b.v * b.v)) AS similarity
    FROM centred a JOIN centred b USING (user_id)
    WHERE a.item_id <> b.item_id AND b.item_id IN (SELECT item_id FROM stats WHERE n_ratings > 200)
    GROUP BY ALL
    HAVING n_common >= 10 AND least(sum(a.v * a.v), sum(b.v * b.v)) >= 1e-9 AND similarity >= 1e-9),
neighbours AS (
    SELECT item_id,
           row_number() OVER (PARTITION BY item_id ORDER BY round(similarity, 9) DESC, neighbour_id) AS position,
           neighbour_id, similarity, n_common
    FROM cosines QUALIFY position <= 20)"""

CO_RATED_NEIGHBOURS = f"WITH {NEIGHBOUR_CTES} SELECT * FROM neighbours"

RECOMMEND_BY_ITEM_NEIGHBOURS = f"""
WITH {NEIGHBOUR_CTES}, {VALID_NEW_RATINGS_CTE},
given AS (SELECT user_id, item_id, avg(rating) AS rating FROM signed_up GROUP BY ALL),
candidates AS (
    SELECT user_id, neighbour_id AS item_id, sum(rating * similarity) / sum(similarity) AS prediction,
           count(*) AS n_sources
    FROM given JOIN neighbours USING (item_id) GROUP BY user_id, neighbour_id)
SELECT user_id,
       row_number() OVER (
           PARTITION BY user_id ORDER BY round(prediction, 9) DESC, n_sources DESC, item_id) AS position,
       item_id, prediction, n_sources
FROM candidates SEMI JOIN movies USING (item_id) ANTI JOIN given USING (user_id, item_id) QUALIFY position <= 20
"""
