"""DuckDB reference queries for the serving jobs."""

from reelrank.plans.shared_sql import (
    CHART_CTE,
    ELIGIBLE_ITEMS_CTE,
    VALID_RATINGS_CTE,
    VALID_NEW_RATINGS_CTE,
    ITEM_STATS_CTE,
    VECTOR_CTES,
)

SCORE_PAIRS = f"""
WITH {VECTOR_CTES}
SELECT user_id, item_id, list_dot_product(x, y) AS prediction
FROM (SELECT DISTINCT user_id, item_id FROM ratings)
JOIN user_vectors USING (user_id) JOIN item_vectors USING (item_id)
"""

CANDIDATE_CTES = f"""{VALID_NEW_RATINGS_CTE},
candidates AS (SELECT user_id, item_id FROM (SELECT DISTINCT user_id FROM signed_up), movies)"""

CANDIDATE_PAIRS = f"WITH {CANDIDATE_CTES} SELECT * FROM candidates"

UNSEEN_CANDIDATES = f"WITH {CANDIDATE_CTES} SELECT * FROM candidates ANTI JOIN signed_up USING (user_id, item_id)"

UNSEEN_SCORES_CTES = f"""{VALID_RATINGS_CTE}, {ITEM_STATS_CTE}, {VECTOR_CTES}, {ELIGIBLE_ITEMS_CTE},
unseen AS (
    FROM (SELECT user_id, item_id, list_dot_product(x, y) AS prediction FROM user_vectors, eligible)
    ANTI JOIN rated USING (user_id, item_id))"""

RANKED_LISTS_CTE = """lists AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, item_id) AS position
    FROM unseen QUALIFY position <= 20)"""

RECOMMEND_ALL_USERS = f"""
WITH {UNSEEN_SCORES_CTES}, {RANKED_LISTS_CTE}
SELECT user_id, position, item_id, title, prediction FROM lists JOIN movies USING (item_id)
"""

EXPLAIN_RECOMMENDATIONS = f"""
WITH {UNSEEN_SCORES_CTES}, {RANKED_LISTS_CTE},
non_zero AS (
    SELECT item_id, y, sqrt(list_dot_product(y, y)) AS norm
    FROM item_vectors SEMI JOIN movies USING (item_id) WHERE norm > 0),
likes AS (FROM (SELECT DISTINCT user_id, item_id FROM rated WHERE rating >= 4) JOIN non_zero USING (item_id)),
reasons AS (
    SELECT user_id, position, likes.item_id AS because_item_id,
           list_dot_product(offered.y, likes.y) / (offered.norm * likes.norm) AS similarity
    FROM lists JOIN non_zero offered USING (item_id) JOIN likes USING (user_id)
    QUALIFY row_number() OVER (
        PARTITION BY user_id, position ORDER BY round(similarity, 9) DESC, because_item_id) = 1)
SELECT user_id, position, item_id, because_item_id, similarity FROM lists LEFT JOIN reasons USING (user_id, position)
"""

ITEM_AUDIENCES = f"""
WITH {UNSEEN_SCORES_CTES}
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY prediction DESC, user_id) AS position,
       user_id, prediction
FROM unseen QUALIFY position <= 20
"""

RECOMMEND_FROM_CHART = f"""
WITH {VALID_RATINGS_CTE}, {ITEM_STATS_CTE}, {CHART_CTE},
strangers AS (SELECT DISTINCT user_id FROM rated ANTI JOIN user_factors USING (user_id)),
offers AS (SELECT user_id, item_id, avg_rating, position AS place FROM strangers, chart)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY place) AS position, item_id, avg_rating
FROM offers ANTI JOIN rated USING (user_id, item_id) QUALIFY position <= 20
"""

RECOMMEND_LONG_TAIL = f"""
WITH {VALID_RATINGS_CTE}, {ITEM_STATS_CTE},
tags AS (
    SELECT DISTINCT item_id, lower(trim(name, ' ')) AS genre
    FROM (SELECT item_id, unnest(string_split(genres, '|')) AS name FROM movies) WHERE genre <> ''),
profiles AS (
    SELECT user_id, genre, sum(rating - (SELECT avg(rating) FROM rated)) AS weight
    FROM rated JOIN tags USING (item_id) GROUP BY user_id, genre),
tastes AS (SELECT *, sqrt(sum(weight * weight) OVER (PARTITION BY user_id)) AS norm FROM profiles QUALIFY norm >= 1e-9),
obscure AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS n_genres
    FROM tags ANTI JOIN (FROM stats WHERE n_ratings > 200) USING (item_id)),
scores AS (
    SELECT user_id, item_id, sum(weight / norm / sqrt(n_genres)) AS score
    FROM tastes JOIN obscure USING (genre) GROUP BY user_id, item_id)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id) AS position,
       item_id, score
FROM scores ANTI JOIN rated USING (user_id, item_id) WHERE score >= 1e-9 QUALIFY position <= 20
"""
