"""Common table expressions (CTEs) shared by the DuckDB reference queries.

The queries favour a direct implementation of each rule over performance, so that they validate the
Spark jobs independently. They expect each input table to be registered as a view of the same name.
"""

CHART_ORDER = "printf('%.3f', avg_rating)::DOUBLE DESC, title DESC NULLS LAST, item_id"
UTC_TIME = "make_timestamp(epoch_us(rated_at))"
SPLIT_BUCKET = (
    "('0x' || substr(md5('0:' || user_id || ':' || item_id), 1, 8))::BIGINT % 10"
)
SPLIT_NAME = f"CASE WHEN {SPLIT_BUCKET} < 6 THEN 'train' WHEN {SPLIT_BUCKET} < 8 THEN 'validation' ELSE 'test' END"

VALID_RATINGS_CTE = "rated AS (FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating))"

VALID_NEW_RATINGS_CTE = "signed_up AS (FROM new_ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating))"

VALID_PREDICTIONS_CTE = """predicted AS (
    FROM predictions WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(prediction))"""

ITEM_STATS_CTE = "stats AS (SELECT item_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM rated GROUP BY item_id)"

SPLIT_RATINGS_CTE = (
    f"labelled AS (SELECT user_id, item_id, rating, {SPLIT_NAME} AS split FROM rated)"
)

CHART_CTE = f"""chart AS (
    SELECT row_number() OVER (ORDER BY {CHART_ORDER}) AS position, item_id, title, avg_rating, n_ratings
    FROM stats JOIN movies USING (item_id) WHERE n_ratings > 500)"""

VECTOR_CTES = """user_vectors AS (SELECT user_id, features::DOUBLE[] AS x FROM user_factors),
item_vectors AS (SELECT item_id, features::DOUBLE[] AS y FROM item_factors)"""

ELIGIBLE_ITEMS_CTE = """eligible AS (
    SELECT item_id, title, y FROM item_vectors JOIN movies USING (item_id) JOIN stats USING (item_id)
    WHERE n_ratings > 200)"""


def _cast_field(index: int, pattern: str, sql_type: str) -> str:
    trimmed = f"trim(fields[{index}], ' ' || chr(9))"
    return f"CASE WHEN regexp_full_match({trimmed}, '{pattern}') THEN try_cast({trimmed} AS {sql_type}) END"


def _cast_bigint(index: int) -> str:
    return _cast_field(index, "[+-]?[0-9]+", "BIGINT")


def _cast_double(index: int) -> str:
    return _cast_field(
        index, r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", "DOUBLE"
    )


PARSED_RATINGS_CTES = f"""rating_fields AS (
    SELECT *, {_cast_bigint(1)} AS user_id, {_cast_bigint(2)} AS item_id, {_cast_double(3)} AS rating, {_cast_bigint(4)} AS secs
    FROM (SELECT *, string_split(line, '::') AS fields FROM rating_lines)),
delivered AS (
    SELECT line_id, user_id, item_id, rating,
           to_timestamp(CASE WHEN secs BETWEEN 0 AND 9999999999 THEN secs END) AS rated_at
    FROM rating_fields WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating))"""

PARSED_CATALOG_CTE = f"""listed AS (
    SELECT line_id, {_cast_bigint(1)} AS item_id, fields[2] AS title
    FROM (SELECT *, string_split(line, '::') AS fields FROM movie_lines)
    WHERE item_id IS NOT NULL AND len(fields) >= 2)"""
