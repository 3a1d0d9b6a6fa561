"""Rating validation and aggregation into a sparse user-item matrix.

A *cell* aggregates all ratings of one user-item pair into their count (`n`), sum (`total`) and sum of
squared deviations from the mean (`scatter`). These statistics are sufficient to fit a model and compute
its exact squared error, and they collapse duplicate rows into one before a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.numbers import is_finite
from reelrank.functions.splitting import DEFAULT_SPLIT_RULE, TRAIN, SplitRule, in_split
from reelrank.sources.workspace import materialize_large

USER_ITEM_KEY = ["user_id", "item_id"]


def is_valid_row(value_col: str = "rating") -> Column:
    return (
        F.col("user_id").isNotNull()
        & F.col("item_id").isNotNull()
        & is_finite(F.col(value_col))
    )


def filter_valid_rows(df: DataFrame, value_col: str = "rating") -> DataFrame:
    """Return rows with non-null ids and a finite value. Duplicates and out-of-range values are kept."""
    return df.filter(is_valid_row(value_col))


def filter_timestamped(ratings: DataFrame) -> DataFrame:
    """Return ratings with a non-null timestamp."""
    return ratings.filter(F.col("rated_at").isNotNull())


def with_split(df: DataFrame, rule: SplitRule = DEFAULT_SPLIT_RULE) -> DataFrame:
    return df.withColumn("split", rule.name())


def held_out_pairs(split_ratings: DataFrame) -> DataFrame:
    """Return the user-item pairs of the validation and test splits, without their ratings."""
    return split_ratings.filter(~in_split(TRAIN)).select(*USER_ITEM_KEY, "split")


def summarise_ratings(ratings: DataFrame, *group_keys: Column | str) -> DataFrame:
    """Compute `n`, `total` and `scatter` for each group of ratings."""
    return ratings.groupBy(*group_keys).agg(
        F.count("*").alias("n"),
        F.sum("rating").alias("total"),
        (F.var_pop("rating") * F.count("*")).alias("scatter"),
    )


def to_cells(ratings: DataFrame, *extra_keys: Column | str) -> DataFrame:
    return summarise_ratings(ratings, *USER_ITEM_KEY, *extra_keys)


def split_cells(ratings: DataFrame, rule: SplitRule = DEFAULT_SPLIT_RULE) -> DataFrame:
    """The cells with their `split`, stored for the several passes of training and evaluation."""
    return materialize_large(with_split(to_cells(ratings), rule))


def training_ratings(
    ratings: DataFrame, rule: SplitRule = DEFAULT_SPLIT_RULE
) -> DataFrame:
    return ratings.filter(rule.name() == TRAIN)


def training_cells(
    ratings: DataFrame, rule: SplitRule = DEFAULT_SPLIT_RULE
) -> DataFrame:
    """Like `split_cells`, but for the train split only. Other ratings are filtered out before the shuffle."""
    return materialize_large(to_cells(training_ratings(ratings, rule)))


def squared_error(prediction: Column) -> Column:
    """Return the sum of squared errors of `prediction` over all ratings in a cell."""
    return F.col("scatter") + F.col("n") * F.pow(
        F.col("total") / F.col("n") - prediction, 2
    )
