"""Cold-start evaluation that replays existing users as new signups. Ratings must be valid and timestamped."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.numbers import total
from reelrank.operators.matrix import USER_ITEM_KEY
from reelrank.operators.selection import rmse_expr
from reelrank.operators.training import AlsSettings, fold_in_models, filter_known_items
from reelrank.sources.inputs import create_dataframe
from reelrank.sources.workspace import materialize_large


def replay_signups(
    ratings: DataFrame, items: DataFrame, n_given: Sequence[int], settings: AlsSettings
) -> DataFrame:
    """For each N in `n_given`, fit user vectors on each user's first N rated items and report the RMSE.

    All models share one test set: the rows after the first `max(n_given)`. The baseline predicts the training mean.
    """
    earliest = F.min(F.struct("rated_at", (-F.col("rating")).alias("negated"))).alias(
        "earliest"
    )
    first_ratings = (
        filter_known_items(ratings, items).groupBy(USER_ITEM_KEY).agg(earliest)
    )
    window = Window.partitionBy("user_id").orderBy("earliest.rated_at", "item_id")
    numbered = first_ratings.select(
        *USER_ITEM_KEY,
        F.lit(1).cast("long").alias("n"),
        (-F.col("earliest.negated")).alias("total"),
        F.lit(0.0).alias("scatter"),
        F.row_number().over(window).alias("number"),
        F.count("*")
        .over(window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        .alias("of_user"),
    )
    cells = materialize_large(numbered.filter(F.col("of_user") > max(n_given)))
    in_train = [F.col("number") <= count for count in n_given]
    in_test = F.col("number") > max(n_given)
    n_users, n_scored, *means = cells.agg(
        total("n", F.col("number") == 1),
        total("n", in_test),
        *(F.avg(F.when(c, F.col("total"))) for c in in_train),
    ).first()

    scored = fold_in_models(cells, items, settings, in_train).score(
        cells.filter(in_test)
    )
    scored = scored.withColumn(
        "mean", F.lit(means).cast("array<double>")[F.col("model")]
    )
    errors = {
        index: rmses
        for index, *rmses in scored.groupBy("model")
        .agg(rmse_expr(), rmse_expr("mean"))
        .collect()
    }
    rows = [
        (count, n_users, n_scored, *errors.get(index, (None, None)))
        for index, count in enumerate(n_given)
    ]
    schema = "n_given INT, n_users BIGINT, n_scored BIGINT, rmse DOUBLE, baseline_rmse DOUBLE"
    return create_dataframe(ratings.sparkSession, rows, schema)
