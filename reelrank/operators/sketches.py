"""Approximate aggregations that use mergeable sketches instead of exact distinct counts and full sorts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank import defaults
from reelrank.functions.dates import utc_year
from reelrank.operators.joins import attach
from reelrank.operators.ranking import get_top_n
from reelrank.session import get_shuffle_partitions
from reelrank.sources.workspace import materialize

# Log2 of the sketch sizes, giving standard errors of about 0.8% (HyperLogLog) and 0.55% (theta).
HLL_LG_CONFIG_K = 14
THETA_LG_NOM_ENTRIES = 15

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def rater_sketches(ratings: DataFrame) -> DataFrame:
    """Return the rating count and an HLL sketch of raters per item and UTC year (null if there is no timestamp)."""
    return ratings.groupBy("item_id", utc_year("rated_at").alias("year")).agg(
        F.count("*").alias("n_ratings"),
        F.hll_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("raters"),
    )


def estimate_raters(sketches: DataFrame) -> DataFrame:
    """Estimate each item's distinct raters, per year and for `all` time, from any union of `rater_sketches` outputs."""
    year = F.when(F.col("year").isNotNull(), F.format_string("%04d", "year"))
    periods = sketches.withColumn(
        "period", F.explode(F.array_compact(F.array(year, F.lit("all"))))
    )
    return periods.groupBy("item_id", "period").agg(
        F.sum("n_ratings").alias("n_ratings"),
        F.hll_sketch_estimate(F.hll_union_agg("raters")).alias("approx_users"),
    )


def estimate_audience_overlap(
    ratings: DataFrame, n_items: int = defaults.SHORTLIST_LENGTH
) -> DataFrame:
    """Estimate the audience intersection and union sizes for each pair of the most-rated items."""
    top_items = materialize(
        get_top_n(
            ratings.groupBy("item_id").count(), [F.desc("count"), "item_id"], n_items
        )
    )
    audiences = materialize(
        attach(ratings, top_items.drop("count"), "item_id")
        .groupBy("position", "item_id")
        .agg(F.theta_sketch_agg("user_id", THETA_LG_NOM_ENTRIES).alias("audience"))
    )
    higher_ranks = F.explode(F.sequence(F.lit(1).cast("long"), F.col("position") - 1))
    pairs = top_items.filter(F.col("position") > 1).select(
        F.col("position").alias("one"), higher_ranks.alias("other")
    )
    pairs = pairs.repartition(
        min(n_items, get_shuffle_partitions(ratings.sparkSession)), "one", "other"
    )
    for side in ("one", "other"):
        pairs = attach(
            pairs, audiences.toDF(side, f"{side}_id", f"{side}_audience"), side
        )
    sketch_cols = "one_audience", "other_audience"
    return pairs.select(
        F.least("one_id", "other_id").alias("item_a"),
        F.greatest("one_id", "other_id").alias("item_b"),
        F.theta_sketch_estimate(F.theta_intersection(*sketch_cols)).alias(
            "approx_common"
        ),
        F.theta_sketch_estimate(
            F.theta_union(*sketch_cols, THETA_LG_NOM_ENTRIES)
        ).alias("approx_union"),
    )


def estimate_error_quantiles(
    scored: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 95, 99)
) -> DataFrame:
    """Estimate percentiles of the absolute error between `rating` and `prediction`."""
    error = F.abs(F.col("rating") - F.col("prediction"))
    estimates = F.percentile_approx(
        error, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    summary = scored.agg(F.count("*").alias("n_scored"), estimates.alias("estimates"))
    exploded = summary.select(
        "*", F.posexplode(F.lit(list(percentiles))).alias("index", "percentile")
    )
    return exploded.select(
        "percentile", "n_scored", F.get("estimates", "index").alias("abs_error")
    )
