"""Jobs that compute statistics on items, users and the structure of the rating matrix."""

from pyspark.sql import DataFrame, SparkSession

from reelrank import defaults
from reelrank.operators import sketches, statistics
from reelrank.operators.components import rating_components
from reelrank.plans.inputs import read_catalog, read_ratings
from reelrank.sources.tables import VersionStore
from reelrank.sources.workspace import resolve_output_folder


def item_rating_lists(
    spark: SparkSession, data_dir: str, part_size: int | None = None
) -> DataFrame:
    """Collect each item's ratings into an array sorted in ascending order.

    With `part_size`, each array is split into rows of that many ratings, numbered by `part_no`, to support any length.
    """
    ratings = read_ratings(spark, data_dir)
    return (
        statistics.build_rating_list_parts(ratings, part_size)
        if part_size
        else statistics.build_rating_lists(ratings)
    )


def item_rating_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings by item and value. Equivalent to `item_rating_lists`, but scales to any number of ratings."""
    return statistics.build_rating_histograms(
        read_ratings(spark, data_dir)
    ).withColumnRenamed("n", "n_ratings")


def item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean rating for each item."""
    return statistics.item_stats(read_ratings(spark, data_dir))


def item_stats_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `item_stats` with titles, for items present in the catalog."""
    return statistics.with_titles(
        item_stats(spark, data_dir), read_catalog(spark, data_dir)
    )


def min_support_filter(
    spark: SparkSession, data_dir: str, min_ratings: int = defaults.CHART_MIN_RATINGS
) -> DataFrame:
    """Return statistics for items with enough ratings for a reliable mean."""
    return statistics.filter_by_min_support(item_stats(spark, data_dir), min_ratings)


def user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count, activity period and mean rating for each user.

    `avg_item_rating` is the overall mean rating of each rated item, averaged over the user's ratings. A higher
    `avg_rating` indicates a positive user bias.
    """
    return statistics.user_stats(read_ratings(spark, data_dir))


def rating_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in an item's daily rating count that may indicate vote manipulation.

    A UTC day is flagged if the item has at least 20 ratings and over ten times its daily average for the preceding
    28 days (`n_before`, `avg_before`). `n_one_time` counts that day's ratings from accounts that rated only once.
    """
    return statistics.rating_bursts(read_ratings(spark, data_dir))


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the rating graph. A model cannot generalise across components.

    Returns one row per user and per item. Each component is identified by its smallest item id.
    """
    return rating_components(read_ratings(spark, data_dir))


def approx_item_raters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct raters per item, by year and in total, and save the sketches for later roll-ups."""
    sketch_store = VersionStore(
        resolve_output_folder(spark, output_dir, "approx_item_raters")
        / "rater_sketches"
    )
    return sketches.estimate_raters(
        sketch_store.next().write_once(
            sketches.rater_sketches(read_ratings(spark, data_dir))
        )
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the audience intersection and union sizes for each pair of the 50 most popular items."""
    return sketches.estimate_audience_overlap(read_ratings(spark, data_dir))
