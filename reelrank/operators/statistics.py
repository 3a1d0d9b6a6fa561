"""Rating statistics per item, user and day. All functions expect valid ratings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.dates import utc_day
from reelrank.operators.joins import attach
from reelrank.operators.matrix import USER_ITEM_KEY, filter_timestamped
from reelrank.operators.ranking import add_cumulative_count
from reelrank.session import get_shuffle_partitions
from reelrank.sources.workspace import materialize


def item_stats(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("item_id").agg(
        F.count("*").alias("n_ratings"), F.avg("rating").alias("avg_rating")
    )


def filter_by_min_support(stats: DataFrame, min_ratings: int) -> DataFrame:
    """Keep rows with strictly more than `min_ratings` ratings."""
    return stats.filter(F.col("n_ratings") > min_ratings)


def with_titles(stats: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join titles onto `stats`, with one row per matching catalog entry. Items not in the catalog are dropped."""
    return catalog.select("item_id", "title").join(stats, "item_id")


def build_rating_histograms(ratings: DataFrame) -> DataFrame:
    """Count occurrences (`n`) of each rating value per item, a compact equivalent of `build_rating_lists`."""
    return ratings.groupBy("item_id", "rating").agg(F.count("*").alias("n"))


def build_rating_lists(ratings: DataFrame) -> DataFrame:
    """Collect each item's ratings into an array in ascending order.

    Only histograms are shuffled and sorted; they are expanded into arrays last. A single Spark value
    cannot exceed 2 GB, so use `build_rating_list_parts` for items with hundreds of millions of ratings.
    """
    return _expand_histograms(build_rating_histograms(ratings), "item_id")


def build_rating_list_parts(ratings: DataFrame, part_size: int) -> DataFrame:
    """Like `build_rating_lists`, but in zero-indexed parts of `part_size` to distribute long lists across tasks."""
    bins = materialize(
        add_cumulative_count(
            build_rating_histograms(ratings),
            ["item_id", "rating"],
            F.col("n"),
            "so_far",
        )
    )
    item_offsets = materialize(
        bins.groupBy("item_id").agg(F.min(F.col("so_far") - F.col("n")).alias("origin"))
    )
    end = F.col("so_far") - F.col("origin")
    start = end - F.col("n")
    part_start = F.col("part_no") * part_size
    part_numbers = F.explode(
        F.sequence(F.floor(start / part_size), F.floor((end - 1) / part_size))
    )
    n_in_part = F.least(end, part_start + part_size) - F.greatest(start, part_start)
    part_counts = (
        attach(bins, item_offsets, "item_id")
        .withColumn("part_no", part_numbers)
        .withColumn("n", n_in_part)
    )
    # The shuffled counts are tiny compared with the expanded lists, so AQE must not coalesce these partitions.
    repartitioned = part_counts.repartition(
        get_shuffle_partitions(ratings.sparkSession), "item_id", "part_no"
    )
    return _expand_histograms(repartitioned, "item_id", "part_no")


def _expand_histograms(histograms: DataFrame, *keys: str) -> DataFrame:
    bins = F.sort_array(F.collect_list(F.struct("rating", "n")))
    ratings = F.flatten(
        F.transform(bins, lambda x: F.array_repeat(x["rating"], x["n"].cast("int")))
    )
    return histograms.groupBy(*keys).agg(ratings.alias("ratings"))


def compute_item_stats_from_cells(cells: DataFrame) -> DataFrame:
    """Compute `item_stats` from pre-aggregated cells, which have fewer rows than the raw ratings."""
    mean = F.sum("total") / F.sum("n")
    return cells.groupBy("item_id").agg(
        F.sum("n").alias("n_ratings"), mean.alias("avg_rating")
    )


def user_stats(ratings: DataFrame) -> DataFrame:
    """Compute each user's activity and mean rating, plus the mean rating of the same items across all users."""
    item_means = materialize(
        ratings.groupBy("item_id").agg(F.avg("rating").alias("item_mean"))
    )
    pairs = ratings.groupBy(USER_ITEM_KEY).agg(
        F.count("*").alias("n"),
        F.sum("rating").alias("total"),
        F.min("rated_at").alias("earliest"),
        F.max("rated_at").alias("latest"),
    )
    return (
        attach(pairs, item_means, "item_id")
        .groupBy("user_id")
        .agg(
            F.sum("n").alias("n_ratings"),
            F.count("*").alias("n_items"),
            (F.sum("total") / F.sum("n")).alias("avg_rating"),
            (F.sum(F.col("n") * F.col("item_mean")) / F.sum("n")).alias(
                "avg_item_rating"
            ),
            F.min("earliest").alias("first_rated_at"),
            F.max("latest").alias("last_rated_at"),
        )
    )


def rating_bursts(
    ratings: DataFrame, min_ratings: int = 20, factor: int = 10, lookback_days: int = 28
) -> DataFrame:
    """Find days when an item's rating count is at least `min_ratings` and over `factor` times its trailing average.

    `n_one_time` counts that day's ratings from users with exactly one timestamped rating.
    """
    dated = filter_timestamped(ratings).select(
        "user_id", "item_id", "rating", utc_day("rated_at").alias("day")
    )
    daily = dated.groupBy("item_id", "day").agg(
        F.count("*").alias("n_ratings"), F.sum("rating").alias("total")
    )
    lookback_window = (
        Window.partitionBy("item_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-lookback_days, -1)
    )
    n_before = F.sum("n_ratings").over(lookback_window)
    rolling_stats = daily.select(
        "item_id",
        "day",
        "n_ratings",
        (F.col("total") / F.col("n_ratings")).alias("avg_rating"),
        F.zeroifnull(n_before).alias("n_before"),
        (F.sum("total").over(lookback_window) / n_before).alias("avg_before"),
    )
    is_spike = lookback_days * F.col("n_ratings") > factor * F.col("n_before")
    bursts = rolling_stats.filter((F.col("n_ratings") >= min_ratings) & is_spike)
    one_time_counts = (
        dated.groupBy("user_id")
        .agg(
            F.count("*").alias("n"),
            F.min("item_id").alias("item_id"),
            F.min("day").alias("day"),
        )
        .filter(F.col("n") == 1)
        .groupBy("item_id", "day")
        .agg(F.count("*").alias("n_one_time"))
    )
    return bursts.join(one_time_counts, ["item_id", "day"], "left").fillna(
        {"n_one_time": 0}
    )
