"""Jobs that build non-personalised movie rankings."""

import logging

from pyspark.sql import DataFrame, SparkSession

from reelrank.defaults import CHART_LENGTH, CHART_MIN_RATINGS, SHORTLIST_LENGTH
from reelrank.operators import charts
from reelrank.operators.statistics import item_stats
from reelrank.plans.inputs import read_catalog, read_ratings
from reelrank.sources.inputs import read_table

log = logging.getLogger(__name__)


def top_rated_items(
    spark: SparkSession,
    data_dir: str,
    min_ratings: int = CHART_MIN_RATINGS,
    length: int = CHART_LENGTH,
) -> DataFrame:
    """Parse the raw input and return the top movies by mean rating among those with more than `min_ratings` ratings.

    Ties at three decimal places are broken by title descending, then by id. Each catalog line is treated as a
    separate entry. Malformed line counts are logged.
    """
    lines = (
        read_table(spark, data_dir, name) for name in ("rating_lines", "movie_lines")
    )
    result = charts.chart_of_lines(*lines, min_ratings, length)
    malformed_counts = result.n_malformed_ratings, result.n_malformed_catalog
    level = logging.WARNING if any(malformed_counts) else logging.INFO
    log.log(
        level,
        "%d rating lines and %d catalog lines are malformed and were left out",
        *malformed_counts
    )
    return result.chart


def rating_shortlist(
    spark: SparkSession,
    data_dir: str,
    min_ratings: int = CHART_MIN_RATINGS,
    length: int = SHORTLIST_LENGTH,
) -> DataFrame:
    """Parse the raw input and return top-rated movies, with their ids, for a new user to rate.

    Uses the same ranking as `top_rated_items`, with a larger default `length`.
    """
    return top_rated_items(spark, data_dir, min_ratings, length).drop("n_ratings")


def ranked_items(
    spark: SparkSession, data_dir: str, min_ratings: int = CHART_MIN_RATINGS
) -> DataFrame:
    """Return all catalog movies with more than `min_ratings` stored ratings, in chart order."""
    return charts.whole_chart(
        item_stats(read_ratings(spark, data_dir)),
        read_catalog(spark, data_dir),
        min_ratings,
    )


def most_rated_items(
    spark: SparkSession, data_dir: str, length: int = SHORTLIST_LENGTH
) -> DataFrame:
    """Return the most-rated catalog movies with their distinct user count, median rating and standard deviation."""
    return charts.most_rated(
        read_ratings(spark, data_dir), read_catalog(spark, data_dir), length
    )


def weighted_item_ranking(
    spark: SparkSession, data_dir: str, prior_ratings: int = CHART_MIN_RATINGS
) -> DataFrame:
    """Rank every rated catalog movie by its Bayesian average rating.

    `score` is the movie's mean after adding `prior_ratings` pseudo-ratings at the global mean, so a movie with
    few ratings cannot rank first by chance.
    """
    stats = item_stats(read_ratings(spark, data_dir))
    return charts.weighted_chart(stats, read_catalog(spark, data_dir), prior_ratings)


def genre_charts(
    spark: SparkSession,
    data_dir: str,
    min_ratings: int = CHART_MIN_RATINGS,
    length: int = CHART_LENGTH,
) -> DataFrame:
    """Return the top-rated movies in each genre."""
    stats = item_stats(read_ratings(spark, data_dir))
    return charts.genre_charts(
        stats, read_catalog(spark, data_dir), min_ratings, length
    )


def monthly_chart_history(
    spark: SparkSession,
    data_dir: str,
    min_ratings: int = CHART_MIN_RATINGS,
    length: int = CHART_LENGTH,
) -> DataFrame:
    """Build monthly snapshots of the chart to track position changes.

    Ratings accumulate by event-time month (UTC), including late-arriving ones. Months with no ratings are
    skipped, and `previous_position` is null for a movie that was not in the previous chart.
    """
    return charts.monthly_charts(
        read_ratings(spark, data_dir),
        read_catalog(spark, data_dir),
        min_ratings,
        length,
    )
