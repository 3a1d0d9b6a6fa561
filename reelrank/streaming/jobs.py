"""Streaming jobs. Each returns the final state of its output table when the stream terminates.

When restarted with the same `output_dir`, a job processes only new files. No job uses a watermark,
because ratings can arrive over a year late and none may be dropped. `files_per_batch` limits the micro-batch
size, and `every` sets a trigger interval (such as "1 minute") that keeps the job running. Each batch writes a
table version; a running job deletes versions it wrote once the latest `keep_versions` no longer depend on them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank import defaults
from reelrank.functions.dates import utc_month, utc_week
from reelrank.functions.numbers import root_mean_square
from reelrank.operators.charts import top_chart
from reelrank.operators.fold_in import running_user_equations, solve_user_equations
from reelrank.operators.joins import attach
from reelrank.operators.matrix import (
    USER_ITEM_KEY,
    filter_timestamped,
    filter_valid_rows,
)
from reelrank.operators.merging import add_totals
from reelrank.operators.model import infer_vector_dimension
from reelrank.operators.parsing import parse_rating_lines
from reelrank.operators.ranking import get_top_n_per_group
from reelrank.operators.recommending import best_unseen
from reelrank.operators.statistics import item_stats
from reelrank.operators.training import AlsSettings
from reelrank.plans.inputs import read_catalog, read_eligible_items, read_saved_model
from reelrank.sources.buckets import fixed_partitions
from reelrank.sources.inputs import read_table, stream_table
from reelrank.sources.schemas import (
    RATING_QUARANTINE_SCHEMA,
    RECOMMENDATIONS_SCHEMA,
    TIMESTAMPED_RATINGS_SCHEMA,
)
from reelrank.sources.tables import AppendTable, VersionedTable
from reelrank.sources.workspace import materialize, resolve_output_folder
from reelrank.stores.models import ServedModel
from reelrank.streaming.running import run_stream
from reelrank.streaming.votes import VOTES_SCHEMA, compute_vote_deltas

KEEP_VERSIONS = 100

CHART = (
    "position BIGINT, item_id BIGINT, title STRING, avg_rating DOUBLE, n_ratings BIGINT"
)
WEEKLY_CHARTS = "week_start DATE, position BIGINT, item_id BIGINT, n_ratings BIGINT, avg_rating DOUBLE"
CURRENT_STATS = "item_id BIGINT, n_users BIGINT, avg_rating DOUBLE"
MODEL_ERRORS = (
    "month DATE, n_ratings BIGINT, n_scored BIGINT, rmse DOUBLE, squared_errors DOUBLE"
)


def stream_load_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Continuously ingest and deduplicate ratings, regardless of how late a duplicate arrives."""
    output = resolve_output_folder(spark, output_dir, "stream_load_ratings")
    ratings = AppendTable(output / "ratings", TIMESTAMPED_RATINGS_SCHEMA)
    quarantine = AppendTable(output / "quarantine", RATING_QUARANTINE_SCHEMA)

    parsed = parse_rating_lines(
        stream_table(spark, data_dir, "rating_lines", files_per_batch)
    )
    # Unlike dropDuplicates, an aggregation combines duplicates map-side, before the shuffle. A rating
    # is new if it was seen at only one batch timestamp, which Spark preserves when it replays a batch.
    new_ratings = (
        parsed.accepted(*USER_ITEM_KEY, "rating", "rated_at")
        .withColumn("seen_at", F.current_timestamp())
        .groupBy(*USER_ITEM_KEY, "rating", "rated_at")
        .agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
        .filter("is_new")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        quarantine.append(batch.filter(F.col("reason").isNotNull()), batch_id)
        ratings.append(batch.filter(F.col("reason").isNull()), batch_id)

    # Malformed lines bypass the aggregation so that they never enter the state store.
    combined = new_ratings.unionByName(parsed.rejected(), allowMissingColumns=True)
    run_stream(combined, write_batch, output, every, "update", large_state=True)
    return ratings.read()


def stream_top_rated_items(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    keep_versions: int | None = KEEP_VERSIONS,
) -> DataFrame:
    """Maintain the chart of top-rated items, overwriting it after every batch."""
    output = resolve_output_folder(spark, output_dir, "stream_top_rated_items")
    chart = VersionedTable(output / "chart", CHART, keep=keep_versions)
    catalog = read_catalog(spark, data_dir)
    stats = item_stats(
        filter_valid_rows(stream_table(spark, data_dir, "ratings", files_per_batch))
    )
    run_stream(
        stats,
        lambda batch, _: chart.replace(top_chart(materialize(batch), catalog)),
        output,
        every,
        "complete",
    )
    return chart.read()


def stream_weekly_chart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    keep_versions: int | None = KEEP_VERSIONS,
) -> DataFrame:
    """Maintain weekly charts of the most-rated items. Late ratings update their event-time week."""
    output = resolve_output_folder(spark, output_dir, "stream_weekly_chart")
    charts = VersionedTable(
        output / "weekly_charts", WEEKLY_CHARTS, ["week_start"], keep=keep_versions
    )
    ratings = filter_timestamped(
        filter_valid_rows(stream_table(spark, data_dir, "ratings", files_per_batch))
    )
    weekly_stats = ratings.groupBy(
        utc_week("rated_at").alias("week_start"), "item_id"
    ).agg(F.count("*").alias("n_ratings"), F.avg("rating").alias("avg_rating"))

    def upsert_charts(batch: DataFrame, _: int) -> None:
        # Counts only increase, so the only candidates are the week's previous top N and the updated items.
        updates = materialize(batch)
        existing = charts.read().join(
            updates.select("week_start").distinct(), "week_start", "left_semi"
        )
        unchanged = existing.join(updates, ["week_start", "item_id"], "left_anti").drop(
            "position"
        )
        order_by = [F.desc("n_ratings"), "item_id"]
        charts.revise(
            get_top_n_per_group(
                updates.unionByName(unchanged),
                ["week_start"],
                order_by,
                defaults.CHART_LENGTH,
            )
        )

    run_stream(weekly_stats, upsert_charts, output, every, "update", large_state=True)
    return charts.read()


def stream_current_item_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    keep_versions: int | None = KEEP_VERSIONS,
) -> DataFrame:
    """Maintain per-item counts and means using only each user's latest rating of the item.

    Means are computed from integer counts per rating value, so replaced ratings leave no floating-point drift.
    """
    output = resolve_output_folder(spark, output_dir, "stream_current_item_stats")
    votes = VersionedTable(
        output / "votes", VOTES_SCHEMA, ["item_id", "rating"], keep=keep_versions
    )
    stats = VersionedTable(
        output / "item_stats", CURRENT_STATS, ["item_id"], keep=keep_versions
    )

    def upsert_stats(batch: DataFrame, batch_id: int) -> None:
        deltas = materialize(batch.groupBy(*votes.keys).agg(F.sum("n").alias("n")))
        # Each table gets one version per batch, so a replayed batch can skip writes that were already committed.
        if votes.count() == batch_id:
            votes.revise(
                add_totals(votes.read(), deltas, *votes.keys).filter(F.col("n") > 0),
                touched=deltas,
            )
        if stats.count() == batch_id:
            affected = votes.read(
                lambda df: attach(
                    df, deltas.select("item_id").distinct(), "item_id", "left_semi"
                )
            )
            mean = F.sum(F.col("n") * F.col("rating")) / F.sum("n")
            stats.revise(
                affected.groupBy("item_id").agg(
                    F.sum("n").alias("n_users"), mean.alias("avg_rating")
                )
            )

    ratings = filter_valid_rows(
        stream_table(spark, data_dir, "ratings", files_per_batch)
    )
    run_stream(
        compute_vote_deltas(ratings, fixed_partitions(output)),
        upsert_stats,
        output,
        every,
        "update",
        large_state=True,
    )
    return stats.read()


def stream_model_error(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    keep_versions: int | None = KEEP_VERSIONS,
) -> DataFrame:
    """Monitor drift by tracking the saved model's monthly prediction coverage and RMSE."""
    output = resolve_output_folder(spark, output_dir, "stream_model_error")
    report = VersionedTable(
        output / "model_error", MODEL_ERRORS, ["month"], keep=keep_versions
    )
    ratings = filter_timestamped(
        filter_valid_rows(stream_table(spark, data_dir, "ratings", files_per_batch))
    )
    model = ServedModel(read_saved_model(spark, data_dir))

    def upsert_metrics(batch: DataFrame, batch_id: int) -> None:
        if report.count() > batch_id:
            return
        deltas = model.score(batch).select(
            utc_month("rated_at").alias("month"),
            F.lit(1).alias("n_ratings"),
            F.col("prediction").isNotNull().cast("long").alias("n_scored"),
            F.zeroifnull(F.pow(F.col("rating") - F.col("prediction"), 2)).alias(
                "squared_errors"
            ),
        )
        monthly_totals = add_totals(report.read(), deltas, "month")
        report.revise(
            monthly_totals.withColumn(
                "rmse", root_mean_square(F.col("squared_errors"), F.col("n_scored"))
            )
        )

    run_stream(ratings, upsert_metrics, output, every)
    return report.read().drop("squared_errors")


def stream_new_user_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    keep_versions: int | None = KEEP_VERSIONS,
) -> DataFrame:
    """Generate recommendations once a new user has rated ten items, and refresh them on each later rating."""
    output = resolve_output_folder(spark, output_dir, "stream_new_user_recommendations")
    recommendations = VersionedTable(
        output / "new_user_lists",
        RECOMMENDATIONS_SCHEMA,
        ["user_id"],
        keep=keep_versions,
    )
    item_factors = read_table(spark, data_dir, "item_factors")
    eligible_items = materialize(read_eligible_items(spark, data_dir))
    rank = infer_vector_dimension(item_factors)
    user_equations = running_user_equations(
        filter_valid_rows(
            stream_table(spark, data_dir, "new_ratings", files_per_batch)
        ),
        item_factors,
        rank,
    )

    def upsert_recommendations(batch: DataFrame, _: int) -> None:
        updated_users = materialize(
            batch.filter(F.size("rated") >= defaults.SIGNUP_MIN_ITEMS)
        )
        user_factors = solve_user_equations(updated_users, AlsSettings(rank))
        seen_items = updated_users.select(
            "user_id", F.explode("rated").alias("item_id")
        )
        recommendations.revise(
            best_unseen(user_factors, eligible_items, seen_items, rank), updated_users
        )

    run_stream(
        user_equations,
        upsert_recommendations,
        output,
        every,
        "update",
        large_state=True,
    )
    return recommendations.read()
