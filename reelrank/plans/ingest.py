"""Jobs that ingest and validate raw files and sign-up ratings."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import audit
from reelrank.operators.parsing import (
    file_verdicts,
    parse_catalog_lines,
    parse_rating_lines,
)
from reelrank.plans.inputs import read_catalog
from reelrank.sources.inputs import to_ratings_df, read_table
from reelrank.sources.tables import VersionStore
from reelrank.sources.text import read_text_lines
from reelrank.sources.workspace import resolve_output_folder
from reelrank.stores.deliveries import store_delivery

RATING_COLUMNS = ["line_id", "user_id", "item_id", "rating"]
CATALOG_COLUMNS = ["line_id", "item_id", "title"]


def load_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    files: str | None = None,
) -> DataFrame:
    """Parse raw rating lines into typed rows, quarantining malformed lines with their file name and a reason.

    `files` specifies plain or gzipped text files to read instead of the `rating_lines` table. If
    `strict` is set, any malformed line fails the job.
    """
    lines = (
        read_text_lines(spark, files)
        if files
        else read_table(spark, data_dir, "rating_lines")
    )
    version_store = VersionStore(
        resolve_output_folder(spark, output_dir, "load_ratings") / "loaded_ratings"
    )
    return store_delivery(
        parse_rating_lines(lines), RATING_COLUMNS, version_store.next(), strict
    )


def load_items(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    files: str | None = None,
) -> DataFrame:
    """Parse raw catalog lines into IDs and titles, quarantining malformed lines with a reason.

    `files` specifies UTF-8 text files to read instead of the `movie_lines` table. If `strict` is set,
    any malformed line fails the job.
    """
    lines = (
        read_text_lines(spark, files)
        if files
        else read_table(spark, data_dir, "movie_lines")
    )
    version_store = VersionStore(
        resolve_output_folder(spark, output_dir, "load_items") / "loaded_items"
    )
    return store_delivery(
        parse_catalog_lines(lines), CATALOG_COLUMNS, version_store.next(), strict
    )


def new_user_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch: DataFrame | Iterable[Sequence] | None = None,
) -> DataFrame:
    """Store sign-up ratings and report which users are ready for recommendations.

    `batch` is a DataFrame or inline (user, item, rating) rows and defaults to the `new_ratings` table. A user is
    `ready` if their ID is not in the stored ratings and they rated at least ten distinct catalog items from 1 to 5.
    The check is informational; no job filters out users who fail it.
    """
    ratings = to_ratings_df(
        spark, read_table(spark, data_dir, "new_ratings") if batch is None else batch
    )
    version_store = VersionStore(
        resolve_output_folder(spark, output_dir, "new_user_ratings") / "signup_ratings"
    )
    signup_ratings = version_store.next().write_once(ratings)
    return audit.check_signups(
        signup_ratings,
        read_catalog(spark, data_dir),
        read_table(spark, data_dir, "ratings"),
    )


def validate_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per file and validation status, as a dry run before loading a batch.

    A line's `verdict` is the first of `blank`, `too_few_fields`, `bad_user_id`, `bad_item_id`, `bad_rating`
    and `off_scale` that applies, otherwise `ok`. `load_ratings` accepts `off_scale` and `ok` lines.
    """
    return file_verdicts(
        parse_rating_lines(read_table(spark, data_dir, "rating_lines"))
    )


def audit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a single-row data quality report on the stored ratings, to review before using charts or models.

    All counts except `n_rows` and `n_unusable` cover valid rows only. `n_repeats` counts exact duplicates beyond
    the first occurrence, a user-item pair is conflicting if it has multiple distinct ratings, and `density` is
    the observed fraction of the user-item matrix.
    """
    return audit.audit_ratings(
        read_table(spark, data_dir, "ratings"), read_catalog(spark, data_dir)
    )
