"""Jobs that incrementally update stored tables.

The first run in an `output_dir` initialises the target table from the tables in the data folder. Every run
then applies that folder's incoming batch. Rerunning a job with the same batch is idempotent.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from reelrank.functions.splitting import TRAIN, in_split
from reelrank.operators.erasure import find_inactive_users, count_rows_per_user
from reelrank.operators.joins import attach
from reelrank.operators.matrix import with_split
from reelrank.operators.merging import merge_titles
from reelrank.operators.parsing import parse_catalog_lines, parse_rating_lines
from reelrank.plans.inputs import read_catalog, read_new_ratings, read_ratings
from reelrank.session import run_concurrently
from reelrank.sources.inputs import (
    compute_fingerprint,
    compute_input_digest,
    read_table,
    table_path,
)
from reelrank.sources.schemas import INPUT_SCHEMAS, RATINGS_SCHEMA
from reelrank.sources.tables import AppendTable, VersionedTable
from reelrank.sources.workspace import materialize, resolve_output_folder
from reelrank.stores.current_ratings import CurrentRatings
from reelrank.stores.deliveries import quarantine
from reelrank.stores.item_totals import ItemTotals

# Maps each table containing user data to its row count column in the erasure report.
PERSONAL_TABLES = {
    "ratings": "n_ratings",
    "predictions": "n_predictions",
    "user_factors": "n_vectors",
}


def append_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_name: str | None = None,
) -> DataFrame:
    """Append a batch of sign-up ratings to the stored training set without replacing existing rows.

    Each batch is appended once per `batch_name`, which defaults to a fingerprint of its rows.
    """
    table = AppendTable(
        resolve_output_folder(spark, output_dir, "append_ratings") / "training_set",
        RATINGS_SCHEMA,
    )
    if not table.has("history"):
        table.append(
            with_split(read_ratings(spark, data_dir)).filter(in_split(TRAIN)), "history"
        )
    batch = read_new_ratings(spark, data_dir)
    table.append(batch, f"new-{batch_name or compute_fingerprint(batch)}")
    return table.read()


def upsert_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming rating lines into the current ratings table, keyed by user and item.

    Keeps the latest rating per key, breaking ties by highest rating. `action` is `inserted`, `updated`
    or `kept`, depending on how the batch affected the row. Malformed lines are written to `quarantine`.
    """
    output = resolve_output_folder(spark, output_dir, "upsert_ratings")
    table = CurrentRatings(output / "current_ratings")
    if not table.merges():
        table.merge(read_ratings(spark, data_dir))
    parsed = parse_rating_lines(read_table(spark, data_dir, "rating_lines"))
    columns = "user_id", "item_id", "rating", "rated_at"
    parsed = parsed.materialized(*columns)
    updates = parsed.accepted(*columns)
    run_concurrently(
        spark,
        lambda: quarantine(parsed, output),
        lambda: table.merge(updates, materialized=True),
    )
    return table.read()


def merge_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge a catalog file into the stored catalog. Incoming titles take precedence, and no item is deleted.

    Keeps the last line for each id. `action` is `inserted`, `updated`, `unchanged`, or `retained` for an item
    missing from the file.
    """
    output = resolve_output_folder(spark, output_dir, "merge_catalog")
    table = VersionedTable(
        output / "catalog", f"{INPUT_SCHEMAS['movies']}, action STRING"
    )
    current_catalog = table.read() if table.count() else read_catalog(spark, data_dir)
    parsed = parse_catalog_lines(read_table(spark, data_dir, "movie_lines"))
    merged = merge_titles(
        current_catalog, parsed.accepted("line_id", "item_id", "title")
    )
    run_concurrently(
        spark, lambda: quarantine(parsed, output), lambda: table.replace(merged)
    )
    return table.read().select("item_id", "title", "action")


def refresh_item_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each item's rating count and mean, processing only the incoming batch.

    Files are tracked by name and counted once. `n_added` is the number of an item's ratings ingested from files.
    """
    totals = ItemTotals(
        resolve_output_folder(spark, output_dir, "refresh_item_stats") / "item_stats"
    )
    if not totals.exists():
        totals.start_from(read_ratings(spark, data_dir))
    totals.add_files(read_table(spark, data_dir, "rating_lines"))
    return totals.read()


def erase_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = "2021-01-01",
    users: DataFrame | None = None,
) -> DataFrame:
    """Write ratings, predictions and user factors without the selected users, and report rows removed per user.

    Erases the given `users` (user_id), or by default all users whose last rating is before `cutoff` (UTC).
    `<output_dir>/tables` becomes a data folder with all other rows unchanged. The three tables are committed
    atomically and filtered before writing, so even an interrupted run leaves no copy of an erased row.
    Repeating an erasure is idempotent. To erase more users, pass that folder as `data_dir` with a new `output_dir`.
    """
    tables = {name: read_table(spark, data_dir, name) for name in PERSONAL_TABLES}
    if users is None:
        users = find_inactive_users(
            tables["ratings"], datetime.fromisoformat(cutoff).replace(tzinfo=UTC)
        )
    users = materialize(users.select("user_id").dropna().distinct())
    output = resolve_output_folder(spark, output_dir, "erase_users")
    input_digest = compute_input_digest(
        spark, *(table_path(data_dir, name) for name in tables)
    )
    output.claim({"inputs": input_digest, "users": compute_fingerprint(users)})
    if not (output / "tables").exists():
        filtered_tables = {
            f"{name}.parquet": attach(df, users, "user_id", "left_anti")
            for name, df in tables.items()
        }
        with (output / "tables").staged() as staging:
            staging.write_tables(filtered_tables)
    return count_rows_per_user(
        users, {column: tables[name] for name, column in PERSONAL_TABLES.items()}
    )
