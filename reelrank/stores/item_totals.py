"""Per-item rating counts and means, updated incrementally from new files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.joins import attach, collect_if_small
from reelrank.operators.parsing import parse_rating_lines
from reelrank.sources.folders import Folder
from reelrank.sources.inputs import conform_to_schema, create_dataframe
from reelrank.sources.tables import VersionStore
from reelrank.sources.workspace import materialize

TOTALS_SCHEMA = "item_id BIGINT, n_ratings BIGINT, total DOUBLE, n_added BIGINT"
FILES_SCHEMA = "file_name STRING"

MAX_NAMES_IN_FILTER = 1000


class ItemTotals:
    """Versioned per-item totals. Each version also records the processed file names to prevent double counting."""

    def __init__(self, folder: Folder) -> None:
        self._versions = VersionStore(folder)

    def exists(self) -> bool:
        return self._versions.count() > 0

    def start_from(self, history: DataFrame) -> None:
        """Initialize the totals from valid historical ratings."""
        self._publish(
            _aggregate_item_totals(history).withColumn("n_added", F.lit(0)),
            create_dataframe(history.sparkSession, [], FILES_SCHEMA),
        )

    def add_files(self, lines: DataFrame) -> None:
        """Add the lines of complete files to the totals, skipping file names that were already processed."""
        latest = self._versions.latest()
        processed_files = (latest / "files").read(FILES_SCHEMA)
        new_files = materialize(
            lines.select("file_name")
            .distinct()
            .join(processed_files, "file_name", "left_anti")
        )
        deltas = _aggregate_item_totals(
            parse_rating_lines(_filter_lines_by_file(new_files, lines)).accepted(
                "item_id", "rating"
            )
        )
        combined = (
            (latest / "totals")
            .read(TOTALS_SCHEMA)
            .unionByName(deltas.withColumn("n_added", F.col("n_ratings")))
        )
        totals = combined.groupBy("item_id").agg(
            *(F.sum(column).alias(column) for column in combined.columns[1:])
        )
        self._publish(totals, processed_files.union(new_files))

    def read(self) -> DataFrame:
        totals = (self._versions.latest() / "totals").read(TOTALS_SCHEMA)
        mean = F.col("total") / F.col("n_ratings")
        return totals.select(
            "item_id", "n_ratings", mean.alias("avg_rating"), "n_added"
        )

    def _publish(self, totals: DataFrame, files: DataFrame) -> None:
        with self._versions.next().staged() as staging_dir:
            staging_dir.write_tables(
                {"totals": conform_to_schema(totals, TOTALS_SCHEMA), "files": files}
            )


def _filter_lines_by_file(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Keep only lines from `files`. A short file list is pushed down as a predicate so the scan skips other data."""
    file_names = collect_if_small(files, MAX_NAMES_IN_FILTER)
    if file_names is None:
        return attach(lines, files, "file_name", "left_semi")
    return lines.filter(F.col("file_name").isin(file_names["file_name"].to_pylist()))


def _aggregate_item_totals(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("item_id").agg(
        F.count("*").alias("n_ratings"), F.sum("rating").alias("total")
    )
