"""Test helpers for building input tables and comparing results."""

from collections.abc import Iterable
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from reelrank.session import BROADCAST_BYTES_KEY
from reelrank.sources.folders import Folder
from reelrank.sources.schemas import INPUT_SCHEMAS

# Simulate large inputs: prevent broadcasts, force skew join splitting, and make groups span Arrow batches.
LARGE_SCALE_CONF = {
    BROADCAST_BYTES_KEY: "800",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    "spark.sql.shuffle.partitions": "3",
}

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "ARRAY<FLOAT>": pa.list_(pa.float32()),
}


def create_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    fields = [column.split() for column in INPUT_SCHEMAS[table_name].split(", ")]
    schema = pa.schema(
        [(field_name, ARROW_TYPES[sql_type]) for field_name, sql_type in fields]
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def add_file(data_dir: Path | str, table_name: str, rows: list[tuple]) -> None:
    """Append a Parquet file to an input table. Rows may omit trailing columns."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all input tables to `data_dir` and return its path. Unspecified tables are empty."""
    for table_name in INPUT_SCHEMAS:
        add_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def query_duckdb(
    data_dir: str, sql: str, table_names: Iterable[str] = INPUT_SCHEMAS
) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in table_names:
            connection.register(
                table_name, pq.read_table(f"{data_dir}/{table_name}.parquet")
            )
        return connection.sql(sql).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Execute `df` and return the number of rows read by its Parquet scans."""

    def sum_scan_rows(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_scan_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_scan_rows(node.plan())
        if node.nodeName().startswith("Scan parquet"):
            return node.longMetric("numOutputRows").value()
        return sum(
            sum_scan_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_scan_rows(df._jdf.queryExecution().executedPlan())


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: pa.Table | pd.DataFrame,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within `tolerance`."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if isinstance(expected, pd.DataFrame):
        assert list(expected.columns) == actual.column_names
        nullable_schema = pa.schema(
            [field.with_nullable(True) for field in actual.schema]
        )
        expected = pa.Table.from_pandas(expected, nullable_schema, preserve_index=False)
    assert _column_types(actual) == _column_types(expected)
    assert len(actual) == len(expected)
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        actual_col, expected_col = (
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
        )
        if pa.types.is_list(actual_col.type):
            assert actual_col.value_lengths() == expected_col.value_lengths(), name
            actual_col, expected_col = actual_col.flatten(), expected_col.flatten()
        assert actual_col.is_null() == expected_col.is_null(), name
        actual_col, expected_col = (
            column.drop_null().to_numpy(zero_copy_only=False)
            for column in (actual_col, expected_col)
        )
        if actual_col.dtype.kind == "f":
            np.testing.assert_allclose(
                actual_col,
                expected_col,
                tolerance,
                tolerance,
                equal_nan=False,
                err_msg=name,
            )
        else:
            np.testing.assert_array_equal(actual_col, expected_col, err_msg=name)


def _column_types(table: pa.Table) -> list[tuple]:
    def normalize_type(arrow_type):
        if pa.types.is_list(arrow_type):
            return [arrow_type.value_type]
        return "timestamp" if pa.types.is_timestamp(arrow_type) else arrow_type

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


@contextmanager
def stopped_before_publishing(ending: str):
    """Inject a failure before an output is published, and assert that the block raises it.

    The failure occurs once the output whose path ends with `ending` is staged but not yet visible.
    """
    original_staged = Folder.staged

    @contextmanager
    def stage_and_fail(folder):
        with original_staged(folder) as staging_folder:
            yield staging_folder
            if folder.path.endswith(ending):
                raise RuntimeError("stopped on purpose")

    with patch.object(Folder, "staged", stage_and_fail), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def get_modification_times(folder: Folder) -> dict[Path, int]:
    """Return the modification time in nanoseconds of each file under `folder`, excluding staging files."""
    files = (
        path
        for path in Path(folder.path).rglob("*")
        if path.is_file() and "_draft" not in str(path)
    )
    return {path: path.stat().st_mtime_ns for path in files}
