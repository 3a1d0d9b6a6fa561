"""Test that jobs refuse to resume after their inputs change, even if the file sizes are unchanged."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reelrank.jobs import JOBS
from tests.support import create_arrow_table, stopped_before_publishing, write_tables


@pytest.mark.parametrize(
    "name, first_output",
    [
        ("full_run", "/ratings"),
        ("recommend_items", "/ratings"),
        ("als_grid_search", "=0"),
        ("als_warm_start", "=0"),
    ],
)
def test_resume_fails_when_an_input_rating_changes(
    spark, tmp_path, output, name, first_output
):
    def write_inputs(rating: int) -> list[int]:
        tables = {
            "ratings": [(1, 1, float(rating))],
            "rating_lines": [(1, "f", f"1::1::{rating}")],
        }
        paths = [
            Path(input_dir, f"{table}.parquet", "part-0.parquet") for table in tables
        ]
        for path, (table, rows) in zip(paths, tables.items()):
            pq.write_table(create_arrow_table(table, rows), path, compression="none")
        return [path.stat().st_size for path in paths]

    input_dir = write_tables(tmp_path, item_factors=[(1, [1.0] * 8)])
    file_sizes = write_inputs(5)
    with stopped_before_publishing(first_output):
        JOBS[name](spark, input_dir, output.path)
    assert write_inputs(1) == file_sizes
    with pytest.raises(ValueError, match="other settings or inputs"):
        JOBS[name](spark, input_dir, output.path)
