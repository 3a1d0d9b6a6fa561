from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reelrank.plans import upkeep, upkeep_sql
from reelrank.sources.inputs import create_dataframe, read_table
from tests.messy_tables import messy_tables
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    query_duckdb,
    collect_sorted_rows,
    stopped_before_publishing,
    write_tables,
    get_modification_times,
)


def test_retried_batch_is_not_appended_twice(spark, tmp_path, output):
    input_dir = write_tables(
        tmp_path,
        ratings=[(1, item, 3.0) for item in range(30)],
        new_ratings=[(1, 1, 3.0)] * 2,
    )
    initial_rows = collect_sorted_rows(
        upkeep.append_ratings(spark, input_dir, output.path)
    )
    assert (
        collect_sorted_rows(upkeep.append_ratings(spark, input_dir, output.path))
        == initial_rows
    )
    appended_df = upkeep.append_ratings(
        spark, input_dir, output.path, batch_name="another"
    )
    assert collect_sorted_rows(appended_df) == sorted(initial_rows + [(1, 1, 3.0)] * 2)
    next_day_dir = write_tables(tmp_path / "next", new_ratings=[(2, 2, 1.0)] * 2)
    assert (
        upkeep.append_ratings(spark, next_day_dir, output.path).count()
        == len(initial_rows) + 4
    )


def test_upsert_handles_duplicates_and_nulls(spark, tmp_path, output):
    def upsert(day: str, *lines: str | None):
        existing_ratings = [
            (1, 1, 3.0),
            (1, 1, 3.0),
            (1, 1, 2.0),
            (1, 2, None),
            (None, 1, 1.0),
            (1, None, 1.0),
        ]
        input_dir = write_tables(
            tmp_path / day,
            ratings=existing_ratings,
            rating_lines=[(7, day, line) for line in lines],
        )
        return collect_sorted_rows(
            upkeep.upsert_ratings(spark, input_dir, output.path).select(
                "item_id", "rating", "action"
            )
        )

    # These synthetic lines all share one line ID, and some are deliberately malformed.
    monday_rows = upsert(
        "monday", "1::1::1::5", "1::1::1::5", "1::2::4", None, "", "", "1::x::4"
    )
    assert monday_rows == [(1, 1.0, "updated"), (2, 4.0, "inserted")]
    expected_rejects = [
        (None, "too_few_fields"),
        ("", "blank"),
        ("", "blank"),
        ("1::x::4", "bad_item_id"),
    ]
    assert collect_sorted_rows((output / "quarantine/version=0").read()) == [
        (7, "monday", *reject) for reject in expected_rejects
    ]
    assert upsert("tuesday", "1::1::5", "1::2::2::0") == [
        (1, 1.0, "kept"),
        (2, 2.0, "updated"),
    ]
    assert upsert("wednesday") == [(1, 1.0, "kept"), (2, 2.0, "kept")]


def test_catalog_merge_is_idempotent(spark, messy_dir, output):
    first_df, second_df = (
        upkeep.merge_catalog(spark, messy_dir, output.path) for _ in range(2)
    )
    assert collect_sorted_rows(first_df.drop("action")) == collect_sorted_rows(
        second_df.drop("action")
    )
    assert collect_sorted_rows(second_df.select("action").distinct()) == [
        ("retained",),
        ("unchanged",),
    ]
    assert (output / "quarantine/version=0").read().count() == 4


@pytest.mark.parametrize("stopped", [False, True])
def test_refresh_counts_each_file_once_regardless_of_batching(
    spark, messy_dir, tmp_path, output, stopped
):
    tables = messy_tables()
    single_file_lines = [
        line for line in tables["rating_lines"] if line[1].startswith("part 3")
    ]
    dir_with_history = write_tables(
        tmp_path / "a", ratings=tables["ratings"], rating_lines=single_file_lines
    )
    upkeep.refresh_item_stats(spark, dir_with_history, output.path)
    dir_without_history = write_tables(
        tmp_path / "b", rating_lines=tables["rating_lines"]
    )
    if stopped:
        with stopped_before_publishing("version=2"):
            upkeep.refresh_item_stats(spark, dir_without_history, output.path)
    else:
        upkeep.refresh_item_stats(spark, dir_without_history, output.path)
    refreshed_df = upkeep.refresh_item_stats(spark, dir_without_history, output.path)
    assert_same_rows(
        refreshed_df, query_duckdb(messy_dir, upkeep_sql.REFRESH_ITEM_STATS)
    )


def test_refresh_handles_batch_with_many_files(spark, tmp_path, output):
    for n_files in (1200, 2500):
        input_dir = write_tables(
            tmp_path / str(n_files),
            rating_lines=[(n, f"f{n}", "1::1::4") for n in range(n_files)],
        )
        assert collect_sorted_rows(
            upkeep.refresh_item_stats(spark, input_dir, output.path)
        ) == [(1, n_files, 4.0, n_files)]


def test_user_erasure_never_writes_erased_rows_and_is_idempotent(
    spark, tmp_path, output
):
    year_end = datetime(2020, 12, 31, 23, 59, 59, tzinfo=UTC)
    new_year = datetime(2021, 1, 1, tzinfo=UTC)
    retained_rows = [
        (2, 1, 1.0, year_end),
        (2, None, None, new_year),
        (3, 1, 1.0),
        (3, 1, 1.0),
    ]
    retained_rows += [(None, 1, 1.0, year_end)]
    input_dir = write_tables(
        tmp_path,
        ratings=[(1, 1, 1.0, year_end), (1, None, None), *retained_rows],
        predictions=[(2, 1, 1.0, "m")],
        user_factors=[(1, [1.0]), (2, [2.0])],
    )
    with stopped_before_publishing("/tables"):
        upkeep.erase_users(spark, input_dir, output.path)
    assert collect_sorted_rows(upkeep.erase_users(spark, input_dir, output.path)) == [
        (1, 2, 0, 1)
    ]
    assert_same_rows(
        read_table(spark, (output / "tables").path, "ratings"),
        create_arrow_table("ratings", retained_rows),
    )
    assert all(
        1 not in pq.read_table(file)["user_id"].to_pylist()
        for file in Path(output.path).rglob("part-*")
    )

    mtimes_before = get_modification_times(output)
    upkeep.erase_users(spark, input_dir, output.path)
    assert get_modification_times(output) == mtimes_before
    other_users_df = create_dataframe(
        spark, [(2,), (2,), (9,), (None,)], "user_id BIGINT"
    )
    with pytest.raises(ValueError, match="other settings or inputs"):
        upkeep.erase_users(spark, input_dir, output.path, users=other_users_df)
    assert collect_sorted_rows(
        upkeep.erase_users(spark, (output / "tables").path, users=other_users_df)
    ) == [(2, 2, 1, 1), (9, 0, 0, 0)]
