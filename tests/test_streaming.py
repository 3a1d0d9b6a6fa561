"""Check that final streaming results are independent of batch boundaries, arrival order and restarts."""

from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.sql.streaming import StreamingQuery
from reelrank.streaming import jobs, jobs_sql
from tests.brute_force import (
    recommend_top_n,
    read_eligible_vectors,
    read_saved_vectors,
    select,
    solve_ridge,
)
from tests.messy_tables import messy_tables
from tests.support import (
    add_file,
    assert_same_rows,
    query_duckdb,
    collect_sorted_rows,
    stopped_before_publishing,
    write_tables,
)

# Maps each job to its source table and the last output written by its second micro-batch.
STREAMS = {
    "stream_load_ratings": ("rating_lines", "ratings/batch=1"),
    "stream_top_rated_items": ("ratings", "chart/version=1"),
    "stream_weekly_chart": ("ratings", "weekly_charts/version=1"),
    "stream_current_item_stats": ("ratings", "item_stats/version=1"),
    "stream_model_error": ("ratings", "model_error/version=1"),
    "stream_new_user_recommendations": ("new_ratings", "new_user_lists/version=1"),
}


def expected_final_table(job_name: str, data_dir: str):
    if job_name != "stream_new_user_recommendations":
        return query_duckdb(data_dir, getattr(jobs_sql, job_name.upper()))
    ratings = select(
        data_dir,
        """FROM signed_up SEMI JOIN item_factors USING (item_id)
        QUALIFY count(DISTINCT item_id) OVER (PARTITION BY user_id) >= 10""",
    )
    return recommend_top_n(
        solve_ridge(ratings, "user_id", read_saved_vectors(data_dir, "item")),
        read_eligible_vectors(data_dir),
        ratings,
    )


def test_new_user_recommendations(spark, data_dir):
    job_name = "stream_new_user_recommendations"
    assert_same_rows(
        jobs.stream_new_user_recommendations(spark, data_dir),
        expected_final_table(job_name, data_dir),
    )


@pytest.mark.parametrize("name", STREAMS)
def test_stream_recovers_from_failures_and_processes_new_files(
    spark, messy_dir, tmp_path, output, monkeypatch, name
):
    (table, last_output), job, run_stream = (
        STREAMS[name],
        getattr(jobs, name),
        jobs.run_stream,
    )
    rows = messy_tables()[table]
    input_dir = write_tables(tmp_path, **{**messy_tables(), table: rows[2::3]})
    add_file(input_dir, table, rows[1::3])
    with stopped_before_publishing(last_output):
        job(spark, input_dir, output.path, files_per_batch=1)

    def run_stream_failing_before_commit(stream, handle_batch, *args, **kwargs):
        def handle_batch_then_fail(batch_df, batch_id):
            handle_batch(batch_df, batch_id)
            raise RuntimeError("stopped before the batch is marked done")

        run_stream(stream, handle_batch_then_fail, *args, **kwargs)

    with monkeypatch.context() as patched, pytest.raises(
        Exception, match="marked done"
    ):
        patched.setattr(jobs, "run_stream", run_stream_failing_before_commit)
        job(spark, input_dir, output.path, files_per_batch=1)

    add_file(input_dir, table, rows[0::3])
    for _ in range(2):
        assert_same_rows(
            job(spark, input_dir, output.path, files_per_batch=1),
            expected_final_table(name, messy_dir),
        )
    assert sorted(
        path.name for path in Path(output.path).glob("progress/commits/[0-9]")
    ) == ["0", "1", "2"]


def test_streamed_lines_are_quarantined_once(spark, tmp_path, output):
    # The malformed lines are synthetic test data.
    input_dir = write_tables(
        tmp_path,
        rating_lines=[(1, "a", "1::2::4"), (2, "a", "broken"), (3, "a", "broken")],
    )
    add_file(
        input_dir, "rating_lines", [(4, "b", "1::2::4.00::never"), (5, "b", "1::2::x")]
    )
    assert collect_sorted_rows(
        jobs.stream_load_ratings(spark, input_dir, output.path, files_per_batch=1)
    ) == [(1, 2, 4.0, None)]
    quarantined_df = (
        (output / "quarantine").read().select("line_id", "file_name", "reason")
    )
    assert collect_sorted_rows(quarantined_df) == [
        (2, "a", "too_few_fields"),
        (3, "a", "too_few_fields"),
        (5, "b", "bad_rating"),
    ]
    assert spark.read.format("statestore").load((output / "progress").path).count() == 1


@pytest.mark.parametrize("files_per_batch", [1, 2])
def test_superseded_rating_does_not_affect_mean(spark, tmp_path, files_per_batch):
    input_dir = write_tables(tmp_path, ratings=[(1, 1, 1e17), (2, 1, 4.0)])
    add_file(input_dir, "ratings", [(1, 1, 3.0, datetime(2020, 1, 1, tzinfo=UTC))])
    assert collect_sorted_rows(
        jobs.stream_current_item_stats(
            spark, input_dir, files_per_batch=files_per_batch
        )
    ) == [(1, 2, 3.5)]


def test_small_batch_updates_only_affected_state_and_item(
    spark, tmp_path, output, monkeypatch
):
    input_dir = write_tables(
        tmp_path,
        ratings=[(user, item, 3.0) for user in range(50) for item in range(20)],
    )
    jobs.stream_current_item_stats(spark, input_dir, output.path)
    add_file(input_dir, "ratings", [(1, 7, 5.0)])
    progress = []
    monkeypatch.setattr(
        StreamingQuery, "stop", lambda query: progress.append(query.lastProgress)
    )
    jobs.stream_current_item_stats(spark, input_dir, output.path)
    assert (progress[0].numInputRows, progress[0].stateOperators[0].numRowsUpdated) == (
        1,
        1,
    )
    assert collect_sorted_rows(
        (output / "item_stats/version=1").read(jobs.CURRENT_STATS)
    ) == [(7, 50, 3.04)]


def test_late_rating_republishes_only_affected_week(spark, tmp_path, output):
    sunday = datetime(2020, 1, 5, 23, 59, tzinfo=UTC)
    monday = datetime(2023, 1, 2, tzinfo=UTC)
    input_dir = write_tables(
        tmp_path,
        ratings=[(1, 1, 4.0, sunday), (1, 2, 1.0, sunday), (1, 1, 4.0, monday)],
    )
    jobs.stream_weekly_chart(spark, input_dir, output.path)
    add_file(input_dir, "ratings", [(2, 2, 2.0, sunday)])
    jobs.stream_weekly_chart(spark, input_dir, output.path)
    republished_df = (output / "weekly_charts/version=1").read(jobs.WEEKLY_CHARTS)
    assert collect_sorted_rows(republished_df) == [
        (date(2019, 12, 30), 1, 2, 2, 1.5),
        (date(2019, 12, 30), 2, 1, 1, 4.0),
    ]
