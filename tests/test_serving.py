import numpy as np
import pandas as pd
import pytest
from reelrank.plans import serving, serving_sql
from reelrank.session import BROADCAST_BYTES_KEY, overridden
from tests.brute_force import (
    recommend_top_n,
    read_eligible_vectors,
    read_saved_vectors,
    select,
    solve_ridge,
    build_vector_table,
)
from tests.support import (
    assert_same_rows,
    query_duckdb,
    get_physical_plan,
    collect_sorted_rows,
    count_scanned_rows,
    stopped_before_publishing,
    write_tables,
)


def test_unseen_candidates_are_filtered_per_user(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        new_ratings=[(0, 10, 1.0), (1, 20, 1.0), (1, 99, 1.0)],
        movies=[(10,), (20,), (30,)],
    )
    assert collect_sorted_rows(serving.unseen_candidates(spark, input_dir)) == [
        (0, 20),
        (0, 30),
        (1, 10),
        (1, 30),
    ]


@pytest.mark.parametrize("broadcast_bytes", ["1000000", "800"])
def test_score_pairs_shuffles_pairs_once_regardless_of_user_factors_size(
    spark, tmp_path, broadcast_bytes
):
    edge_cases = [
        (1, 2, None),
        (2, 1, 1.0),
        (3, 3, 1.0),
        (None, 1, 1.0),
        (4, None, 1.0),
        (5, 99, 1.0),
        (99, 1, 1.0),
    ]
    input_dir = write_tables(
        tmp_path,
        ratings=[(1, 1, 3.0)] * 500 + edge_cases,
        user_factors=[(user, [user]) for user in (2, *range(50))] + [(None, [1.0])],
        item_factors=[(item, [10 * item]) for item in (1, 2, 3, 3)],
    )
    with overridden(
        spark,
        {
            BROADCAST_BYTES_KEY: broadcast_bytes,
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        scored = serving.score_pairs(spark, input_dir)
        assert get_physical_plan(scored).count(
            "Exchange hashpartitioning"
        ) == 1 + get_physical_plan(scored).count("SortMergeJoin")
        assert get_physical_plan(scored).count("_salt") == 0
        assert collect_sorted_rows(scored) == [
            (1, 1, 10.0),
            (1, 2, 20.0),
            *[(2, 1, 20.0)] * 2,
            *[(3, 3, 90.0)] * 2,
        ]


def test_fold_in_users(spark, data_dir):
    ratings = select(data_dir, "FROM signed_up SEMI JOIN item_factors USING (item_id)")
    user_factors = solve_ridge(ratings, "user_id", read_saved_vectors(data_dir, "item"))
    assert_same_rows(
        serving.fold_in_users(spark, data_dir),
        build_vector_table(user_factors, ratings.user_id, "user_id"),
    )


def test_fold_in_items(spark, data_dir):
    known_user_ratings_sql = "FROM rated SEMI JOIN user_factors USING (user_id)"
    ratings = select(
        data_dir, f"{known_user_ratings_sql} ANTI JOIN item_factors USING (item_id)"
    )
    item_factors = solve_ridge(ratings, "item_id", read_saved_vectors(data_dir, "user"))
    assert_same_rows(
        serving.fold_in_items(spark, data_dir),
        build_vector_table(item_factors, ratings.item_id, "item_id"),
    )


def expected_refreshed_recommendations(data_dir: str) -> pd.DataFrame:
    history = select(
        data_dir,
        """FROM (FROM rated UNION ALL BY NAME FROM delivered)
        WHERE user_id IN (SELECT user_id FROM delivered SEMI JOIN item_factors USING (item_id))""",
    )
    user_factors = solve_ridge(history, "user_id", read_saved_vectors(data_dir, "item"))
    existing = (
        query_duckdb(data_dir, serving_sql.RECOMMEND_ALL_USERS)
        .to_pandas()
        .drop(columns="title")
    )
    updates = recommend_top_n(user_factors, read_eligible_vectors(data_dir), history)
    return pd.concat(
        [
            existing[~existing.user_id.isin(user_factors)].assign(refreshed=False),
            updates.assign(refreshed=True),
        ]
    )


def test_refresh_replaces_recommendations_for_affected_users(spark, data_dir):
    assert_same_rows(
        serving.refresh_recommendations(spark, data_dir),
        expected_refreshed_recommendations(data_dir),
    )


def test_refresh_is_atomic_and_idempotent(spark, messy_dir, output):
    published = serving.recommend_all_users(spark, messy_dir, output.path).toArrow()
    with stopped_before_publishing("recommendations/version=1"):
        serving.refresh_recommendations(spark, messy_dir, output.path)
    assert_same_rows(
        serving.get_recommendations_table(output).read().drop("refreshed"),
        published,
        tolerance=0,
    )
    for _ in range(2):
        assert_same_rows(
            serving.refresh_recommendations(spark, messy_dir, output.path),
            expected_refreshed_recommendations(messy_dir),
        )
    assert_same_rows(
        serving.recommend_all_users(spark, messy_dir, output.path),
        published,
        tolerance=0,
    )


def test_refresh_can_remove_all_recommendations_for_a_user(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        ratings=[(9, 1, 4.0)] * 201,
        rating_lines=[(1, "f", "5::1::4")],
        movies=[(1, "Only")],
        user_factors=[(5, [1.0] * 8), (6, [0.5] * 8)],
        item_factors=[(1, [1.0] * 8)],
    )
    assert collect_sorted_rows(serving.refresh_recommendations(spark, input_dir)) == [
        (6, 1, 1, 4.0, False)
    ]


def test_refresh_handles_duplicates_missing_values_and_ineligible_items(
    spark, tmp_path
):
    stored_ratings = [
        (5, 2, 2.0),
        (5, 2, 2.0),
        (5, 4, None),
        (5, None, 1.0),
        (None, 4, 1.0),
        (5, 6, float("nan")),
    ]
    # Synthetic lines. Items 3 and 7 have factor vectors but too few ratings, and item 99 has no factor vector.
    lines = ["5::3::5", "5::3::5", "5::7::1", "5::99::1", "6::99::1", "", "::4::1"]
    input_dir = write_tables(
        tmp_path,
        ratings=[(9, item, 4.0) for item in (2, 4, 6)] * 201 + stored_ratings,
        rating_lines=[(n, "f", line) for n, line in enumerate(lines)],
        movies=[(item,) for item in range(2, 8)],
        item_factors=[(item, [1.0]) for item in range(2, 8)],
    )
    shrunk_mean = pytest.approx(3 / 1.1)
    expected = [(5, 1, 4, shrunk_mean, True), (5, 2, 6, shrunk_mean, True)]
    assert (
        collect_sorted_rows(serving.refresh_recommendations(spark, input_dir))
        == expected
    )


def test_reading_refreshed_recommendations_scans_each_row_once(
    spark, messy_dir, output
):
    n_scanned = count_scanned_rows(
        serving.refresh_recommendations(spark, messy_dir, output.path)
    )
    base, delta = (
        serving.get_recommendations_table(output).version(version).read()
        for version in (0, 1)
    )
    assert (
        0 < n_scanned <= base.count() + delta.count() + delta.where("_erased").count()
    )


def test_earlier_batch_is_counted_once_whether_or_not_merged_into_ratings(
    spark, tmp_path, output
):
    def run_refresh(batch_name: str, line: str, *stored_ratings: tuple):
        input_dir = write_tables(
            tmp_path / batch_name,
            ratings=[(9, item, 4.0) for item in (1, 2, 3)] * 201 + list(stored_ratings),
            rating_lines=[(1, "f", line)],
            movies=[(1,), (2,), (3,)],
            item_factors=[(item, [1.0]) for item in (1, 2, 3)],
        )
        return collect_sorted_rows(
            serving.refresh_recommendations(spark, input_dir, output.path)
        )

    run_refresh("monday", "5::1::5")
    expected = [(5, 1, 3, pytest.approx(3 / 1.1), True)]
    assert run_refresh("tuesday", "5::2::1") == expected
    assert run_refresh("wednesday", "5::2::1", (5, 1, 5.0)) == expected
