from itertools import combinations

import numpy as np
import pytest

from reelrank.operators.sketches import estimate_raters
from reelrank.plans import serving, statistics
from reelrank.plans.shared_sql import UTC_TIME
from tests.brute_force import errors, read_saved_vectors, select
from tests.support import collect_sorted_rows, write_tables


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a dataset with audiences too large for a sketch to count exactly."""
    audiences = {
        1: range(120_000),
        2: range(60_000, 200_000),
        3: range(500_000, 500_100),
    }
    ratings = [(user, item, 3.0) for item, users in audiences.items() for user in users]
    return write_tables(tmp_path_factory.mktemp("crowded"), ratings=ratings)


parametrize_with_crowded_data = pytest.mark.parametrize(
    "data_dir", ["sample", "messy_as_if_huge", "crowded"], indirect=True
)


@parametrize_with_crowded_data
def test_rater_estimates(spark, data_dir):
    counts_sql = "count(*) AS n_ratings, count(DISTINCT user_id) AS n_users FROM rated"
    exact = select(
        data_dir,
        f"""SELECT item_id, year({UTC_TIME})::VARCHAR AS period, {counts_sql} WHERE rated_at IS NOT NULL GROUP BY ALL
        UNION ALL SELECT item_id, 'all', {counts_sql} GROUP BY ALL""",
    )
    estimates = statistics.approx_item_raters(spark, data_dir).toPandas()
    joined = estimates.merge(exact)
    assert len(joined) == len(estimates) == len(exact)
    abs_errors = (joined.approx_users - joined.n_users).abs()
    assert (abs_errors <= np.maximum(0.05 * joined.n_users, 2)).mean() >= 0.99
    assert (abs_errors <= np.maximum(0.15 * joined.n_users, 4)).all()
    assert joined.approx_users.min() >= 1


def test_stored_sketches_merge_across_batches(spark, tmp_path, output):
    for name, users in (("a", range(30)), ("b", range(20, 50))):
        input_dir = write_tables(
            tmp_path / name, ratings=[(user, 1, 3.0) for user in users]
        )
        statistics.approx_item_raters(spark, input_dir, output.path)
    assert collect_sorted_rows(estimate_raters((output / "rater_sketches").read())) == [
        (1, "all", 60, 50)
    ]


@parametrize_with_crowded_data
def test_audience_overlap(spark, data_dir):
    audience_sql = "SELECT item_id, list(user_id) AS users FROM rated GROUP BY item_id"
    top_items = select(
        data_dir, f"{audience_sql} ORDER BY count(*) DESC, item_id LIMIT 50"
    )
    audiences = {
        item: set(users) for item, users in zip(top_items.item_id, top_items.users)
    }
    rows = collect_sorted_rows(statistics.approx_audience_overlap(spark, data_dir))
    assert [row[:2] for row in rows] == list(combinations(sorted(audiences), 2))
    for item_a, item_b, approx_intersection, approx_union in rows:
        exact_union = len(audiences[item_a] | audiences[item_b])
        assert (
            abs(approx_intersection - len(audiences[item_a] & audiences[item_b]))
            <= 0.02 * exact_union + 1
        )
        assert abs(approx_union - exact_union) <= 0.1 * exact_union + 1


def test_error_quantiles(spark, data_dir):
    vectors = (read_saved_vectors(data_dir, side) for side in ("user", "item"))
    abs_errors = np.abs(errors(select(data_dir, "FROM rated"), *vectors))
    rows = collect_sorted_rows(serving.approx_error_quantiles(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (percentile, len(abs_errors)) for percentile in (25, 50, 75, 90, 95, 99)
    ]
    assert rows == sorted(rows, key=lambda row: row[2])
    for percentile, _, estimate in rows:
        assert (abs_errors < estimate - 1e-6).mean() <= percentile / 100 + 0.002
        assert (abs_errors <= estimate + 1e-6).mean() >= percentile / 100 - 0.002
