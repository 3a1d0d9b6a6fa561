"""Small edge-case tests for the jobs, with manually computed expected results."""

import math
from datetime import UTC, date, datetime, timedelta
from itertools import count

import pytest

from reelrank.jobs import JOBS
from tests.support import collect_sorted_rows, write_tables
from tests.test_holdout import bucket

TRAIN, VALIDATION, TEST = range(6), (6, 7), (8, 9)


@pytest.fixture
def check(spark, tmp_path):
    def assert_job_output(
        name: str, expected: list[tuple], **tables: list[tuple]
    ) -> None:
        result = JOBS[name](spark, write_tables(tmp_path / name, **tables))
        epoch_columns = {
            column: result[column].cast("long")
            for column, dtype in result.dtypes
            if dtype == "timestamp"
        }
        approx_expected = [
            tuple(
                pytest.approx(value) if isinstance(value, float) else value
                for value in row
            )
            for row in expected
        ]
        assert collect_sorted_rows(result.withColumns(epoch_columns)) == approx_expected

    return assert_job_output


def day(days_since_epoch: int) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(days=days_since_epoch)


def find_user_with_splits(splits_by_item: dict, start: int = 0) -> int:
    """Return the first user ID at or after `start` whose ratings of the given items hash to the given splits."""
    return next(
        user
        for user in count(start)
        if all(bucket(user, item) in split for item, split in splits_by_item.items())
    )


def test_audit_ratings(check):
    ratings = [(1, 1, 0.5), (1, 1, 0.5), (1, 1, 5.0), (2, 9, 5.5), (2, 9, 5.5, day(0))]
    ratings += [(3, 2, math.nan), (None, 2, 1.0)]
    check(
        "audit_ratings",
        [(7, 2, 2, 2, 2, 0.5, 1, 1, 2, 2, 1)],
        ratings=ratings,
        movies=[(1,), (2,)],
    )


def test_user_stats(check):
    ratings = [(1, 1, 5.0, day(2)), (1, 1, 3.0), (1, 2, 1.0, day(1)), (2, 1, 1.0)]
    check(
        "user_stats",
        [(1, 3, 2, 3.0, 7 / 3, 86400, 172800), (2, 1, 1, 1.0, 3.0, None, None)],
        ratings=ratings,
    )


def test_rating_bursts_use_28_day_lookback_window(check):
    history = [(0, 1, 1.0, day(1))] * 19 + [(0, 1, 2.0, day(2))] * 19
    history += [(0, 2, 3.0, day(offset)) for offset in range(2, 30)] * 2
    bursts = (
        [(user, 1, 5.0, day(30)) for user in range(20)]
        + [(0, 2, 5.0, day(30))] * 20
        + [(0, 3, 5.0, day(30))] * 19
    )
    check(
        "rating_bursts",
        [(1, date(1970, 1, 31), 20, 5.0, 19, 2.0, 19)],
        ratings=history + bursts,
    )


def test_weighted_ranking_prefers_many_good_ratings_to_one_perfect_rating(check):
    ratings = [(1, 1, 5.0)] + [(1, 2, 4.0)] * 500 + [(1, 9, 1.0)] * 251
    expected = [(1, 2, "B", 500, 4.0, 3.5), (2, 1, "A", 1, 5.0, 1505 / 501)]
    check(
        "weighted_item_ranking",
        expected,
        ratings=ratings,
        movies=[(1, "A"), (2, "B"), (3, "C")],
    )


def test_genre_charts_require_501_ratings(check):
    ratings = [(1, item, 4.0) for item in (1, 2, 4)] * 501 + [(1, 3, 5.0)] * 500
    movies = [
        (1, "A", "Noir| noir |War"),
        (2, "B", "NOIR|"),
        (3, "C", "Noir"),
        (4, "D"),
    ]
    expected = [
        ("noir", 1, 2, "B", 4.0, 501),
        ("noir", 2, 1, "A", 4.0, 501),
        ("war", 1, 1, "A", 4.0, 501),
    ]
    check("genre_charts", expected, ratings=ratings, movies=movies)


def test_monthly_charts_and_previous_positions_skip_months_without_ratings(check):
    ratings = (
        [(1, 1, 3.0, day(30))] * 501
        + [(1, 2, 4.0, day(0))] * 500
        + [(1, 2, 4.0, day(59)), (1, 1, 5.0)]
    )
    january = date(1970, 1, 1)
    march = date(1970, 3, 1)
    expected = [
        (january, 1, 1, 501, 3.0, None),
        (march, 1, 2, 501, 4.0, None),
        (march, 2, 1, 501, 3.0, 1),
    ]
    check(
        "monthly_chart_history", expected, ratings=ratings, movies=[(1, "A"), (2, "B")]
    )


def test_cold_start(check):
    known_user = find_user_with_splits({1: TRAIN, 2: TEST, 3: VALIDATION})
    cold_user = find_user_with_splits({1: TEST, 2: TEST})
    pairs = [
        (known_user, 1),
        (known_user, 2),
        (known_user, 3),
        (cold_user, 1),
        (cold_user, 2),
        (find_user_with_splits({3: TRAIN}, 9000), 3),
    ]
    expected = [
        ("test", 3, 2, 2, 2, 2, 0),
        ("train", 2, 2, 2, 0, 0, 2),
        ("validation", 1, 1, 1, 0, 0, 1),
    ]
    check("split_cold_start", expected, ratings=[(*pair, 3.0) for pair in pairs])


def test_chart_hit_rate_excludes_rated_items_before_top_k_cutoff(check):
    ratings = [
        (find_user_with_splits({item: TRAIN}, 9000), item, 7.0 - item)
        for item in range(1, 7)
    ] * 501
    top_item_rater = find_user_with_splits({1: TRAIN, 6: TEST})
    other_user = find_user_with_splits({6: TEST, 99: TEST}, 1000)
    ratings += [
        (top_item_rater, 1, 6.0),
        (top_item_rater, 6, 4.0),
        (other_user, 6, 4.0),
        (other_user, 99, 4.0),
    ]
    expected = [(5, 2, 1, 0.5, 0.5), (10, 2, 2, 1.0, 0.75), (20, 2, 2, 1.0, 0.75)]
    check(
        "chart_hit_rate",
        expected,
        ratings=ratings,
        movies=[(item,) for item in range(1, 7)],
    )


def test_models_are_compared_on_shared_ratings(check):
    predictions = [
        (1, 1, 1.0, "a"),
        (1, 1, 3.0, "a"),
        (1, 1, 4.0, "b"),
        (1, 2, 0.0, "b"),
        (7, 7, 1.0, "c"),
    ]
    ratings = [(1, 1, 2.0), (1, 1, 2.0), (1, 1, 3.0), (1, 1, 5.0), (1, 2, 5.0)]
    expected = [("a", "b", 4, math.sqrt(2.5), math.sqrt(2.5), 2, 1)]
    check("compare_models", expected, predictions=predictions, ratings=ratings)


def test_support_band_boundaries(check):
    support_counts = [(200, 20), (201, 21), (500, 100), (501, 101)]
    ratings = [
        row
        for n, (item_support, user_support) in enumerate(support_counts)
        for row in [(n, n, 5.0)]
        + [(9, n, 1.0)] * (item_support - 1)
        + [(n, 9, 1.0)] * (user_support - 1)
    ]
    expected = [("m", "high", "high", 1, 2.0, 2.0), ("m", "low", "low", 1, 5.0, 5.0)]
    expected += [("m", "middle", "middle", 2, math.sqrt(12.5), 3.5)]
    check(
        "error_by_support",
        expected,
        ratings=ratings,
        predictions=[(n, n, float(n), "m") for n in range(4)],
    )


def test_outer_calibration_bins_are_unbounded(check):
    predictions = [(1, 1, value, "m") for value in (-1.0, 0.25, 0.5, 4.75, 5.0, 9.0)]
    expected = [
        ("m", 0, 2, -0.375, 2.0, math.sqrt(6.03125)),
        ("m", 1, 1, 0.5, 2.0, 1.5),
        ("m", 9, 1, 4.75, 2.0, 2.75),
    ]
    expected += [("m", 10, 2, 7.0, 2.0, math.sqrt(29))]
    check(
        "prediction_calibration",
        expected,
        predictions=predictions,
        ratings=[(1, 1, 2.0)],
    )


def test_top_k_predictions_does_not_deduplicate_items(check):
    predictions = (
        [(1, item, 3.0, "m") for item in range(25)]
        + [(1, 24, 6.0, "m")] * 2
        + [(1, 0, math.nan, "m")]
    )
    expected = [("m", 1, 1, 24, 6.0), ("m", 1, 2, 24, 6.0)] + [
        ("m", 1, item + 3, item, 3.0) for item in range(18)
    ]
    check("top_k_predictions", expected, predictions=predictions)


def test_ranking_metrics(check):
    predictions = [
        (user, item, -float(item), "m") for user in (1, 2, 3) for item in range(1, 22)
    ]
    ratings = [(1, 3, 4.0), (1, 3, 1.0), (1, 21, 5.0), (2, 21, 5.0), (3, 1, 3.5)]
    expected = [("m", 2, 0.025, 0.25, 0.25 / (1 + 1 / math.log2(3)))]
    check("ranking_metrics", expected, predictions=predictions, ratings=ratings)


def test_gini_includes_items_that_are_never_recommended(check):
    predictions = [(user, 1, 3.0, "m") for user in (1, 1, 2, 3)] + [
        (1, 2, 3.0, "m"),
        (4, 9, 3.0, "m"),
    ]
    tables = {
        "predictions": predictions,
        "ratings": [(1, 1, 1.0)] * 2,
        "movies": [(1,), (2,), (3,), (4,)],
    }
    check("recommendation_coverage", [("m", 3, 4, 2, 0.5, 1.5, 10 / 16)], **tables)


def test_factor_based_jobs_require_201_ratings_to_recommend_an_item(check):
    tables = {
        "ratings": [(9, 1, 1.0)] * 201
        + [(9, 2, 1.0)] * 199
        + [(5, 2, 4.0), (5, 3, 4.0), (5, 4, 5.0), (7, 1, 1.0)],
        "movies": [(1,), (2,), (3,), (4,)],
        "item_factors": [
            (1, [3.0, 4.0]),
            (2, [1.0, 0.0]),
            (3, [0.0, 2.0]),
            (4, [0.0, 0.0]),
        ],
        "user_factors": [
            (5, [1.0, 0.0]),
            (6, [0.0, 1.0]),
            (7, [9.0, 9.0]),
            (8, [1.0, 0.0]),
        ],
    }
    check(
        "explain_recommendations",
        [(5, 1, 1, 3, 0.8), (6, 1, 1, None, None), (8, 1, 1, None, None)],
        **tables
    )
    check("item_audiences", [(1, 1, 6, 4.0), (1, 2, 5, 3.0), (1, 3, 8, 3.0)], **tables)
    check(
        "similar_items",
        [(2, 1, 1, 0.6), (3, 1, 1, 0.8)],
        **{**tables, "ratings": tables["ratings"][1:]}
    )


def test_users_without_factors_fall_back_to_chart_recommendations(check):
    ratings = [(9, item, float(item)) for item in (1, 2, 3)] * 500 + [
        (5, 1, 1.0),
        (6, 2, 2.0),
        (7, 8, 1.0),
    ]
    expected = [(5, 1, 2, 2.0), (6, 1, 1, 1.0), (7, 1, 2, 2.0), (7, 2, 1, 1.0)]
    check(
        "recommend_from_chart",
        expected,
        ratings=ratings,
        movies=[(1,), (2,), (3,)],
        user_factors=[(9, [1.0])],
    )


def test_neighbours_require_10_shared_users_and_201_ratings(check):
    # Every user's mean rating is 3. Mean-centred ratings are 2 for item 1, 1 for item 2, and 1 or 0 for item 3.
    ratings_by_item = {1: (5, 5), 2: (4, 4), 3: (4, 3), 4: (-1, 0)}
    ratings = [
        (user, item, float(values[user % 2]))
        for user in range(10)
        for item, values in ratings_by_item.items()
    ]
    ratings += [
        (user, item, rating)
        for user in range(9)
        for item, rating in ((5, 4.0), (6, 2.0))
    ]
    ratings += [(98, 1, 3.0)] * 191 + [(99, 2, 3.0)] * 190
    check(
        "co_rated_neighbours",
        [(2, 1, 1, 1.0, 10), (3, 1, 1, math.sqrt(0.5), 10)],
        ratings=ratings,
    )
    signup_ratings = [(0, 2, 4.0), (0, 2, 2.0), (0, 3, 1.0), (1, 1, 5.0), (1, 2, 5.0)]
    expected = [(0, 1, 1, (3 + math.sqrt(0.5)) / (1 + math.sqrt(0.5)), 2)]
    check(
        "recommend_by_item_neighbours",
        expected,
        ratings=ratings,
        new_ratings=signup_ratings,
        movies=[(1,)],
    )


def test_long_rating_lists_are_chunked_by_part_size(spark, tmp_path):
    ratings = [
        (1, 1, 9.0),
        (1, 2, 5.0),
        (1, 2, 1.0),
        *[(1, 2, 3.0)] * 5,
        *[(1, 3, 2.0)] * 3,
    ]
    assert collect_sorted_rows(
        JOBS["item_rating_lists"](
            spark, write_tables(tmp_path, ratings=ratings), part_size=3
        )
    ) == [
        (1, 0, [9.0]),
        (2, 0, [1.0, 3.0, 3.0]),
        (2, 1, [3.0, 3.0, 3.0]),
        (2, 2, [5.0]),
        (3, 0, [2.0, 2.0, 2.0]),
    ]
