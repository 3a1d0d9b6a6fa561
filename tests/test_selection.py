import math

import pytest

from reelrank.operators.selection import Trial, select_best_trial
from reelrank.plans import training
from reelrank.plans.shared_sql import SPLIT_BUCKET, UTC_TIME
from tests.brute_force import errors, root_mean_square, filter_scorable, select
from tests.support import assert_same_rows, collect_sorted_rows, write_tables


def split_train_validation_test(ratings):
    return (ratings[ratings.split == name] for name in ("train", "validation", "test"))


def test_best_trial_breaks_ties_by_lower_rank_and_ignores_missing_rmse():
    trials = [
        Trial(2, 0.1, 0, None),
        Trial(3, 0.1, 9, math.nan),
        Trial(12, 0.1, 9, 0.8),
        Trial(8, 0.3, 9, 0.8),
    ]
    assert select_best_trial([*trials, Trial(4, 0.1, 9, 0.9)]).rank == 8
    assert select_best_trial(trials[:2]) is None


def test_model_selection_raises_without_validation_rmse(spark, tmp_path):
    lines = [(n, "f", f"{n}::{n}::4") for n in range(50)]
    with pytest.raises(ValueError, match="no rank has a validation error"):
        training.select_and_test_model(
            spark, write_tables(tmp_path, rating_lines=lines)
        )


def test_rank_search_test_rmse_and_retraining_are_consistent(spark, sample_dir):
    train, _, test = split_train_validation_test(select(sample_dir, "FROM labelled"))
    train_with_signups = select(
        sample_dir,
        "FROM labelled WHERE split = 'train' UNION ALL BY NAME FROM signed_up",
    )
    [best_trial] = (
        training.als_rank_search(spark, sample_dir).filter("is_best").collect()
    )
    after, before = sorted(training.als_retrain_rmse(spark, sample_dir).collect())
    assert before[:4] == (
        "before",
        best_trial["rank"],
        len(train),
        len(filter_scorable(test, train)),
    )
    assert after[:4] == (
        "after",
        best_trial["rank"],
        len(train_with_signups),
        len(filter_scorable(test, train_with_signups)),
    )
    test_metrics = training.als_test_rmse(spark, sample_dir)
    assert collect_sorted_rows(test_metrics) == [
        (best_trial["rank"], before.n_scored, pytest.approx(before.rmse))
    ]
    assert max(before.rmse, after.rmse) <= 0.9 * root_mean_square(
        test.rating - train.rating.mean()
    )


def check_holdout(metrics, held_out, train):
    scored = filter_scorable(held_out, train)
    assert (metrics.n_held_out, metrics.n_scored) == (len(held_out), len(scored))
    assert metrics.baseline_rmse == pytest.approx(
        root_mean_square(scored.rating - train.rating.mean())
    )
    assert (
        metrics.rmse <= (0.9 if len(train) >= 50_000 else 1.5) * metrics.baseline_rmse
    )


def test_cross_validation(spark, data_dir):
    ratings = select(data_dir, f"SELECT *, ({SPLIT_BUCKET}) // 2 AS fold FROM rated")
    report = sorted(training.als_cross_validation(spark, data_dir).collect())
    assert [row.fold for row in report] == [0, 1, 2, 3, 4]
    for row in report:
        check_holdout(
            row, ratings[ratings.fold == row.fold], ratings[ratings.fold != row.fold]
        )


def test_time_backtest(spark, data_dir):
    ratings = select(
        data_dir,
        f"SELECT *, year({UTC_TIME}) AS year FROM rated WHERE rated_at IS NOT NULL",
    )
    report = sorted(training.als_time_backtest(spark, data_dir).collect())
    assert [row.year for row in report] == sorted(set(ratings.year))[1:]
    for row in report:
        assert row.n_fitted == (ratings.year < row.year).sum()
        check_holdout(
            row, ratings[ratings.year == row.year], ratings[ratings.year < row.year]
        )


def test_multi_pass_rank_search_matches_single_pass(spark, messy_dir, monkeypatch):
    single_pass_result = training.als_rank_search(spark, messy_dir).toArrow()
    monkeypatch.setattr("reelrank.operators.selection.MAX_MODELS_PER_PASS", 2)
    assert_same_rows(training.als_rank_search(spark, messy_dir), single_pass_result)
