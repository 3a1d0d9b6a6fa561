"""Test empty input handling for jobs that have no reference SQL query."""

import pytest

from reelrank.jobs import JOBS
from tests.support import collect_sorted_rows
from tests.test_sql_results import REFERENCE_SQL

JOBS_REQUIRING_BEST_RANK = {
    "als_rank_search",
    "als_test_rmse",
    "als_retrain_rmse",
    "select_and_test_model",
    "recommend_items",
    "full_run",
}
EXPECTED_ROWS_ON_EMPTY_INPUT = {
    "als_grid_search": [
        (rank, reg_param, 0, None, False)
        for rank in (4, 8, 12)
        for reg_param in (0.03, 0.1, 0.3)
    ],
    "als_cross_validation": [(fold, 0, 0, None, None) for fold in range(5)],
    "als_early_stop": [(1, 0.0, None, None), (2, 0.0, None, None)],
    "als_ranking_test": [
        (method, 0, 0, None, None, None) for method in ("count", "mean", "model")
    ],
    "signup_backtest": [(n_given, 0, 0, None, None) for n_given in (1, 2, 5, 10, 20)],
    "promote_model": [(0, None, None, False)],
    "approx_error_quantiles": [
        (percentile, 0, None) for percentile in (25, 50, 75, 90, 95, 99)
    ],
}


@pytest.mark.parametrize("name", [name for name in JOBS if name not in REFERENCE_SQL])
def test_job_on_empty_tables(spark, empty_dir, name):
    if name in JOBS_REQUIRING_BEST_RANK:
        with pytest.raises(ValueError, match="no rank has a validation error"):
            JOBS[name](spark, empty_dir)
    else:
        assert collect_sorted_rows(
            JOBS[name](spark, empty_dir)
        ) == EXPECTED_ROWS_ON_EMPTY_INPUT.get(name, [])
