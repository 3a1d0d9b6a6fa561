"""Cross-validation and backtesting to measure how model error varies across holdouts. Ratings must be valid."""

from collections.abc import Sequence
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from reelrank.functions.splitting import DEFAULT_SPLIT_RULE, SplitRule
from reelrank.operators.matrix import to_cells
from reelrank.operators.training import DEFAULT_ALS_SETTINGS, AlsSettings, fit_models
from reelrank.sources.inputs import create_dataframe
from reelrank.sources.workspace import materialize_large

HOLDOUTS_PER_PASS = 10


class _Holdout(NamedTuple):
    """A train/test split: one held-out part (a fold or period) and the parts to train on."""

    part: int
    n_held_out: int
    fitted_parts: list[int]
    n_fitted: int
    fitted_mean: float


def cross_validate(
    ratings: DataFrame,
    folds: int = 5,
    settings: AlsSettings = DEFAULT_ALS_SETTINGS,
    rule: SplitRule = DEFAULT_SPLIT_RULE,
) -> DataFrame:
    """Run k-fold cross-validation, using each model's mean training rating as its baseline."""
    cells = materialize_large(to_cells(ratings).withColumn("part", rule.fold(folds)))
    sizes = _collect_part_sizes(cells)
    holdouts = [
        _build_holdout(fold, [part for part in sizes if part != fold], sizes)
        for fold in range(folds)
    ]
    return (
        _build_holdout_report(cells, holdouts, settings)
        .withColumnRenamed("part", "fold")
        .drop("n_fitted")
    )


def backtest(
    ratings: DataFrame, period: Column, settings: AlsSettings = DEFAULT_ALS_SETTINGS
) -> DataFrame:
    """Evaluate each numbered period after the first, training on all earlier ones with their mean as the baseline."""
    cells = materialize_large(to_cells(ratings, period.alias("part")))
    sizes = _collect_part_sizes(cells)
    periods = sorted(sizes)
    holdouts = [
        _build_holdout(periods[index], periods[:index], sizes)
        for index in range(1, len(periods))
    ]
    return _build_holdout_report(cells, holdouts, settings).withColumnRenamed(
        "part", "period"
    )


def _collect_part_sizes(cells: DataFrame) -> dict[int, Row]:
    sizes = cells.groupBy("part").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")
    )
    return {row.part: row for row in sizes.collect()}


def _build_holdout(
    test_part: int, train_parts: list[int], sizes: dict[int, Row]
) -> _Holdout:
    n_train = sum(sizes[part].n for part in train_parts)
    train_mean = sum(sizes[part].total for part in train_parts) / max(n_train, 1)
    return _Holdout(
        test_part,
        sizes[test_part].n if test_part in sizes else 0,
        train_parts,
        n_train,
        train_mean,
    )


def _build_holdout_report(
    cells: DataFrame, holdouts: Sequence[_Holdout], settings: AlsSettings
) -> DataFrame:
    spark = cells.sparkSession
    metrics = create_dataframe(
        spark, [], "part INT, n_scored BIGINT, rmse DOUBLE, baseline_rmse DOUBLE"
    )
    for batch in batched(holdouts, HOLDOUTS_PER_PASS):
        metrics = metrics.unionByName(_evaluate_holdout_batch(cells, batch, settings))
    sizes = [(h.part, h.n_fitted, h.n_held_out) for h in holdouts]
    sizes_df = create_dataframe(
        spark, sizes, "part INT, n_fitted BIGINT, n_held_out BIGINT"
    )
    return sizes_df.join(metrics, "part", "left").fillna({"n_scored": 0})


def _evaluate_holdout_batch(
    cells: DataFrame, holdouts: Sequence[_Holdout], settings: AlsSettings
) -> DataFrame:
    part = F.col("part")
    test_parts = [h.part for h in holdouts]
    train_filters = [part.isin(h.fitted_parts) for h in holdouts]
    test_filters = [part == p for p in test_parts]
    models = fit_models(cells, [settings] * len(holdouts), train_filters, test_filters)
    metrics = models.errors([h.fitted_mean for h in holdouts])
    return metrics.withColumn("part", F.lit(test_parts)[F.col("model")]).drop("model")
