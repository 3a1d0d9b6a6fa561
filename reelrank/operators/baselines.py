"""Baseline predictors for benchmarking the factor model."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.numbers import root_mean_square, total
from reelrank.functions.splitting import TEST, TRAIN, in_split
from reelrank.operators.joins import FactTable, attach, fits_broadcast
from reelrank.operators.matrix import USER_ITEM_KEY, squared_error
from reelrank.session import choose_partition_count
from reelrank.sources.workspace import materialize, materialize_large

MIN_CELLS_PER_TASK = 25_000


def training_mean(split_ratings: DataFrame) -> DataFrame:
    """Return a single row with the count and mean of the training ratings."""
    train = split_ratings.filter(in_split(TRAIN))
    return train.agg(F.count("*").alias("n_train"), F.avg("rating").alias("train_mean"))


def predict_mean(split_ratings: DataFrame) -> DataFrame:
    """Predict the training mean for every test row."""
    mean = training_mean(split_ratings).select("train_mean").scalar()
    return split_ratings.filter(in_split(TEST)).select(
        *USER_ITEM_KEY, mean.alias("prediction")
    )


def mean_baseline(cells: DataFrame) -> DataFrame:
    """Return a single row with the test RMSE of always predicting the training mean.

    Accepts cells labelled by split, or any coarser aggregate of them. The input is scanned twice.
    """
    is_scored = in_split(TEST) & F.col("mean").isNotNull()
    return cells.withColumn("mean", _train_mean(cells).scalar()).agg(
        total("n", in_split(TRAIN)).alias("n_train"),
        F.max("mean").alias("train_mean"),
        root_mean_square(
            total(squared_error(F.col("mean")), is_scored), total("n", is_scored)
        ).alias("rmse"),
        total("n", is_scored).alias("n_scored"),
    )


def _train_mean(cells: DataFrame) -> DataFrame:
    return cells.filter(in_split(TRAIN)).agg(F.sum("total") / F.sum("n"))


@dataclass(frozen=True)
class BiasModel:
    """Predicts `mean` plus the item and user offsets (biases). Ids not seen in training have an offset of 0."""

    mean: float | None
    item_offsets: DataFrame
    user_offsets: DataFrame
    errors: DataFrame


def fit_biases(
    cells: DataFrame, iterations: int = 5, damping: float = 5.0
) -> BiasModel:
    """Alternately fit item and user offsets on the train split, recording train and test RMSE per iteration.

    Each iteration makes one pass over the cells. It computes the user offsets from the item offsets,
    then aggregates by item to get both the current errors and the next item offsets.
    """
    cells = cells.filter(in_split(TRAIN) | in_split(TEST))
    mean = _train_mean(cells).first()[0]
    centred_cells = cells.withColumn(
        "total", F.col("total") - F.col("n") * F.lit(mean).cast("double")
    )
    items = materialize(
        centred_cells.groupBy("item_id").agg(
            _damped_offset(F.lit(0), damping).alias("next_offset")
        )
    )
    # A user has at most one cell per item. If that many cells fit in one task, partitioning by user is safe from skew.
    n_cells = cells.count()
    n_partitions = choose_partition_count(
        cells.sparkSession, n_cells, MIN_CELLS_PER_TASK
    )
    can_partition_by_user = items.count() <= n_cells / n_partitions and fits_broadcast(
        items
    )
    if can_partition_by_user:
        centred_cells = (
            centred_cells.repartition(n_partitions, "user_id")
            .sortWithinPartitions("user_id")
            .persist()
        )
    with_user_offsets = (
        _user_offsets_by_window if can_partition_by_user else _user_offsets_by_join
    )
    fact_table = FactTable(centred_cells, "item_id")
    error_history = []
    try:
        for iteration in range(1, iterations + 1):
            item_offsets = items.select(
                "item_id", F.col("next_offset").alias("item_offset")
            )
            fitted_cells = with_user_offsets(fact_table.attach(item_offsets), damping)
            items = materialize(_aggregate_by_item(fitted_cells, damping))
            error_history.append(
                _aggregate_errors(items).select(F.lit(iteration).alias("round_no"), "*")
            )
        user_offsets = materialize(
            fitted_cells.groupBy("user_id").agg(
                F.max("user_offset").alias("user_offset")
            )
        )
    finally:
        centred_cells.unpersist()
    return BiasModel(
        mean, item_offsets, user_offsets, reduce(DataFrame.unionByName, error_history)
    )


def _damped_offset(
    other_offset: Column, damping: float, sum_fn: Callable[[Column], Column] = F.sum
) -> Column:
    """Return the damped mean residual of the mean-centred training cells after subtracting `other_offset`."""
    residual = sum_fn(
        F.when(in_split(TRAIN), F.col("total") - F.col("n") * other_offset)
    )
    return F.zeroifnull(
        residual / (sum_fn(F.when(in_split(TRAIN), F.col("n"))) + damping)
    )


def _user_offsets_by_window(cells: DataFrame, damping: float) -> DataFrame:
    window = Window.partitionBy("user_id")
    return cells.withColumn(
        "user_offset",
        _damped_offset(F.col("item_offset"), damping, lambda x: F.sum(x).over(window)),
    )


def _user_offsets_by_join(cells: DataFrame, damping: float) -> DataFrame:
    user_offsets = cells.groupBy("user_id").agg(
        _damped_offset(F.col("item_offset"), damping).alias("user_offset")
    )
    return attach(cells, materialize_large(user_offsets), "user_id")


def _aggregate_by_item(fitted_cells: DataFrame, damping: float) -> DataFrame:
    error = squared_error(F.col("item_offset") + F.col("user_offset"))
    return fitted_cells.groupBy("item_id").agg(
        _damped_offset(F.col("user_offset"), damping).alias("next_offset"),
        *(
            F.sum(F.when(in_split(split), error)).alias(f"{split}_error")
            for split in (TRAIN, TEST)
        ),
        *(total("n", in_split(split)).alias(f"n_{split}") for split in (TRAIN, TEST)),
    )


def _aggregate_errors(item_sums: DataFrame) -> DataFrame:
    return item_sums.agg(
        root_mean_square(F.sum("train_error"), F.sum("n_train")).alias("train_rmse"),
        root_mean_square(F.sum("test_error"), F.sum("n_test")).alias("test_rmse"),
        total("n_test").alias("n_test"),
    )
