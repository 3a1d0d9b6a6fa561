"""Readers for inputs shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators.matrix import filter_valid_rows
from reelrank.operators.model import FactorModel, infer_vector_dimension
from reelrank.operators.recommending import eligible_items
from reelrank.operators.statistics import item_stats
from reelrank.sources.inputs import read_table


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_rows(read_table(spark, data_dir, "ratings"))


def read_new_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_rows(read_table(spark, data_dir, "new_ratings"))


def read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_rows(read_table(spark, data_dir, "predictions"), "prediction")


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


def read_saved_model(spark: SparkSession, data_dir: str) -> FactorModel:
    user_factors, item_factors = (
        read_table(spark, data_dir, name) for name in ("user_factors", "item_factors")
    )
    return FactorModel(
        user_factors,
        item_factors,
        infer_vector_dimension(item_factors.union(user_factors)),
    )


def read_eligible_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved factors of the items eligible for recommendation."""
    stats = item_stats(read_ratings(spark, data_dir))
    return eligible_items(
        read_table(spark, data_dir, "item_factors"),
        stats,
        read_catalog(spark, data_dir),
    )
