"""Test the physical plan properties that determine job performance at scale."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelrank.jobs import JOBS
from reelrank.session import overridden
from tests.support import get_physical_plan, write_tables


@pytest.fixture
def plan(spark, sample_dir):
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield lambda name: get_physical_plan(JOBS[name](spark, sample_dir))


def test_scan_uses_predicate_pushdown_and_column_pruning(plan):
    physical_plan = plan("item_stats")
    assert (
        "IsNotNull(user_id), IsNotNull(item_id)"
        in re.search(r"PushedFilters: \[(.*?)\]", physical_plan)[1]
    )
    assert "rated_at" not in re.search(r"ReadSchema: (.*)", physical_plan)[1]


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("split_ratings", 0),
        ("holdout_pairs", 0),
        ("predictions_with_titles", 0),
        ("item_stats", 1),
        ("item_stats_with_titles", 1),
        ("validate_rating_files", 1),
        ("top_k_predictions", 1),
        ("score_pairs", 1),
        ("user_stats", 2),
    ],
)
def test_number_of_shuffles(plan, name, shuffles):
    assert len(re.findall(r"\bExchange ", plan(name))) == shuffles


@pytest.mark.parametrize("name", ["top_rated_items", "rating_shortlist"])
def test_charts_avoid_global_sort(plan, name):
    physical_plan = plan(name)
    assert "TakeOrderedAndProject" in physical_plan
    assert "rangepartitioning" not in physical_plan


@pytest.mark.parametrize(
    "name", ["ranked_items", "weighted_item_ranking", "genre_charts"]
)
def test_full_rankings_avoid_single_partition_shuffle(plan, name):
    assert "SinglePartition" not in plan(name)


@pytest.mark.parametrize(
    "flooded, remedy", [("ratings", "_salt"), ("predictions", "skew=true")]
)
def test_prediction_errors_splits_skewed_join_key_across_tasks(
    spark, tmp_path, as_if_huge, flooded, remedy
):
    rows = [(user, 1, 3.0) for user in range(100)]
    input_dir = write_tables(tmp_path, ratings=rows, predictions=rows)
    hot_key_rows = spark.range(0, 60_000, numPartitions=6).selectExpr(
        "7L AS user_id", "1L AS item_id", "double(id) AS value"
    )
    hot_key_rows.withColumnRenamed("value", flooded.removesuffix("s")).write.parquet(
        f"{input_dir}/{flooded}.parquet", "append"
    )
    result = JOBS["prediction_errors"](spark, input_dir).withColumn(
        "task", F.spark_partition_id()
    )
    rows_per_task = Counter(row.task for row in result.collect())
    assert rows_per_task.total() == 60_100
    assert max(rows_per_task.values()) < 0.6 * 60_100
    assert remedy in get_physical_plan(result)
