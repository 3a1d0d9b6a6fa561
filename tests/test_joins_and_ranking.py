import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelrank.operators import joins
from reelrank.operators.joins import (
    attach,
    collect_if_small,
    fits_broadcast,
    prefilter_by_keys,
    size_in_bytes,
)
from reelrank.operators.ranking import (
    add_row_numbers,
    add_cumulative_count,
    get_top_n_per_group,
)
from reelrank.session import BROADCAST_BYTES_KEY, overridden
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where half the rows share one join key and some keys are null."""
    key = F.when(F.col("id") % 2 == 0, 7).when(F.col("id") % 11 > 0, F.col("id") % 500)
    return spark.range(0, 12_000, numPartitions=64).select(key.alias("key"))


@pytest.fixture
def lookup(spark):
    return spark.range(400).select(
        F.col("id").alias("key"), F.repeat(F.lit("x"), 10).alias("label")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(as_if_huge, facts, lookup, how):
    joined = attach(facts, lookup, "key", how)
    assert "SortMergeJoin" in get_physical_plan(joined)
    assert_same_rows(joined, facts.join(lookup, "key", how).toArrow())


def test_salted_join_distributes_duplicate_rows_across_partitions(
    spark, as_if_huge, facts, lookup
):
    with overridden(spark, {"spark.sql.shuffle.partitions": "16"}):
        partition_sizes = (
            attach(facts, lookup, "key")
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert max(size for _, size in partition_sizes) < 0.2 * sum(
        size for _, size in partition_sizes
    )


def test_small_lookup_is_broadcast_without_shuffling_fact_table(facts, lookup):
    assert size_in_bytes(lookup) == 400 * (32 + 2 * 8 + 10)
    assert "hashpartitioning" not in get_physical_plan(attach(facts, lookup, "key"))


def test_broadcast_check_rejects_large_multi_file_table_without_full_scan(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "MANY_FILES", 10)
    for file_index in range(20):
        pq.write_table(
            pa.table({"key": range(1000 - 40 * file_index)}),
            tmp_path / f"{file_index}.parquet",
        )
    assert fits_broadcast(spark.read.parquet(str(tmp_path)))
    # Files are read largest first. Corrupt the smallest so that a full scan would fail.
    (tmp_path / "19.parquet").write_bytes(b"not Parquet")
    with overridden(spark, {BROADCAST_BYTES_KEY: "4000"}):
        assert not fits_broadcast(
            spark.read.schema("key BIGINT").parquet(str(tmp_path))
        )


def test_prefilter_applies_only_to_small_key_sets(as_if_huge, facts, lookup):
    assert (
        prefilter_by_keys(facts, lookup.filter("key = 1"), "key").distinct().count()
        == 1
    )
    assert prefilter_by_keys(facts, lookup, "key") is facts


def test_collect_if_small_returns_none_above_row_limit(lookup):
    assert len(collect_if_small(lookup, 400)) == 400
    assert collect_if_small(lookup, 399) is None


def test_row_numbers_and_cumulative_counts_span_partitions(spark, as_if_huge):
    numbered = add_row_numbers(spark.range(1000), [F.desc("id")])
    assert "SinglePartition" not in get_physical_plan(numbered)
    assert collect_sorted_rows(numbered) == [(n + 1, 999 - n) for n in range(1000)]
    cumulative_counts = add_cumulative_count(
        spark.range(1000), ["id"], F.col("id"), "so_far"
    )
    assert collect_sorted_rows(cumulative_counts) == [
        (n * (n + 1) // 2, n) for n in range(1000)
    ]


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark):
    top_n = get_top_n_per_group(
        spark.range(100).withColumn("half", F.col("id") % 2),
        ["half"],
        [F.desc("id")],
        2,
    )
    assert "row_number(), 2, Partial" in get_physical_plan(top_n)
    assert collect_sorted_rows(top_n) == [
        (0, 1, 98),
        (0, 2, 96),
        (1, 1, 99),
        (1, 2, 97),
    ]
