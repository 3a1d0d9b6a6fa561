"""Top-N and row-numbering operators that avoid shuffling a whole table into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.sources.workspace import materialize

SortKeys = Sequence[Column | str]


def get_top_n(df: DataFrame, order_by: SortKeys, n: int) -> DataFrame:
    """Return the top `n` rows with a 1-based `position`. Rows are numbered after the limit is applied."""
    position = F.row_number().over(Window.orderBy(*order_by)).cast("long")
    return df.orderBy(*order_by).limit(n).select(position.alias("position"), "*")


def get_top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortKeys, n: int
) -> DataFrame:
    """Return the top `n` rows of each group with a 1-based `position`.

    Filtering directly on the row number lets Spark limit each group before the shuffle,
    which keeps skewed groups cheap.
    """
    ranked = df.withColumn(
        "position",
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
    )
    other_cols = [name for name in df.columns if name not in group_cols]
    return ranked.filter(F.col("position") <= n).select(
        *group_cols, F.col("position").cast("long"), *other_cols
    )


def add_cumulative_count(
    df: DataFrame, order_by: SortKeys, count: Column, output_col: str
) -> DataFrame:
    """Add an inclusive running total of the integer column `count`, ordered by `order_by`.

    Rows are range-partitioned and summed in parallel; one subtotal per partition is collected to the driver.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    subtotals = dict(partitioned.groupBy("_range").agg(F.sum(count)).collect())
    prefix_sums = accumulate(
        (subtotals.get(index, 0) for index in range(max(subtotals, default=0))),
        initial=0,
    )
    offset = F.expr(
        f"array({', '.join(f'{subtotal}L' for subtotal in prefix_sums)})[_range]"
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.select(
        (offset + F.sum(count).over(window)).alias(output_col), *df.columns
    )


def add_row_numbers(
    df: DataFrame, order_by: SortKeys, output_col: str = "position"
) -> DataFrame:
    """Add consecutive global row numbers starting at 1."""
    return add_cumulative_count(df, order_by, F.lit(1), output_col)
