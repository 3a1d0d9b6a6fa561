"""Aggregation of per-task partial sums of numeric blocks: the matrix equivalent of `groupBy().sum()`."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from reelrank.kernels.arrays import PARTIAL_SUMS_SCHEMA, sum_by_sorted_key, partial_sums
from reelrank.kernels.least_squares import compute_partial_gram_rows


def reduce_by_key(
    partials: DataFrame,
    finalize: Callable[[np.ndarray, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Merge partial sums by key, then call `finalize` to convert the keys and totals into output rows."""

    def finalize_partition(batches):
        return (finalize(keys, totals) for keys, totals in sum_by_sorted_key(batches))

    return (
        partials.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(finalize_partition, schema)
    )


def gram_matrix(df: DataFrame, vector: Column, weight: Column, size: int) -> np.ndarray:
    """Compute the `size` x `size` Gram matrix: the weighted sum of each vector's outer product with itself."""
    weighted = df.select(vector.alias("vector"), weight.alias("weight"))
    partials = weighted.mapInArrow(
        lambda batches: compute_partial_gram_rows(batches, size), PARTIAL_SUMS_SCHEMA
    )
    gram = np.zeros((size, size))
    for index, sums in reduce_by_key(
        partials, partial_sums, PARTIAL_SUMS_SCHEMA
    ).collect():
        gram[index] = np.frombuffer(sums)
    return gram
