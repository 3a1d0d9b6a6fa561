"""Scale a job's partition count with its input size so that task size stays bounded.

A rating takes about ten bytes in Parquet or in a shuffle, and ten times that during aggregation or
sorting. With Spark's default sizes or a fixed partition count, a single task would hold gigabytes and spill.
"""

import math
from collections.abc import Callable
from contextlib import AbstractContextManager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from reelrank.session import overridden, get_shuffle_partitions
from reelrank.sources.inputs import read_table

INPUT_BYTES_PER_PARTITION = 8 << 20
MAX_PARTITIONS = 20_000

# Maximum compressed bytes per task, whether read from files or from coalesced shuffle partitions.
TASK_BYTES = 16 << 20
TASK_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


def scanned_bytes(rows: DataFrame) -> int:
    """Return the total size of a DataFrame's source files, taken from Spark's existing file listing."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(index) for index in range(leaves.size()))
    return sum(
        source.relation().sizeInBytes()
        for source in sources
        if source.nodeName() == "LogicalRelation"
    )


def limit_task_size(*inputs: DataFrame) -> AbstractContextManager:
    """Return a context manager that caps task size for actions on `inputs`, keeping any stricter session settings."""
    spark = inputs[0].sparkSession
    num_partitions = min(
        math.ceil(sum(map(scanned_bytes, inputs)) / INPUT_BYTES_PER_PARTITION),
        MAX_PARTITIONS,
    )
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    size_conf = {
        key: str(min(parse_bytes(spark.conf.get(key)), TASK_BYTES))
        for key in TASK_SIZE_KEYS
    }
    return overridden(
        spark,
        size_conf
        | {
            "spark.sql.shuffle.partitions": str(
                max(num_partitions, get_shuffle_partitions(spark))
            )
        },
    )


def with_task_size_limit(*table_names: str) -> Callable[[Callable], Callable]:
    """Wrap a job in `limit_task_size` for the given input tables. Only affects actions run before the job returns."""

    def decorator(job: Callable) -> Callable:
        @wraps(job)
        def wrapper(spark: SparkSession, data_dir: str, *args, **kwargs) -> DataFrame:
            with limit_task_size(
                *(read_table(spark, data_dir, name) for name in table_names)
            ):
                return job(spark, data_dir, *args, **kwargs)

        return wrapper

    return decorator
