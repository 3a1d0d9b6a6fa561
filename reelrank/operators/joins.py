"""Broadcast and salted joins for skewed join keys."""

from functools import cached_property, partial
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField, StructType

from reelrank.functions.numbers import total
from reelrank.operators.ranking import get_top_n
from reelrank.session import (
    get_broadcast_threshold,
    get_shuffle_partitions,
    run_concurrently,
)
from reelrank.sources.workspace import materialize

WORD_BYTES = 8
ROW_OVERHEAD_BYTES = 32

# Fraction of rows sampled to detect skewed keys. It only affects partition balance, never the result.
HEAVY_KEY_SAMPLE = 0.01

# Skewed keys cannot be detected up front in a stream, so every key gets this many salt buckets.
STREAM_SALTS = 16

# A table with more files than this is likely too large to broadcast, which a partial scan can confirm.
MANY_FILES = 1000

# Spark row limits are 32-bit integers.
MAX_LIMIT = 2**31 - 2

_size_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def size_in_bytes(rows: DataFrame) -> int:
    """Estimate table size in one job per DataFrame. Supports scalars, strings, and arrays of numbers or numeric structs."""
    if rows not in _size_cache:
        fixed_size = F.lit(_fixed_bytes(rows)).cast("long")
        _size_cache[rows] = rows.agg(
            total(sum(map(_variable_bytes, rows.schema), fixed_size))
        ).first()[0]
    return _size_cache[rows]


def prefetch_table_sizes(*lookups: DataFrame) -> None:
    """Compute and cache table sizes concurrently so that later joins do not each block on a size estimate."""
    run_concurrently(
        lookups[0].sparkSession, *(partial(size_in_bytes, lookup) for lookup in lookups)
    )


def _fixed_bytes(rows: DataFrame) -> int:
    return ROW_OVERHEAD_BYTES + WORD_BYTES * len(rows.columns)


def _variable_bytes(field: StructField) -> Column | int:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return F.zeroifnull(F.octet_length(field.name))
    if isinstance(field.dataType, ArrayType):
        element_type = field.dataType.elementType
        words_per_element = (
            2 + len(element_type) if isinstance(element_type, StructType) else 1
        )
        return (
            F.zeroifnull(F.array_size(field.name)).cast("long")
            * words_per_element
            * WORD_BYTES
        )
    return 0


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether a table fits the broadcast threshold. Tables with many files are scanned only until they exceed it."""
    threshold = get_broadcast_threshold(rows.sparkSession)
    if rows not in _size_cache and len(rows._jdf.inputFiles()) > MANY_FILES:
        if (
            rows.select()
            .offset(min(threshold // _fixed_bytes(rows), MAX_LIMIT))
            .take(1)
        ):
            return False
    return size_in_bytes(rows) <= threshold


def collect_if_small(rows: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect rows as an Arrow table to broadcast to Python tasks, or return None if there are more than `max_rows`."""
    max_rows = min(max_rows, MAX_LIMIT)
    table = rows.limit(max_rows + 1).toArrow()
    return table.combine_chunks() if len(table) <= max_rows else None


class FactTable:
    """A large table that can be joined repeatedly to smaller lookup tables on `key`."""

    def __init__(self, facts: DataFrame, key: str | list[str]) -> None:
        self.facts = facts
        self.keys = [key] if isinstance(key, str) else key

    def attach(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Use a broadcast join if `lookup` is small enough, otherwise a shuffle join with skewed keys salted."""
        if fits_broadcast(lookup):
            return self.facts.join(F.broadcast(lookup), self.keys, how)
        return self.join_salted(lookup, how)

    def join_salted(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Run a sort-merge join, salting skewed keys and replicating their `lookup` rows for each salt value."""
        # Hashing the partition id spreads out duplicate rows and, unlike rand(), is deterministic across task retries.
        fact_salt = F.pmod(
            F.xxhash64(F.spark_partition_id(), *self.facts.columns), F.col("_salts")
        )
        lookup_salts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_salts") - 1))
        salted_facts = self._with_salt(self.facts, fact_salt)
        salted_lookup = self._with_salt(lookup, lookup_salts)
        return salted_facts.join(
            salted_lookup.hint("merge"), [*self.keys, "_salt"], how
        ).drop("_salt")

    def _with_salt(self, rows: DataFrame, salt: Column) -> DataFrame:
        if self.facts.isStreaming:
            with_salt_counts = rows.withColumn("_salts", F.lit(STREAM_SALTS))
        else:
            with_salt_counts = rows.join(
                F.broadcast(self._heavy_keys), self.keys, "left"
            ).fillna({"_salts": 1})
        return with_salt_counts.withColumn("_salt", salt).drop("_salts")

    @cached_property
    def _heavy_keys(self) -> DataFrame:
        """Salt counts for the most frequent keys. The n-th has at most 1/n of the rows, so needs at most 1/n of the salts."""
        max_salts = 4 * get_shuffle_partitions(self.facts.sparkSession)
        key_counts = (
            self.facts.sample(HEAVY_KEY_SAMPLE, seed=0).groupBy(self.keys).count()
        )
        top_keys = get_top_n(key_counts, [F.desc("count"), *self.keys], max_salts)
        n_salts = F.least(F.ceil(max_salts / F.col("position")), F.col("count"))
        return materialize(top_keys.select(*self.keys, n_salts.alias("_salts")))


def attach(
    facts: DataFrame, lookup: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup table to `facts` on a possibly skewed `key`. Supports inner, left, left_semi and left_anti.

    `lookup` is scanned twice, so pass a stored or materialized table. If it is too large to broadcast,
    `facts` is also scanned a second time to detect skewed keys.
    """
    return FactTable(facts, key).attach(lookup, how)


def prefilter_by_keys(facts: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Filter `facts` to the keys in `wanted` with a broadcast semi join, to reduce a later shuffle.

    This is only an optimisation: if the key set is too large to broadcast, `facts` is returned unfiltered.
    """
    keys = materialize(wanted.select(key).distinct())
    return (
        facts.join(F.broadcast(keys), key, "left_semi")
        if fits_broadcast(keys)
        else facts
    )
