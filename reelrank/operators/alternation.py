"""The user and item update steps of alternating least squares (ALS), as Spark jobs over rating matrix cells.

`pyspark.ml`'s ALS is unsuitable here: it only supports 32-bit ids, cannot warm-start from given vectors,
and holds all ratings of an item in one task. Here, each task computes partial sums of an item's normal
equations and only those small sums are shuffled, so an item with a third of all ratings costs no
more than any other third of the data.

Multiple models are trained in one pass. A vector table has the columns `features_<m>` and
`n_ratings_<m>` for model m, and bit m of a cell's `models` bitmask is set if that model trains on it.
Cells may also have `scatter` and a similar bitmask, `held_out`, of the models evaluated on them.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.kernels.arrays import (
    PACKED_USERS_SCHEMA,
    PARTIAL_SUMS_SCHEMA,
    pack_users,
    unpack_users,
    whole_users,
)
from reelrank.kernels.least_squares import (
    ERROR_SUMS_SCHEMA,
    Loss,
    cell_equations,
    error_sums,
    item_equations,
    solve_totals,
    user_vectors,
    user_vectors_with_rated,
)
from reelrank.operators.joins import WORD_BYTES, FactTable, collect_if_small
from reelrank.operators.partial_sums import gram_matrix, reduce_by_key
from reelrank.session import (
    ARROW_BATCH_BYTES_KEY,
    get_broadcast_threshold,
    overridden,
    use_small_batches,
)
from reelrank.sources.workspace import materialize, materialize_large

CELL_COLUMNS = ["user_id", "item_id", "n", "total", "models"]
TEST_COLUMNS = ["scatter", "held_out"]

# Approximate maximum number of materialized partitions coalesced into one task.
MAX_MERGED = 32

# Cells are fixed-width, so the row count bounds the batch size. This value lets Spark skip its per-row size check.
BATCHES_BY_COUNT = {ARROW_BATCH_BYTES_KEY: str(2**31 - 1)}


@dataclass
class UserPartitionCache:
    """Cache of a run's cells, partitioned and sorted by user. Can be shared by runs over identical cells."""

    blocks: DataFrame | None = None


class AlsState(Protocol):
    """The state of a training run: the current item vectors."""

    items: DataFrame

    def users(self, loss: Loss | None = None) -> DataFrame:
        """Return the optimal user vectors given `items`. If `loss` is set, other models' vectors may be omitted."""

    def users_with_rated(self) -> DataFrame:
        """Return `users()` with each user's list of `rated` items. Only supported up to `max_broadcast_items`."""

    def error_sums(self, baselines: Sequence[float]) -> DataFrame | None:
        """Return held-out error sums (ERROR_SUMS_SCHEMA), or None if that requires joining cells to vectors."""

    def advance(self) -> None:
        """Update `items` to the optimal item vectors given `users()`."""


def init_als_state(
    cells: DataFrame,
    items: DataFrame,
    losses: Sequence[Loss],
    layout: UserPartitionCache | None = None,
) -> AlsState:
    """Initialize the ALS state from `items`, which must have a vector for every item in the training cells."""
    cells = cells.select(
        CELL_COLUMNS + (TEST_COLUMNS if "held_out" in cells.columns else [])
    )
    collected_items = collect_if_small(
        items, max_broadcast_items(cells.sparkSession, losses)
    )
    if collected_items is None:
        return _JoinAlsState(
            cells.filter(F.col("models") != 0).select(CELL_COLUMNS), items, losses
        )
    return _BroadcastAlsState(
        cells, collected_items, losses, layout or UserPartitionCache()
    )


def max_broadcast_items(spark: SparkSession, losses: Sequence[Loss]) -> int:
    """Return the maximum item count for which item vectors are broadcast and cells are partitioned by user."""
    return get_broadcast_threshold(spark) // sum(
        WORD_BYTES * (loss.rank + 1) ** 2 for loss in losses
    )


def solve_side(
    fact_table: FactTable, fixed_vectors: DataFrame, key: str, losses: Sequence[Loss]
) -> DataFrame:
    """Solve for the optimal vectors per `key` given the other side's `fixed_vectors`, a table of any size."""
    gram_matrices = {
        loss.model: gram_matrix(
            fixed_vectors, F.col(loss.features), F.lit(1), loss.rank
        )
        for loss in losses
        if loss.confidence
    }
    joined = fact_table.attach(
        fixed_vectors.select(*fact_table.keys, *(loss.features for loss in losses))
    )
    sorted_cells = joined.drop(*fact_table.keys).sortWithinPartitions(key)
    partial_sums = sorted_cells.mapInArrow(
        lambda batches: cell_equations(batches, key, losses), PARTIAL_SUMS_SCHEMA
    )
    return _solve_partial_equations(partial_sums, key, losses, gram_matrices)


def _vector_schema(key: str, losses: Sequence[Loss]) -> str:
    columns = (
        f"{loss.n_ratings} BIGINT, {loss.features} ARRAY<DOUBLE>" for loss in losses
    )
    return ", ".join([f"{key} BIGINT", *columns])


def _solve_partial_equations(
    partial_sums: DataFrame, key: str, losses: Sequence[Loss], unseen: dict
) -> DataFrame:
    schema = ", ".join(
        [_vector_schema(key, losses), *(f"{loss.gain} DOUBLE" for loss in losses)]
    )
    return reduce_by_key(
        partial_sums,
        lambda ids, totals: solve_totals(ids, totals, key, losses, unseen),
        schema,
    )


class _BroadcastAlsState:
    """ALS state used when the normal equations of all items fit in a single task.

    Cells are sorted by user once, and the item limit bounds the number of cells per user. After that, neither
    cells nor user vectors are shuffled: each task solves for its users and accumulates item equations in one pass.
    """

    def __init__(
        self,
        cells: DataFrame,
        items: pa.Table,
        losses: Sequence[Loss],
        layout: UserPartitionCache,
    ) -> None:
        self._cells = cells.repartition("user_id").sortWithinPartitions("user_id")
        self._layout = layout
        self._spark = cells.sparkSession
        self._items = items
        self._losses = losses

    @property
    def items(self) -> DataFrame:
        return self._spark.createDataFrame(self._items)

    def users(self, loss: Loss | None = None) -> DataFrame:
        items = self._spark.sparkContext.broadcast(self._items)
        losses = [loss] if loss else self._losses
        return self._over_users(
            user_vectors, items, losses, _vector_schema("user_id", losses)
        )

    def users_with_rated(self) -> DataFrame:
        items = self._spark.sparkContext.broadcast(self._items)
        schema = f"{_vector_schema('user_id', self._losses)}, rated ARRAY<BIGINT>"
        return self._over_users(user_vectors_with_rated, items, self._losses, schema)

    def error_sums(self, baselines: Sequence[float]) -> DataFrame:
        items = self._spark.sparkContext.broadcast(self._items)
        return self._over_users(
            partial(error_sums, baselines=baselines),
            items,
            self._losses,
            ERROR_SUMS_SCHEMA,
        )

    def advance(self) -> None:
        if self._layout.blocks is None:
            use_small_batches(self._spark)
            with overridden(self._spark, BATCHES_BY_COUNT):
                blocks = materialize(
                    self._cells.mapInArrow(pack_users, PACKED_USERS_SCHEMA)
                )
            # Each task streams its blocks, then emits partial sums for all items, so fewer, longer tasks are cheaper.
            n_tasks = max(
                2 * self._spark.sparkContext.defaultParallelism,
                blocks.rdd.getNumPartitions() // MAX_MERGED,
            )
            self._layout.blocks = blocks.coalesce(n_tasks)
        items = self._spark.sparkContext.broadcast(self._items)
        partial_sums = self._over_users(
            item_equations, items, self._losses, PARTIAL_SUMS_SCHEMA
        )
        self._items = (
            _solve_partial_equations(partial_sums, "item_id", self._losses, unseen={})
            .toArrow()
            .combine_chunks()
        )
        items.destroy()

    def _over_users(
        self, kernel: Callable, items: Broadcast, losses: Sequence[Loss], schema: str
    ) -> DataFrame:
        is_cached = self._layout.blocks is not None
        df, to_blocks = (
            (self._layout.blocks, unpack_users)
            if is_cached
            else (self._cells, whole_users)
        )
        return df.mapInArrow(
            lambda batches: kernel(to_blocks(batches), items.value, losses), schema
        )


class _JoinAlsState:
    """ALS state for any number of items. Each update step joins the cells with the other side's vectors."""

    def __init__(
        self, cells: DataFrame, items: DataFrame, losses: Sequence[Loss]
    ) -> None:
        cells = materialize_large(cells)
        self._by_user = FactTable(cells, "user_id")
        self._by_item = FactTable(cells, "item_id")
        self._losses = losses
        self._users = None
        self.items = materialize(items)

    def users(self, loss: Loss | None = None) -> DataFrame:
        if self._users is None:
            self._users = materialize(
                solve_side(self._by_item, self.items, "user_id", self._losses)
            )
        return self._users

    def users_with_rated(self) -> DataFrame:
        raise ValueError("there are too many items to list all of a user's in one row")

    def error_sums(self, baselines: Sequence[float]) -> None:
        return None

    def advance(self) -> None:
        self.items = materialize(
            solve_side(self._by_user, self.users(), "item_id", self._losses)
        )
        self._users = None
