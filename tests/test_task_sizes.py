"""Check that per-task memory stays bounded as input grows and that jobs avoid redundant passes over large tables."""

from unittest.mock import patch

import pyarrow as pa
import pytest

from reelrank.jobs import JOBS
from reelrank.operators import alternation, co_rating
from reelrank.operators.training import AlsSettings, ModelSet, fit_models
from reelrank.session import ARROW_BATCH_BYTES_KEY, BROADCAST_BYTES_KEY, overridden
from tests.support import assert_same_rows, write_tables


class Stopped(Exception):
    pass


@pytest.mark.parametrize(
    "name, settings",
    [
        (
            "als_grid_search",
            {"ranks": (1, 2, 3), "regularisations": (0.1,), "trials_per_pass": 2},
        ),
        ("als_cross_validation", {"folds": 2, "rank": 2}),
    ],
)
def test_held_out_cells_are_sorted_once_and_scored_without_a_join(
    spark, messy_dir, name, settings
):
    with overridden(spark, {BROADCAST_BYTES_KEY: "800"}):
        join_result = JOBS[name](spark, messy_dir, **settings).toArrow()
    with (
        patch.object(ModelSet, "score", side_effect=Stopped),
        patch.object(
            alternation, "materialize", wraps=alternation.materialize
        ) as materialize_spy,
    ):
        assert_same_rows(JOBS[name](spark, messy_dir, **settings), join_result, 1e-6)
    assert materialize_spy.call_count == 1


def test_training_limits_arrow_batch_size(spark):
    columns = (
        "id div 20 AS user_id",
        "id % 20 AS item_id",
        "1L AS n",
        "rand(0) AS total",
    )
    cells_df = spark.range(1_500_000).selectExpr(*columns)
    partition_cache = alternation.UserPartitionCache()
    with overridden(
        spark, {"spark.sql.shuffle.partitions": "1", ARROW_BATCH_BYTES_KEY: "64m"}
    ):
        spark.conf.unset(ARROW_BATCH_BYTES_KEY)
        fit_models(
            cells_df, [AlsSettings(rank=1, iterations=1)], layout=partition_cache
        )
        batch_sizes_df = partition_cache.blocks.mapInArrow(
            lambda batches: (
                pa.record_batch({"n": [batch.nbytes]}) for batch in batches
            ),
            "n LONG",
        )
        assert max(row.n for row in batch_sizes_df.collect()) < 8 << 20


def test_initial_refresh_skips_history_diff(spark, messy_dir):
    with patch.object(type(spark.range(0)), "exceptAll", side_effect=Stopped):
        assert (
            not JOBS["refresh_recommendations"](spark, messy_dir)
            .filter("refreshed")
            .isEmpty()
        )


def test_neighbours_are_distributed_evenly_across_tiles(spark):
    items_df = spark.range(4100).selectExpr("true AS is_neighbour", "300 AS n_users")
    tiling, _ = co_rating._plan_tiles(
        items_df, co_rating.TILE_SHAPE, co_rating.CELLS_PER_SHARD
    )
    assert (tiling.blocks, tiling.width) == (2, 2050)
