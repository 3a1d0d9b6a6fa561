"""Sparse products of the rating matrix with itself, computed one item-by-neighbour tile at a time."""

from collections.abc import Iterable, Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelrank.kernels.arrays import (
    serialize_block,
    partial_sums,
    factorize_sorted_ids,
    deserialize_block,
    whole_users,
)
from reelrank.kernels.top_scores import highest

STRIPS_SCHEMA = (
    "first_user BIGINT, lane BIGINT, block BIGINT, items BINARY, neighbours BINARY"
)
NEIGHBOURS_SCHEMA = (
    "index BIGINT, neighbour_index BIGINT, similarity DOUBLE, n_common BIGINT"
)

# Sums of squares and similarities below this threshold are treated as rounding error.
EPSILON = 1e-9

BATCHES_PER_STRIP = 100
ITEMS_PER_BATCH = 64


class Tiling(NamedTuple):
    """Tile layout of the item-by-neighbour matrix.

    Item i is row `i // lanes` of lane `i % lanes`; neighbour j is column `j % width` of block `j // width`.
    """

    lanes: int
    height: int
    blocks: int
    width: int


def build_strips(
    batches: Iterable[pa.RecordBatch], tiling: Tiling
) -> Iterator[pa.RecordBatch]:
    """Yield one row per user block and tile, with the serialized cells for the tile's items and neighbours."""
    for cells in whole_users(batches, BATCHES_PER_STRIP):
        user_ids, user_indices = factorize_sorted_ids(cells["user_id"].to_numpy())
        rows, lanes = np.divmod(cells["index"].to_numpy(), tiling.lanes)
        blocks, columns = np.divmod(cells["index"].to_numpy(), tiling.width)
        item_strips = _serialize_strips(cells, "is_wanted", user_indices, lanes, rows)
        neighbour_strips = _serialize_strips(
            cells, "is_neighbour", user_indices, blocks, columns
        )
        for lane, block in product(item_strips, neighbour_strips):
            values = [
                [int(user_ids[0])],
                [lane],
                [block],
                [item_strips[lane]],
                [neighbour_strips[block]],
            ]
            yield pa.record_batch(
                values, names=["first_user", "lane", "block", "items", "neighbours"]
            )


def _serialize_strips(
    cells: pa.Table,
    mask_col: str,
    users: np.ndarray,
    strips: np.ndarray,
    slots: np.ndarray,
) -> dict[int, bytes]:
    entries = pa.table(
        {
            "user": users.astype(np.int32),
            "slot": slots.astype(np.int32),
            "value": cells["value"],
        }
    )
    mask = cells[mask_col].to_numpy()
    return {
        int(strip): serialize_block(entries.filter(mask & (strips == strip)))
        for strip in np.unique(strips[mask])
    }


def _accumulate_products(
    sums: np.ndarray, items: pa.Table, neighbours: pa.Table
) -> None:
    """Join each item's cells to the neighbour cells by user and add the co-rating statistics to `sums` in place."""
    raters, rows, item_values = (column.to_numpy() for column in items.columns)
    users, columns, neighbour_values = (
        column.to_numpy() for column in neighbours.columns
    )
    cells_per_user = np.bincount(users, minlength=raters[-1] + 1)
    user_ends = np.cumsum(cells_per_user)
    row_order = np.argsort(rows, kind="stable")
    rated_rows, row_starts = np.unique(rows[row_order], return_index=True)
    for row, cells in zip(rated_rows, np.split(row_order, row_starts[1:])):
        counts = cells_per_user[raters[cells]]
        matches = np.repeat(
            user_ends[raters[cells]] - np.cumsum(counts), counts
        ) + np.arange(counts.sum())
        x = np.repeat(item_values[cells], counts)
        y = neighbour_values[matches]
        bins = columns[matches].astype(np.intp)
        for statistic, weights in zip(sums[row], (None, x * y, x * x, y * y)):
            statistic += np.bincount(bins, weights, len(statistic))


def compute_tile_sums(
    batches: Iterable[pa.RecordBatch], tiling: Tiling
) -> Iterator[pa.RecordBatch]:
    """Compute co-rating statistics for each item-neighbour pair in one tile.

    These are the count, dot product and both sums of squares of centred ratings, over users who rated both.
    """
    sums = np.zeros((tiling.height, 4, tiling.width))
    lane = 0
    block = 0
    for batch in batches:
        lane = batch["lane"][0].as_py()
        block = batch["block"][0].as_py()
        for items, neighbours in zip(batch["items"], batch["neighbours"]):
            _accumulate_products(
                sums, deserialize_block(items), deserialize_block(neighbours)
            )
    nonzero_rows = np.flatnonzero(sums[:, 0].any(axis=1))
    for start in range(0, len(nonzero_rows), ITEMS_PER_BATCH):
        rows = nonzero_rows[start : start + ITEMS_PER_BATCH]
        yield partial_sums(
            (rows * tiling.lanes + lane) * tiling.blocks + block,
            sums[rows].reshape(len(rows), -1),
        )


def top_neighbours_in_block(
    keys: np.ndarray,
    totals: np.ndarray,
    tiling: Tiling,
    top_k: int,
    min_common: int,
    decimals: int,
) -> pa.RecordBatch:
    """Return each item's `top_k` most similar neighbours in a block, from aggregated `compute_tile_sums` output."""
    items, blocks = np.divmod(keys, tiling.blocks)
    n_common, dots, item_sq, neighbour_sq = totals.reshape(
        len(keys), 4, tiling.width
    ).transpose(1, 0, 2)
    neighbours = blocks[:, None] * tiling.width + np.arange(tiling.width)
    valid = (
        (n_common >= min_common)
        & (np.minimum(item_sq, neighbour_sq) >= EPSILON)
        & (neighbours != items[:, None])
    )
    cosine = np.divide(
        dots, np.sqrt(item_sq * neighbour_sq), out=np.zeros(dots.shape), where=valid
    )
    top_columns = highest(
        np.rint(cosine * 10**decimals) - (cosine < EPSILON), min(top_k, tiling.width)
    )
    rows, positions = np.nonzero(
        np.take_along_axis(cosine, top_columns, axis=1) >= EPSILON
    )
    top_indices = rows, top_columns[rows, positions]
    values = [
        items[rows],
        neighbours[top_indices],
        cosine[top_indices],
        n_common[top_indices].astype(np.int64),
    ]
    return pa.record_batch(
        values, names=["index", "neighbour_index", "similarity", "n_common"]
    )
