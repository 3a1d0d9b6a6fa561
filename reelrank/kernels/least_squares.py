"""ALS normal equations, built from batches of rating-matrix cells and solved per user or item.

The equations for one factor vector are stored as a symmetric matrix of size rank + 1: the Gram matrix
of the fixed factors, with the right-hand side in the last row and column and the rating count in the
bottom-right entry. These matrices are additive, so any number of tasks can compute partial sums.

Regularisation scales with the number of ratings (Zhou et al., 2008). Setting `confidence` selects the
implicit-feedback loss (Hu, Koren and Volinsky, 2008).
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.kernels.arrays import (
    partial_sums,
    factorize_sorted_ids,
    to_matrix,
    to_vectors,
)

Batches = Iterable[pa.RecordBatch]
Cells = Mapping[str, np.ndarray]

ERROR_SUMS_SCHEMA = "model BIGINT, n BIGINT, squares DOUBLE, baseline_squares DOUBLE"


class Loss(NamedTuple):
    """Loss settings for one of several models trained in the same pass.

    `model` is the model's bit position in each cell's `models` bitmask.
    """

    model: int
    rank: int
    regularisation: float
    confidence: float | None = None

    @property
    def features(self) -> str:
        return f"features_{self.model}"

    @property
    def n_ratings(self) -> str:
        return f"n_ratings_{self.model}"

    @property
    def gain(self) -> str:
        return f"gain_{self.model}"


Losses = Sequence[Loss]


class _CellGroups:
    """One model's training cells, grouped by the user or item being solved for.

    `owners` and `fixed_indices` hold each cell's zero-based index on the solved and fixed sides, and
    `train_indices` selects the model's cells. Groups are sorted by size so that all groups of the same
    size need only one batched matrix multiplication.
    """

    def __init__(
        self,
        owners: np.ndarray,
        fixed_indices: np.ndarray,
        cells: Cells,
        train_indices: np.ndarray,
    ) -> None:
        sizes = np.bincount(owners[train_indices])
        self.owners = np.argsort(sizes, kind="stable")[np.count_nonzero(sizes == 0) :]
        self.sizes = sizes[self.owners]
        group_by_owner = np.zeros(len(sizes), dtype=np.min_scalar_type(len(sizes)))
        group_by_owner[self.owners] = np.arange(len(self.owners))
        sorted_indices = train_indices[
            np.argsort(group_by_owner[owners[train_indices]], kind="stable")
        ]
        self._partners = fixed_indices[sorted_indices]
        self._counts = cells["n"][sorted_indices]
        self._means = cells["total"][sorted_indices] / self._counts

    def equations(self, loss: Loss, fixed_factors: np.ndarray) -> np.ndarray:
        # One row per cell: the fixed factor vector and mean rating, weighted by the square root of the count.
        rows = np.pad(fixed_factors, ((0, 0), (0, 1))).take(self._partners, axis=0)
        rows[:, -1] = self._means
        repeated = np.flatnonzero(self._counts > 1)
        rows[repeated] *= np.sqrt(self._counts[repeated, None])
        starts = np.cumsum(self.sizes) - self.sizes
        equations = np.empty((len(self.owners), loss.rank + 1, loss.rank + 1))
        for size, first, count in zip(
            *np.unique(self.sizes, return_index=True, return_counts=True)
        ):
            stack = rows[starts[first] :][: count * size].reshape(count, size, -1)
            np.matmul(
                stack.transpose(0, 2, 1), stack, out=equations[first : first + count]
            )
        if loss.confidence:
            # The full Gram matrix (`unseen`) later adds a weight of 1 for every fixed factor vector.
            # Subtract that weight here to avoid double-counting observed pairs.
            equations *= loss.confidence
            equations[:, :-1, :-1] *= 1 - 1 / loss.confidence
        equations[:, -1, -1] = np.add.reduceat(self._counts, starts)
        return equations


def _group_cells_per_model(
    owners: np.ndarray, fixed_indices: np.ndarray, cells: Cells, losses: Losses
) -> Iterator[_CellGroups]:
    """Yield each model's cell groups, reusing them when consecutive models train on the same cells."""
    previous_indices = groups = None
    for loss in losses:
        train_indices = np.flatnonzero(cells["models"] & (1 << loss.model))
        if not np.array_equal(train_indices, previous_indices):
            previous_indices = train_indices
            groups = _CellGroups(owners, fixed_indices, cells, train_indices)
        yield groups


def _solve(loss: Loss, equations: np.ndarray, unseen: np.ndarray | float) -> np.ndarray:
    """Solve the regularised normal equations.

    `unseen` is the Gram matrix of all fixed factors for implicit feedback, and 0 otherwise.
    """
    lhs = equations[:, :-1, :-1] + unseen
    diagonal = np.arange(loss.rank)
    lhs[:, diagonal, diagonal] += loss.regularisation * np.maximum(
        equations[:, -1:, -1], 1
    )
    return np.linalg.solve(lhs, equations[:, :-1, -1:])[:, :, 0]


def _implicit_gram_matrix(loss: Loss, factors: np.ndarray) -> np.ndarray | float:
    return factors.T @ factors if loss.confidence else 0.0


def _flatten_upper_triangles(equations: Sequence[np.ndarray]) -> np.ndarray:
    return np.hstack(
        [matrices[:, *np.triu_indices(matrices.shape[1])] for matrices in equations]
    )


def _solution_columns(loss: Loss, n_ratings: np.ndarray, factors: np.ndarray) -> dict:
    return {
        loss.n_ratings: n_ratings.astype(np.int64),
        loss.features: to_vectors(factors),
    }


def _read_cells(batch: pa.RecordBatch | pa.Table) -> Cells:
    return {name: batch[name].to_numpy() for name in ("n", "total", "models")}


def _zero_equations(count: int, losses: Losses) -> list[np.ndarray]:
    return [np.zeros((count, loss.rank + 1, loss.rank + 1)) for loss in losses]


def solve_totals(
    ids: np.ndarray,
    totals: np.ndarray,
    key: str,
    losses: Losses,
    unseen: Mapping[int, np.ndarray],
) -> pa.RecordBatch:
    """Solve for factor vectors from the aggregated output of `cell_equations` or `item_equations`.

    A vector's gain is the reduction in loss (squared error plus penalty) relative to the zero vector.
    """
    columns, gains, offset = {key: ids}, {}, 0
    for loss in losses:
        upper = np.triu_indices(loss.rank + 1)
        flat_indices = np.empty((loss.rank + 1, loss.rank + 1), dtype=np.intp)
        flat_indices[upper] = flat_indices.T[upper] = offset + np.arange(len(upper[0]))
        equations = totals.take(flat_indices, axis=1)
        factors = _solve(loss, equations, unseen.get(loss.model, 0.0))
        columns |= _solution_columns(loss, equations[:, -1, -1], factors)
        gains[loss.gain] = (factors * equations[:, -1, :-1]).sum(axis=1)
        offset += len(upper[0])
    return pa.record_batch(columns | gains)


def solve_rows(batches: Batches, key: str, loss: Loss) -> Iterator[pa.RecordBatch]:
    """Solve for factor vectors from rows whose `equations` array holds the fully aggregated upper triangle."""
    for batch in batches:
        totals = to_matrix(batch["equations"], (loss.rank + 1) * (loss.rank + 2) // 2)
        yield solve_totals(
            batch[key].to_numpy(), totals, key, [loss], unseen={}
        ).select([key, loss.features])


def cell_equations(
    batches: Batches, key: str, losses: Losses
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's partial normal equations per `key`, from sorted cells joined to their fixed factors."""
    for batch in batches:
        ids, owners = factorize_sorted_ids(batch[key].to_numpy())
        cells = _read_cells(batch)
        partials = _zero_equations(len(ids), losses)
        for loss, partial, groups in zip(
            losses,
            partials,
            _group_cells_per_model(owners, np.arange(len(batch)), cells, losses),
        ):
            partial[groups.owners] = groups.equations(
                loss, to_matrix(batch[loss.features], loss.rank)
            )
        yield partial_sums(ids, _flatten_upper_triangles(partials))


class _UserBlock:
    """All cells for a block of users, indexed against the full item factor table.

    Only held-out cells may reference an item that is missing from `items`.
    """

    def __init__(self, block: pa.Table, items: pa.Table, losses: Losses) -> None:
        self.user_ids, self._user_of_cell = factorize_sorted_ids(
            block["user_id"].to_numpy()
        )
        self._item_of_cell = (
            pc.index_in(block["item_id"], value_set=items["item_id"])
            .fill_null(-1)
            .to_numpy()
        )
        self._cells = _read_cells(block)
        self._items = items
        self._losses = losses

    def by_item(self) -> Iterator[_CellGroups]:
        return _group_cells_per_model(
            self._item_of_cell, self._user_of_cell, self._cells, self._losses
        )

    def solutions(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the per-user rating counts and solved user factors for each model."""
        user_groups = _group_cells_per_model(
            self._user_of_cell, self._item_of_cell, self._cells, self._losses
        )
        for loss, groups in zip(self._losses, user_groups):
            item_factors = to_matrix(self._items[loss.features], loss.rank)
            equations = groups.equations(loss, item_factors)
            # Most users rate a single film. With explicit feedback, their rank-one equations reduce to a division.
            rank_one, general = np.split(
                equations, [0 if loss.confidence else np.searchsorted(groups.sizes, 2)]
            )
            scale = (
                np.einsum("gii->g", rank_one[:, :-1, :-1])
                + loss.regularisation * rank_one[:, -1, -1]
            )
            solved = np.vstack(
                [
                    rank_one[:, -1, :-1] / scale[:, None],
                    _solve(loss, general, _implicit_gram_matrix(loss, item_factors)),
                ]
            )
            n_ratings = np.zeros(len(self.user_ids))
            user_factors = np.zeros((len(self.user_ids), loss.rank))
            n_ratings[groups.owners], user_factors[groups.owners] = (
                equations[:, -1, -1],
                solved,
            )
            yield n_ratings, user_factors

    def predictions(
        self, held_out: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each model's held-out cell indices and predictions, excluding cold-start users and items."""
        for loss, (user_counts, user_factors) in zip(self._losses, self.solutions()):
            item_counts = np.append(self._items[loss.n_ratings].to_numpy(), 0)
            cells = np.flatnonzero(held_out & (1 << loss.model))
            cells = cells[
                (user_counts[self._user_of_cell[cells]] > 0)
                & (item_counts[self._item_of_cell[cells]] > 0)
            ]
            item_factors = to_matrix(self._items[loss.features], loss.rank).take(
                self._item_of_cell[cells], axis=0
            )
            yield cells, np.einsum(
                "ci,ci->c",
                user_factors.take(self._user_of_cell[cells], axis=0),
                item_factors,
            )


def error_sums(
    blocks: Iterable[pa.Table],
    items: pa.Table,
    losses: Losses,
    baselines: Sequence[float],
) -> Iterator[pa.RecordBatch]:
    """Yield sums of squared errors on held-out cells for each model and its constant baseline.

    Each block must contain all cells for its users. The output follows `ERROR_SUMS_SCHEMA`.
    """
    for block in blocks:
        counts, totals, scatter, held_out = (
            block[name].to_numpy() for name in ("n", "total", "scatter", "held_out")
        )
        for loss, (cells, predicted) in zip(
            losses, _UserBlock(block, items, losses).predictions(held_out)
        ):
            n, estimates = counts[cells], (predicted, baselines[loss.model])
            sse = [
                [(scatter[cells] + n * (totals[cells] / n - estimate) ** 2).sum()]
                for estimate in estimates
            ]
            yield pa.record_batch(
                [[loss.model], [n.sum()], *sse],
                ["model", "n", "squares", "baseline_squares"],
            )


def user_vectors(
    blocks: Iterable[pa.Table], items: pa.Table, losses: Losses
) -> Iterator[pa.RecordBatch]:
    """Solve for user factors. Each block must contain all cells for its users."""
    for block in blocks:
        user_block = _UserBlock(block, items, losses)
        columns = {"user_id": user_block.user_ids}
        for loss, solution in zip(losses, user_block.solutions()):
            columns |= _solution_columns(loss, *solution)
        yield pa.record_batch(columns)


def user_vectors_with_rated(
    blocks: Iterable[pa.Table], items: pa.Table, losses: Losses
) -> Iterator[pa.RecordBatch]:
    """Yield the output of `user_vectors` with a `rated` column listing each user's rated items."""
    for block in blocks:
        (user_batch,) = user_vectors([block], items, losses)
        starts = np.searchsorted(
            block["user_id"].to_numpy(), user_batch["user_id"].to_numpy()
        )
        rated_items = pa.ListArray.from_arrays(
            np.append(starts, len(block)), block["item_id"].combine_chunks()
        )
        yield user_batch.append_column("rated", rated_items)


def item_equations(
    blocks: Iterable[pa.Table], items: pa.Table, losses: Losses
) -> Iterator[pa.RecordBatch]:
    """Solve for user factors and yield those users' partial normal equations for each item.

    Each block must contain all cells for its users.
    """
    partials = _zero_equations(len(items), losses)
    for block in blocks:
        user_block = _UserBlock(block, items, losses)
        for loss, partial, groups, (_, factors) in zip(
            losses, partials, user_block.by_item(), user_block.solutions()
        ):
            partial[groups.owners] += groups.equations(loss, factors)
            if loss.confidence:
                partial[:, :-1, :-1] += _implicit_gram_matrix(loss, factors)
    sums = _flatten_upper_triangles(partials)
    is_nonzero = sums.any(axis=1)
    yield partial_sums(items["item_id"].to_numpy()[is_nonzero], sums[is_nonzero])


def compute_partial_gram_rows(batches: Batches, rank: int) -> Iterator[pa.RecordBatch]:
    """Yield one task's partial weighted Gram matrix of (vector, weight) rows, keyed by matrix row index."""
    gram = np.zeros((rank, rank))
    for batch in batches:
        vectors = to_matrix(batch["vector"], rank)
        gram += (vectors.T * batch["weight"].to_numpy()) @ vectors
    yield partial_sums(np.arange(rank), gram)
