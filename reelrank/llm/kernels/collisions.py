"""Query-aware LSH with collision counting (Huang et al., 2015) on a single shard of vectors."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NEIGHBOURS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class LshConfig:
    """LSH search parameters.

    At radius R, a query's window on each of the `projections` extends `half_width` * R to either side.
    The collision threshold is `slack` standard deviations below the expected count for a vector at
    distance R. More slack improves recall but verifies more candidates. The radius starts at `first_radius`.
    """

    projections: int = 128
    half_width: float = 1.2
    slack: float = 1.0
    first_radius: float = 0.25
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.projections, self.half_width, self.first_radius) <= 0
            or self.slack < 0
        ):
            raise ValueError(f"windows would never cover all vectors with {self}")

    @property
    def threshold(self) -> int:
        collision_prob = math.erf(self.half_width / math.sqrt(2))
        expected = self.projections * collision_prob
        return max(
            1,
            math.floor(
                expected - self.slack * math.sqrt(expected * (1 - collision_prob))
            ),
        )

    def directions(self, dimensions: int) -> np.ndarray:
        """Generate random directions, one per row, orthogonal within each group to reduce collision count variance."""
        rng = np.random.default_rng(self.seed)
        group_size = min(dimensions, self.projections)
        bases = [
            np.linalg.qr(rng.normal(size=(dimensions, group_size))).Q.T
            for _ in range(0, self.projections, group_size)
        ]
        return np.concatenate(bases)[: self.projections] * math.sqrt(dimensions)


class ProjectedVectors:
    """(vec_id, embedding) rows of equal dimension, with the projections of their unit-normalized embeddings."""

    def __init__(self, table: pa.Table, config: LshConfig) -> None:
        self.ids = table["vec_id"].to_numpy()
        values = (
            pc.list_flatten(table["embedding"])
            .to_numpy()
            .astype(np.float64)
            .reshape(len(table), -1)
        )
        # Scaling by a power of two preserves cosine similarity and avoids overflow or underflow when squaring.
        self.values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.sqrt((self.values**2).sum(axis=1))
        self.projected = config.directions(values.shape[1]) @ self.values.T / self.norms


class CollisionIndex:
    """LSH index that stores a shard's vectors in sorted order along each projection."""

    def __init__(self, table: pa.Table, config: LshConfig) -> None:
        self.hashing = config
        self.vectors = ProjectedVectors(table, config)
        order = np.argsort(self.vectors.projected, axis=1)
        self.sorted = np.take_along_axis(self.vectors.projected, order, axis=1)
        self.members = order.ravel()

    def search(self, queries: ProjectedVectors, k: int) -> np.ndarray:
        """Return a query-by-vector matrix with cosine similarities for verified candidates and -inf elsewhere.

        Uses virtual rehashing: windows widen incrementally, and only newly covered entries are counted.
        A query terminates once k verified vectors are within its radius, or all vectors are verified.
        """
        n_queries = len(queries.ids)
        n_vectors = len(self.vectors.ids)
        threshold = self.hashing.threshold
        collisions = np.zeros((n_queries, n_vectors), np.int32)
        scores = np.full((n_queries, n_vectors), -np.inf)
        unverified = queries.ids[:, None] != self.vectors.ids
        radii = np.full(n_queries, self.hashing.first_radius)
        low = high = self._places(queries.projected)
        active_queries = set(range(n_queries))
        while active_queries:
            half_widths = self.hashing.half_width * radii
            new_low = self._places(queries.projected - half_widths)
            new_high = self._places(queries.projected + half_widths)
            for query in list(active_queries):
                new_ranges = zip(
                    new_low[query] + high[query], low[query] + new_high[query]
                )
                new_members = np.concatenate(
                    [self.members[start:end] for start, end in new_ranges]
                )
                collisions[query] += np.bincount(new_members, minlength=n_vectors)
                candidates = np.flatnonzero(
                    (collisions[query] >= threshold) & unverified[query]
                )
                unverified[query, candidates] = False
                dot_products = (
                    self.vectors.values[candidates] * queries.values[query]
                ).sum(axis=1)
                scores[query, candidates] = dot_products / (
                    self.vectors.norms[candidates] * queries.norms[query]
                )
                distance = _kth_distance(scores[query, ~unverified[query]], k)
                if distance <= radii[query] or not unverified[query].any():
                    active_queries.remove(query)
                else:
                    # Collision counts grow no faster than the radius, so this step keeps the candidate set small.
                    growth_factor = min(
                        max(
                            threshold
                            / max(collisions[query, unverified[query]].max(), 1),
                            1.08,
                        ),
                        2,
                    )
                    radii[query] = min(radii[query] * growth_factor, distance)
            low, high = new_low, new_high
        return scores

    def _places(self, values: np.ndarray) -> list[list[int]]:
        """Return each query's insertion position in `members` for each projection."""
        positions = [
            np.searchsorted(projection, values[i]) + i * len(projection)
            for i, projection in enumerate(self.sorted)
        ]
        return np.transpose(positions).tolist()


class BruteForceIndex:
    """Exact search baseline that scores every vector in the shard."""

    def __init__(self, table: pa.Table, config: LshConfig) -> None:
        self.vectors = ProjectedVectors(table, config)

    def search(self, queries: ProjectedVectors, k: int) -> np.ndarray:
        """Return a query-by-vector matrix of each query's top k cosine similarities (with ties), and -inf elsewhere."""
        scores = (
            queries.values
            @ self.vectors.values.T
            / np.outer(queries.norms, self.vectors.norms)
        )
        scores[queries.ids[:, None] == self.vectors.ids] = -np.inf
        kth_index = -min(k, len(self.vectors.ids))
        return np.where(
            scores >= np.partition(scores, kth_index)[:, [kth_index]], scores, -np.inf
        )


def _kth_distance(cosines: np.ndarray, k: int) -> float:
    return (
        math.sqrt(max(0.0, 2 - 2 * np.partition(cosines, -k)[-k]))
        if len(cosines) >= k
        else math.inf
    )


def search_shard(
    queries: pa.Table,
    shard: pa.Table,
    k: int,
    config: LshConfig,
    index_cls: type = CollisionIndex,
    batch_size: int = 256,
) -> pa.Table:
    """Return the k nearest neighbours found in a shard for each query, breaking ties by smallest id."""
    results = []
    if len(queries) and len(shard):
        index = index_cls(shard.sort_by("vec_id"), config)
        for start in range(0, len(queries), batch_size):
            query_batch = ProjectedVectors(queries.slice(start, batch_size), config)
            for query_id, scores in zip(query_batch.ids, index.search(query_batch, k)):
                verified = np.flatnonzero(scores > -np.inf)
                top_k = verified[np.argsort(-scores[verified], kind="stable")[:k]]
                results.append(
                    (
                        np.full(len(top_k), query_id),
                        index.vectors.ids[top_k],
                        scores[top_k],
                    )
                )
    if not results:
        return NEIGHBOURS_SCHEMA.empty_table()
    return pa.table(
        [np.concatenate(column) for column in zip(*results)], schema=NEIGHBOURS_SCHEMA
    )
