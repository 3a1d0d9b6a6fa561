"""Approximate nearest-neighbour search over unit vectors using randomly rotated and shifted Z-order curves."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from reelrank.kernels.arrays import to_matrix
from reelrank.kernels.top_scores import Search, best_matches, read_vectors

CURVE_POSITIONS_SCHEMA = "id BIGINT, features ARRAY<DOUBLE>, curve BIGINT, place BINARY"


def places(vectors: np.ndarray, curve: int, seed: int) -> pa.Array:
    """Compute Z-order keys for unit vectors by interleaving the bits of their rotated and shifted coordinates."""
    n_vectors, rank = vectors.shape
    rng = np.random.default_rng([seed, curve])
    rotation, _ = np.linalg.qr(rng.normal(size=(rank, rank)))
    # Sum in a fixed order so that a vector gets the same key in every batch.
    rotated = sum(
        vectors[:, component, None] * rotation[component] for component in range(rank)
    )
    unit_cube_coords = (rotated + rng.uniform(1, 3, rank)) / 4
    quantized = (
        (unit_cube_coords * (2**16 - 1))
        .astype(">u2")
        .view(np.uint8)
        .reshape(n_vectors, rank, 2)
    )
    bits = (
        np.unpackbits(quantized, axis=2)
        .transpose(0, 2, 1)
        .reshape(n_vectors, 16 * rank)
    )
    return pa.array(map(bytes, np.packbits(bits, axis=1)), pa.binary())


def compute_curve_positions(
    batches: Iterable[pa.RecordBatch], rank: int, n_curves: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per vector and curve, with the vector's Z-order key in `place`."""
    for batch in batches:
        vectors = to_matrix(batch["features"], rank)
        for curve in range(n_curves):
            curve_batch = batch.append_column("curve", pa.repeat(curve, len(batch)))
            yield curve_batch.append_column("place", places(vectors, curve, seed))


def search_window(window: pa.Table, search: Search) -> pa.Table:
    """Find each vector's nearest neighbours within a window, excluding self-matches.

    Overlap rows from adjacent windows (`is_guest`) are used as candidates but not as queries.
    """
    queries = read_vectors(
        window.filter(window["is_guest"].to_numpy() == 0), search.rank
    )
    candidates = read_vectors(window, search.rank)
    self_matches = np.arange(len(queries.ids)), np.searchsorted(
        candidates.ids, queries.ids
    )
    return pa.Table.from_batches(
        [best_matches(queries, candidates, self_matches, search)]
    )
