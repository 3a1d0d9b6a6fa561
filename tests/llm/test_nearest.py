import math

import numpy as np
import pyarrow as pa
import pytest

from reelrank.llm.kernels.collisions import CollisionIndex, LshConfig, ProjectedVectors
from reelrank.llm.nearest import measure_recall, nearest_neighbours
from reelrank.sources.inputs import create_dataframe
from tests.llm.support import create_test_df

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


@pytest.mark.parametrize("dimensions, clusters", [(64, 0), (200, 0), (3, 0), (32, 5)])
def test_recall_against_brute_force(spark, dimensions, clusters):
    rng = np.random.default_rng(dimensions)
    points = rng.normal(size=(3000, dimensions))
    if clusters:
        points = (
            points * 0.1
            + rng.normal(size=(clusters, dimensions))[np.arange(3000) // 600]
        )
    vectors_df = create_test_df(spark, list(enumerate(points.tolist())), VECTORS_SCHEMA)
    rows = nearest_neighbours(
        vectors_df.filter("vec_id % 50 = 0"), vectors_df, shard_rows=1000, block_rows=25
    ).collect()
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 3 * np.eye(3000)
    assert sorted(row[:2] for row in rows) == [
        (query_id, rank) for query_id in range(0, 3000, 50) for rank in range(1, 6)
    ]
    assert [row.score for row in rows] == pytest.approx(
        [cosines[row.query_id, row.vec_id] for row in rows], abs=1e-12
    )
    assert (
        np.mean([row.vec_id in np.argsort(-cosines[row.query_id])[:5] for row in rows])
        >= 0.95
    )


def test_recall_counts_misses_and_treats_ties_as_hits(spark):
    points = [[1.0, 0.0], [1.0, 0.1], [1.0, 1.0], [2.0, 2.0], [-1.0, 0.0], None]
    vectors_df = create_test_df(spark, list(enumerate(points)), VECTORS_SCHEMA)
    # Query 0 returns vector 3 (tied with vector 2), query 1 misses its second neighbour, and query 2 has no results.
    neighbour_rows = [
        (0, 1, 1, 1.01**-0.5),
        (0, 2, 3, 2**-0.5),
        (1, 1, 0, 1.01**-0.5),
        (1, 2, 4, -(1.01**-0.5)),
    ]
    neighbours_df = create_dataframe(
        spark, neighbour_rows, "query_id BIGINT, rank INT, vec_id BIGINT, score DOUBLE"
    )
    assert measure_recall(
        neighbours_df, vectors_df.filter("vec_id < 3"), vectors_df, k=2
    ).first() == (6, 3, 0.5)
    assert measure_recall(
        neighbours_df, vectors_df.filter("vec_id = 5"), vectors_df
    ).first() == (0, 0, None)


def test_search_scores_only_small_fraction_of_shard():
    points = np.random.default_rng(0).normal(size=(8000, 64))
    shard = pa.table({"vec_id": np.arange(8000), "embedding": points.tolist()})
    scores = CollisionIndex(shard, LshConfig()).search(
        ProjectedVectors(shard[:40], LshConfig()), k=5
    )
    assert np.isfinite(scores).mean() < 0.2


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    vectors_df = create_test_df(
        spark, [(i, [0.3, 0.7, -0.1]) for i in range(500)], VECTORS_SCHEMA
    )
    rows = (
        nearest_neighbours(vectors_df.filter("vec_id = 2"), vectors_df, shard_rows=50)
        .orderBy("rank")
        .collect()
    )
    assert [row.vec_id for row in rows] == [0, 1, 3, 4, 5]


def test_edge_case_rows(spark):
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-1e300, 0.0]),
        (3, [1.0, 0.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    rows += enumerate(
        [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [-math.inf, 1.0]], start=4
    )
    vectors_df = create_test_df(spark, rows, VECTORS_SCHEMA)
    empty_df = create_test_df(spark, [], VECTORS_SCHEMA)
    assert sorted(nearest_neighbours(vectors_df, vectors_df).collect()) == [
        (1, 1, 2, -1),
        (2, 1, 1, -1),
    ]
    assert (
        nearest_neighbours(empty_df, vectors_df).collect()
        == nearest_neighbours(vectors_df, empty_df).collect()
        == []
    )
