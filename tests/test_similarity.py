import numpy as np
import pandas as pd
import pytest

from reelrank.operators.co_rating import co_rated_neighbours
from reelrank.operators.neighbours import similar_users
from reelrank.plans import similarity, similarity_sql
from reelrank.plans.inputs import read_ratings
from reelrank.session import overridden
from tests.brute_force import read_saved_vectors
from tests.support import (
    assert_same_rows,
    query_duckdb,
    collect_sorted_rows,
    write_tables,
)


def test_co_rated_neighbours_do_not_depend_on_tiling(spark, messy_dir):
    tiled = co_rated_neighbours(
        read_ratings(spark, messy_dir), tile_shape=(20, 16), cells_per_shard=4000
    )
    assert_same_rows(tiled, query_duckdb(messy_dir, similarity_sql.CO_RATED_NEIGHBOURS))


def check_similar_users(spark, data_dir: str) -> None:
    neighbours = similarity.approx_similar_users(spark, data_dir).toArrow().to_pandas()
    vectors = {
        user: vector
        for user, vector in read_saved_vectors(data_dir, "user").items()
        if vector.any()
    }
    unit_vectors = np.array(
        [vector / np.linalg.norm(vector) for vector in vectors.values()]
    )
    k = min(10, len(unit_vectors) - 1)
    assert (
        neighbours.groupby("user_id")
        .similar_user_id.agg(["size", "nunique"])
        .eq(k)
        .all(axis=None)
    )
    assert set(neighbours.user_id) == set(vectors) >= set(neighbours.similar_user_id)
    user_idx, neighbour_idx = (
        pd.Index(vectors).get_indexer(ids)
        for ids in (neighbours.user_id, neighbours.similar_user_id)
    )
    assert (user_idx != neighbour_idx).all()
    np.testing.assert_allclose(
        neighbours.similarity,
        (unit_vectors[user_idx] * unit_vectors[neighbour_idx]).sum(axis=1),
        atol=1e-12,
    )
    ordered = neighbours.sort_values(
        ["similarity", "similar_user_id"], ascending=[False, True]
    )
    assert (ordered.groupby("user_id").cumcount() + 1 == ordered.position).all()
    exact_kth_similarity = np.array(
        [np.partition(unit_vectors @ vector, -k - 1)[-k - 1] for vector in unit_vectors]
    )
    assert (
        neighbours.similarity >= exact_kth_similarity[user_idx] - 1e-6
    ).mean() >= 0.8


def test_similar_users(spark, data_dir):
    check_similar_users(spark, data_dir)


@pytest.mark.parametrize("n_users", [2, 11, 24_000])
def test_similar_users_on_unclustered_vectors_with_many_duplicates(
    spark, tmp_path, n_users
):
    vectors = np.random.default_rng(3).normal(size=(n_users, 8))
    vectors[::3] = vectors[0]
    check_similar_users(
        spark, write_tables(tmp_path, user_factors=list(enumerate(vectors.tolist())))
    )


def test_similar_users_do_not_depend_on_partitioning_or_batch_size(spark):
    features_expr = "transform(sequence(1, 8), i -> sin(hash(id, i))) AS features"
    user_factors = spark.range(6000).selectExpr("id AS user_id", features_expr)

    def compute_neighbours(n_partitions: int, batch_size: int):
        arrow_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}
        with overridden(
            spark, {"spark.sql.shuffle.partitions": n_partitions, **arrow_conf}
        ):
            return similar_users(user_factors.repartition(n_partitions), 8).toArrow()

    assert_same_rows(
        compute_neighbours(4, 10_000), compute_neighbours(32, 100), tolerance=0
    )


def test_taste_segments(spark, sample_dir, output):
    assignments = similarity.taste_segments(spark, sample_dir, output.path).toPandas()
    vectors = read_saved_vectors(sample_dir, "user")
    assert sorted(assignments.user_id) == sorted(vectors)
    assert (
        assignments.groupby("segment").user_id.transform("min") == assignments.segment
    ).all()
    points = np.array([vectors[user] for user in assignments.user_id])
    centroids = pd.DataFrame(points).groupby(assignments.segment).mean()
    np.testing.assert_allclose(
        assignments.distance,
        np.linalg.norm(points - centroids.loc[assignments.segment], axis=1),
    )
    min_distances = np.linalg.norm(points[:, None] - centroids.to_numpy(), axis=2).min(
        axis=1
    )
    assert (assignments.distance <= min_distances + 1e-9).mean() >= 0.95
    assert (assignments.distance**2).sum() <= 0.65 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    segment_sizes = (
        assignments.groupby("segment").size().rename("n_users").reset_index()
    )
    assert len(segment_sizes) == 8
    assert_same_rows(
        (output / "segments/version=0").read(),
        segment_sizes.assign(centre=list(centroids.to_numpy())),
    )


def test_fewer_distinct_vectors_than_segments(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, user_factors=[(5, [0.0] * 8), (3, [0.0] * 8), (2**40, [1.0] * 8)]
    )
    assert collect_sorted_rows(similarity.taste_segments(spark, input_dir)) == [
        (3, 3, 0.0),
        (5, 3, 0.0),
        (2**40, 2**40, 0.0),
    ]
