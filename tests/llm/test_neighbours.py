import math

import numpy as np
import pytest

from staycast.llm.neighbours import CollisionSearchConfig, nearest_neighbours
from staycast.sources.tables import create_small_df
from tests.llm.corpora import with_edge_case_rows


def make_embeddings_df(spark, vectors):
    return create_small_df(
        spark, enumerate(vectors), "vec_id long, embedding array<double>"
    )


@pytest.mark.parametrize(("clusters", "shard_rows"), [(3000, 10_000), (30, 100)])
def test_recall_against_brute_force(spark, clusters, shard_rows):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(clusters, 64))[
        np.arange(3000) % clusters
    ] + 0.3 * rng.normal(size=(3000, 64))
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 9 * np.eye(3000)
    vectors = make_embeddings_df(spark, points.tolist())

    config = CollisionSearchConfig(shard_rows=shard_rows)
    result = nearest_neighbours(
        vectors, vectors.where("vec_id % 20 = 0"), search=config
    ).toPandas()

    ground_truth = {
        (query_id, vec_id)
        for query_id in range(0, 3000, 20)
        for vec_id in np.argsort(-cosines[query_id])[:5]
    }
    assert len(result) == len(ground_truth)
    assert len(ground_truth & set(zip(result.query_id, result.vec_id))) >= 0.95 * len(
        ground_truth
    )
    np.testing.assert_allclose(
        result.score, cosines[result.query_id, result.vec_id], atol=1e-14
    )
    assert (
        result.sort_values("rank")
        .groupby("query_id")
        .score.is_monotonic_decreasing.all()
    )


def test_breaks_ties_by_smallest_id_among_many_duplicates(spark):
    vectors = make_embeddings_df(spark, [[0.1, 0.7, -0.3]] * 500)
    result = nearest_neighbours(
        vectors, vectors.where("vec_id = 2"), 4, CollisionSearchConfig(shard_rows=64)
    )
    assert sorted(result.select("rank", "vec_id").collect()) == [
        (1, 0),
        (2, 1),
        (3, 3),
        (4, 4),
    ]


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vectors = [[1.0, 0.0], [1e300, 1e300], [-1e-300, 0.0]]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    vectors = with_edge_case_rows(
        make_embeddings_df(spark, valid_vectors + invalid_vectors),
        "vec_id",
        "embedding",
    )

    result = sorted(
        nearest_neighbours(vectors, vectors.where("vec_id NOT IN (1, 2)")).collect()
    )

    assert result == [(0, 1, 1, pytest.approx(math.sqrt(0.5))), (0, 2, 2, -1.0)]
    assert nearest_neighbours(vectors.limit(0), vectors).collect() == []
