"""Approximate nearest neighbour search by cosine similarity, using query-aware LSH (Huang et al., 2015).

Vectors are partitioned into shards, and each shard is indexed by one sorted array per random projection. A vector
collides with a query in an array if it falls in a window centred on the query's projection. Increasing the search
radius only widens these windows ("virtual rehashing"), and the exact cosine similarity is computed only for vectors
that reach the collision threshold.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number, size

from staycast.llm.tables import deduplicate_by_id, tile

# Radii are Euclidean distances between unit vectors.
FIRST_RADIUS = 0.125
RADIUS_GROWTH = 1.5
DIAMETER = 2.0
_NEIGHBOUR_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)


@dataclass(frozen=True)
class CollisionSearchConfig:
    """LSH search settings. ``miss_probability`` bounds the false negative rate; more projections improve pruning."""

    projections: int = 128
    miss_probability: float = 0.05
    shard_rows: int = 8192
    seed: int = 0

    def collision_threshold(self) -> int:
        """Return the highest collision threshold that meets ``miss_probability`` for a vector exactly at the radius.

        For such a vector, each window extends one standard deviation to either side of the query's projection.
        """
        p = math.erf(1 / math.sqrt(2))
        n = self.projections
        binomial_cdf = accumulate(
            math.comb(n, count) * p**count * (1 - p) ** (n - count)
            for count in range(n + 1)
        )
        return next(
            count
            for count, probability in enumerate(binomial_cdf)
            if probability > self.miss_probability
        )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    search: CollisionSearchConfig = CollisionSearchConfig(),
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    The score is the cosine similarity. Both inputs have ``vec_id`` and ``embedding`` columns. A query is compared with
    vectors of the same dimension, excluding the one with its own id; if there are fewer than ``k``, all are returned.
    Ties are broken by the smaller id. Vectors that are null, all zero, or contain a null or non-finite component are
    ignored. Null and duplicate ids are handled by ``deduplicate_by_id``, and empty input returns no rows.
    """
    if k < 1:
        raise ValueError("k must be 1 or more")
    row_weight = lit(1 / search.shard_rows)
    shards, query_blocks = tile(
        _filter_valid_vectors(vectors),
        _filter_valid_vectors(queries),
        "dimension",
        row_weight,
        row_weight,
    )

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        return (
            _ShardIndex(shard, search).search(block, k)
            if len(shard) and len(block)
            else _NEIGHBOUR_SCHEMA.empty_table()
        )

    tiles = shards.groupBy("tile").cogroup(query_blocks.groupBy("tile"))
    candidates = tiles.applyInArrow(
        search_tile, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    deduplicated = deduplicate_by_id(
        vectors.select(col("vec_id").cast("long"), "embedding"), "vec_id", "embedding"
    )
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    return deduplicated.filter(
        f"{is_finite} AND exists(embedding, x -> x != 0)"
    ).withColumn("dimension", size("embedding"))


def _to_matrix_and_norms(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the embeddings as a float64 matrix, along with its row norms.

    Each row is rescaled by a power of two, which is exact and prevents overflow.
    """
    matrix = (
        rows["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(rows), -1)
    )
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.sqrt((matrix * matrix).sum(axis=1))


class _ShardIndex:
    def __init__(self, rows: pa.Table, search: CollisionSearchConfig):
        self.ids = rows["vec_id"].to_numpy()
        self.threshold = search.collision_threshold()
        self.vectors, self.norms = _to_matrix_and_norms(rows)
        self.directions = np.random.default_rng(search.seed).normal(
            size=(search.projections, self.vectors.shape[1])
        )
        projected = self.directions @ self.vectors.T / self.norms
        order = np.argsort(projected, axis=1)
        # Offset the sorted arrays into disjoint ranges and concatenate them, so one binary search covers them all.
        spacing = 2 * (np.linalg.norm(self.directions, axis=1).max() + DIAMETER)
        self.origins = spacing * np.arange(search.projections)
        self.axis = (
            np.take_along_axis(projected, order, axis=1) + self.origins[:, None]
        ).ravel()
        self.rows = memoryview(order.astype(np.min_scalar_type(len(self.ids))).ravel())

    def search(self, queries: pa.Table, k: int) -> pa.Table:
        query_ids = queries["vec_id"].to_numpy()
        indices, scores = zip(
            *(
                self._nearest(*query, k)
                for query in zip(query_ids, *_to_matrix_and_norms(queries), strict=True)
            )
        )
        columns = [
            np.repeat(query_ids, list(map(len, indices))),
            self.ids[np.concatenate(indices)],
            np.concatenate(scores),
        ]
        return pa.table(columns, schema=_NEIGHBOUR_SCHEMA)

    def _nearest(
        self, query_id: int, query: np.ndarray, norm: float, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` row indices and scores, expanding the radius until it contains ``k`` scored vectors."""
        centres = self.directions @ query / norm + self.origins
        low = high = np.searchsorted(self.axis, centres).tolist()
        collisions = np.zeros(len(self.ids), np.int64)
        is_unscored = self.ids != query_id
        indices, scores, radius = np.empty(0, np.int64), np.empty(0), FIRST_RADIUS
        while True:
            if radius < DIAMETER:
                new_low, new_high = (
                    np.searchsorted(self.axis, centres + offset).tolist()
                    for offset in (-radius, radius)
                )
                new_collisions = b"".join(
                    [
                        self.rows[start:stop]
                        for start, stop in zip(new_low + high, low + new_high)
                    ]
                )
                np.add.at(
                    collisions, np.frombuffer(new_collisions, self.rows.format), 1
                )
                low, high = new_low, new_high
            candidates = np.flatnonzero(
                is_unscored & ((collisions >= self.threshold) | (radius >= DIAMETER))
            )
            is_unscored[candidates] = False
            cosines = np.einsum(
                "ij,j->i", self.vectors.take(candidates, axis=0), query
            ) / (self.norms[candidates] * norm)
            indices = np.concatenate([indices, candidates])
            scores = np.concatenate([scores, cosines])
            top_with_ties = np.flatnonzero(
                scores >= (np.partition(scores, -k)[-k] if len(scores) > k else -np.inf)
            )
            top_k = top_with_ties[
                np.lexsort((self.ids[indices[top_with_ties]], -scores[top_with_ties]))[
                    :k
                ]
            ]
            indices, scores = indices[top_k], scores[top_k]

            kth_distance = (
                math.sqrt(min(max(2 - 2 * scores[-1], 0), DIAMETER**2))
                if len(indices) == k
                else DIAMETER
            )
            if kth_distance <= radius:
                return indices, scores
            radius = min(radius * RADIUS_GROWTH, kth_distance)
