"""Extremely randomized trees (Geurts, Ernst and Wehenkel, 2006), which MLlib lacks.

Each node samples a few features, draws one threshold for each within the node's range, and keeps the best split. All
trees grow together, with two full scans per level: the first finds the ranges and the second counts the labels on
both sides of the thresholds. Spark draws the thresholds and picks the splits. Only the thresholds, for the second
scan, and one split per node are collected. Tasks sort their rows by leaf, so both scans aggregate contiguous runs.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, struct

from staycast.models.binning import as_doubles, choose_task_count
from staycast.models.ensemble import MAX_NODES, TreeEnsemble, collect_nodes
from staycast.models.routing import take_unchecked
from staycast.models.settings import Settings, feature_subset_size
from staycast.models.training_set import TrainingSet
from staycast.models.tree_walk import (
    TreeArrays,
    Walk,
    iter_column_blocks,
    iter_open_leaf_runs,
)
from staycast.operators.profiles import compute_summary_stats
from staycast.schemas import LABEL
from staycast.session import shared


def fit_extra_trees(train: TrainingSet, settings: Settings) -> TreeEnsemble:
    """Fit extra trees. Every tree uses all rows, so the result depends on the data and seed but not on partitioning."""
    rng = np.random.default_rng(settings["random_state"])
    sc = train.rows.sparkSession.sparkContext
    df = train.rows.select(
        col(LABEL).cast("double").alias(LABEL), *as_doubles(train.features)
    )
    df = df.coalesce(choose_task_count(df.sparkSession, train.size))
    non_constant_features = _find_non_constant_features(train)
    subset_size = min(
        feature_subset_size(settings["max_features"], len(train.features)),
        len(non_constant_features),
    )
    roots = _build_leaves(
        np.arange(settings["n_estimators"]), 1, train.size, train.positives
    )
    forest = TreeEnsemble.of(train.features, roots)

    for depth in range(settings["max_depth"] if non_constant_features else 0):
        nodes = forest.nodes
        is_impure = nodes.value.between(0, 1, inclusive="neither")
        is_splittable = (
            is_impure
            & (nodes.node_no >= 2**depth)
            & (nodes.train_rows >= settings["min_samples_split"])
        )
        if not is_splittable.any():
            break
        if len(nodes) + 2 * is_splittable.sum() > MAX_NODES:
            raise ValueError(
                f"The trees may exceed {MAX_NODES} nodes; limit their depth or number"
            )
        candidate_features = rng.permuted(
            np.tile(non_constant_features, (len(nodes), 1)), axis=1
        )[:, :subset_size]
        with shared(
            sc, (tuple(forest.arrays), candidate_features, is_splittable.to_numpy())
        ) as level_bc:
            thresholds = _draw_thresholds(df, level_bc, settings["random_state"])
            with shared(sc, thresholds) as thresholds_bc:
                splits = _find_best_splits(
                    df, level_bc, thresholds_bc, settings["min_samples_leaf"]
                )
        candidate_idx = splits.candidate.to_numpy()
        feature_names = np.array(forest.features, dtype=object)[
            candidate_features.take(candidate_idx)
        ]
        forest = _apply_splits(
            forest,
            splits.assign(feature=feature_names, threshold=thresholds[candidate_idx]),
        )
    return forest


def _find_non_constant_features(train: TrainingSet) -> list[int]:
    non_constant_df = (
        compute_summary_stats(train.rows, train.features)
        .where("min_value < max_value")
        .select("column_name")
    )
    return sorted(train.features.index(name) for (name,) in non_constant_df.collect())


def _draw_thresholds(df: DataFrame, level_bc: Broadcast, seed: int) -> np.ndarray:
    """Draw a threshold for each candidate, uniformly within its feature's range in the leaf.

    A candidate is a flat index into the matrix of candidate features. Its threshold is NaN if the leaf is not
    splittable or the feature is constant in it.
    """

    def compute_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees, features, is_splittable = level_bc.value
        traversal = Walk.through(TreeArrays(*trees))
        low = np.full(features.shape, np.inf)
        high = np.full(features.shape, -np.inf)
        for columns in iter_column_blocks(batches):
            for runs in iter_open_leaf_runs(traversal, columns, is_splittable):
                for subset_idx, feature_by_node in enumerate(features.T):
                    values = runs.values(columns, feature_by_node)
                    idx = (runs.leaves, subset_idx)
                    low[idx] = np.minimum(
                        low[idx], np.minimum.reduceat(values, runs.starts)
                    )
                    high[idx] = np.maximum(
                        high[idx], np.maximum.reduceat(values, runs.starts)
                    )
        observed = np.flatnonzero(low <= high)
        yield pa.record_batch(
            {
                "candidate": observed,
                "low": low.take(observed),
                "high": high.take(observed),
            }
        )

    uniform_expr = (
        f"shiftrightunsigned(xxhash64({seed}L, candidate), 11) / power(2, 53)"
    )
    node_thresholds = collect_nodes(
        df.drop(LABEL)
        .mapInArrow(compute_ranges, "candidate bigint, low double, high double")
        .groupBy("candidate")
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
        .where("low < high")
        .groupBy(expr(f"candidate div {level_bc.value[1].shape[1]}"))
        .agg(
            expr(
                f"collect_list(struct(candidate, low + (high - low) * ({uniform_expr}) AS threshold)) AS drawn"
            )
        )
        .select("drawn.candidate", "drawn.threshold")
    )
    thresholds = np.full(level_bc.value[1].size, np.nan)
    if not node_thresholds.empty:
        thresholds[np.concatenate(node_thresholds.candidate.to_numpy())] = (
            np.concatenate(node_thresholds.threshold.to_numpy())
        )
    return thresholds


def _find_best_splits(
    df: DataFrame, level_bc: Broadcast, thresholds_bc: Broadcast, min_leaf_rows: int
) -> pd.DataFrame:
    """Return the highest-gain candidate per splittable ``node``, with each child's row and cancellation counts."""
    count_cols = ["n_left", "n_right", "k_left", "k_right"]

    def count_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees, features, is_splittable = level_bc.value
        traversal = Walk.through(TreeArrays(*trees))
        thresholds = thresholds_bc.value.reshape(features.shape)
        # Each int64 packs two counts: all rows in the low 32 bits and canceled rows in the high 32 bits.
        total_counts = np.zeros(len(features), np.int64)
        right_counts = np.zeros(features.shape, np.int64)
        for block in iter_column_blocks(batches):
            packed_by_row = 1 + (block[0].astype(np.int64) << 32)
            columns = block[1:]
            for runs in iter_open_leaf_runs(traversal, columns, is_splittable):
                packed = take_unchecked(packed_by_row, runs.rows)
                total_counts[runs.leaves] += np.add.reduceat(packed, runs.starts)
                for subset_idx, feature_by_node in enumerate(features.T):
                    goes_right = runs.values(columns, feature_by_node) > thresholds[
                        runs.leaves, subset_idx
                    ].repeat(runs.sizes)
                    right_counts[runs.leaves, subset_idx] += np.add.reduceat(
                        packed * goes_right, runs.starts
                    )
        observed = np.flatnonzero((total_counts > 0)[:, None] & ~np.isnan(thresholds))
        k, n = np.divmod(
            [
                (total_counts[:, None] - right_counts).take(observed),
                right_counts.take(observed),
            ],
            2**32,
        )
        yield pa.record_batch([observed, *n, *k], ["candidate", *count_cols])

    gain_expr = "2 * power(k_left * n_right - k_right * n_left, 2) / (n_left * n_right * (n_left + n_right)) AS gain"
    return collect_nodes(
        df.mapInArrow(
            count_labels,
            ", ".join(f"{name} bigint" for name in ("candidate", *count_cols)),
        )
        .groupBy("candidate")
        .agg(*(F.sum(name).cast("double").alias(name) for name in count_cols))
        .where(least("n_left", "n_right") >= min_leaf_rows)
        .groupBy(expr(f"candidate div {level_bc.value[1].shape[1]} AS node"))
        .agg(F.max(struct(expr(gain_expr), "candidate", *count_cols)).alias("best"))
        .select("node", "best.*")
    ).astype(dict.fromkeys(count_cols, np.int64))


def _apply_splits(forest: TreeEnsemble, splits: pd.DataFrame) -> TreeEnsemble:
    best = splits.join(forest.nodes[["tree_id", "node_no"]], on="node").set_index(
        "node"
    )
    if best.empty:
        return forest
    nodes = forest.nodes.copy()
    nodes.update(best[["feature", "threshold", "gain"]])
    left = _build_leaves(best.tree_id, 2 * best.node_no, best.n_left, best.k_left)
    right = _build_leaves(
        best.tree_id, 2 * best.node_no + 1, best.n_right, best.k_right
    )
    return TreeEnsemble.of(forest.features, pd.concat([nodes, left, right]))


def _build_leaves(
    tree_id: ArrayLike, node_no: ArrayLike, row_count: ArrayLike, positives: ArrayLike
) -> pd.DataFrame:
    leaves = pd.DataFrame(
        {
            "tree_id": tree_id,
            "node_no": node_no,
            "train_rows": row_count,
            "value": positives / row_count,
        }
    )
    return leaves.assign(feature=None, threshold=np.nan, gain=0.0)
