"""Executor-side helpers for vectorized decision tree traversal over batches of rows.

Trees are flat arrays indexed by node, and a batch advances one level at a time, so there is no per-row Python. A
nested CASE expression would stay in the JVM, but beyond a few thousand nodes Spark can no longer compile it.
"""

from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from staycast.models.routing import (
    PATH_LEVELS,
    nodes_by_path,
    compute_row_paths,
    take_unchecked,
)
from staycast.session import register_pickle_by_value

register_pickle_by_value(__name__)

UNKNOWN_FEATURE = -1

# A level uses bitmasks if it adds at most this many split conditions per tree; beyond that, node lookups are faster.
MAX_NEW_CONDITIONS = 12

# Caps a batch's condition bitmasks at 512 bytes per row.
MAX_CONDITIONS = 4096

BATCHES_PER_TRAVERSAL = 4


class TreeArrays(NamedTuple):
    """Trees as flat arrays. ``roots`` and ``heights`` are indexed by tree, and the other fields by node.

    A left child is stored at index ``right - 1``. A NaN threshold sends every row to the right, and a leaf
    is its own right child, so rows that reach a leaf stay there.
    """

    roots: np.ndarray
    heights: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    right: np.ndarray
    train_rows: np.ndarray
    value: np.ndarray


class Walk(NamedTuple):
    """A reusable traversal plan. ``features`` and ``thresholds`` hold the distinct split conditions of the top levels.

    ``questions[level][tree, path]`` indexes those conditions; ``path_ends[tree, path]`` is the node below those levels.
    """

    trees: TreeArrays
    features: list[int]
    thresholds: list[float]
    questions: list[np.ndarray]
    path_ends: np.ndarray

    @classmethod
    def through(cls, trees: TreeArrays) -> "Walk":
        is_split = ~np.isnan(trees.threshold)
        node_conditions = np.where(is_split, trees.feature, UNKNOWN_FEATURE).astype(
            complex
        )
        node_conditions.imag[is_split] = trees.threshold[is_split]
        max_levels = min(trees.heights.max(initial=0), PATH_LEVELS)
        nodes = nodes_by_path(
            trees.roots, trees.right - is_split, trees.right, max_levels
        )
        conditions, levels = node_conditions[:0], 0
        while levels < max_levels:
            merged_conditions = np.union1d(conditions, node_conditions[nodes[levels]])
            if len(merged_conditions) > min(
                len(conditions) + MAX_NEW_CONDITIONS * len(trees.roots), MAX_CONDITIONS
            ):
                break
            conditions, levels = merged_conditions, levels + 1
        mask_indices = [
            np.searchsorted(conditions, node_conditions[level])
            for level in nodes[:levels]
        ]
        return cls(
            trees,
            conditions.real.astype(int).tolist(),
            conditions.imag.tolist(),
            mask_indices,
            nodes[levels],
        )

    def leaves(self, columns: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree, yield each row's leaf. ``columns`` is indexed by feature and then by row; NaN goes right."""
        trees, columns, rows = (
            self.trees,
            np.ascontiguousarray(columns),
            np.arange(columns.shape[1]),
        )
        bitmasks = self._answers(columns)
        feature_offsets = np.maximum(trees.feature, 0) * len(rows)
        for tree_index, height in enumerate(trees.heights):
            paths = compute_row_paths(
                bitmasks,
                [level[tree_index] for level in self.questions[:height]],
                len(rows),
            )
            nodes = take_unchecked(self.path_ends[tree_index], paths)
            for _ in range(height - len(self.questions)):
                flat_indices = take_unchecked(feature_offsets, nodes)
                flat_indices += rows
                goes_left = take_unchecked(columns, flat_indices) <= take_unchecked(
                    trees.threshold, nodes
                )
                nodes = take_unchecked(trees.right, nodes)
                nodes -= goes_left
            yield nodes

    def summed_leaf_values(self, columns: np.ndarray) -> np.ndarray:
        total = np.zeros(columns.shape[1])
        for leaves in self.leaves(columns):
            total += take_unchecked(self.trees.value, leaves)
        return total

    def _answers(self, columns: np.ndarray) -> np.ndarray:
        goes_left = np.zeros(
            (len(self.features), (columns.shape[1] + 7) // 8), np.uint8
        )
        for bitmask, feature, threshold in zip(
            goes_left, self.features, self.thresholds, strict=True
        ):
            if feature != UNKNOWN_FEATURE:
                bitmask[:] = np.packbits(columns[feature] <= threshold)
        return ~goes_left


def summed_leaf_values(trees: TreeArrays, rows: np.ndarray) -> np.ndarray:
    return Walk.through(trees).summed_leaf_values(rows.T)


class LeafRuns(NamedTuple):
    """``rows`` sorted by leaf, so that each of the open (still splittable) ``leaves`` has one contiguous run."""

    leaves: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    rows: np.ndarray

    def values(self, columns: np.ndarray, feature_by_node: np.ndarray) -> np.ndarray:
        """Return each row's value for the feature that ``feature_by_node`` assigns to its leaf."""
        flat_indices = (feature_by_node[self.leaves] * columns.shape[1]).repeat(
            self.sizes
        )
        flat_indices += self.rows
        return take_unchecked(columns, flat_indices)


def iter_open_leaf_runs(
    walk: Walk, columns: np.ndarray, is_open: np.ndarray
) -> Iterator[LeafRuns]:
    """For each tree, yield the rows that reach an open leaf, grouped by leaf. Skip trees with no such rows."""
    roots = walk.trees.roots
    for root, end, row_leaves in zip(
        roots, [*roots[1:], len(is_open)], walk.leaves(columns), strict=True
    ):
        leaves = np.flatnonzero(is_open[root:end])
        slot_by_node = np.full(end - root, len(leaves), np.min_scalar_type(len(leaves)))
        slot_by_node[leaves] = np.arange(len(leaves))
        slots = take_unchecked(slot_by_node, row_leaves - root)
        order = np.argsort(slots, kind="stable")
        bounds = np.searchsorted(
            slots, np.arange(len(leaves) + 1, dtype=slots.dtype), sorter=order
        )
        if len(nonempty := np.flatnonzero(sizes := np.diff(bounds))):
            yield LeafRuns(
                root + leaves[nonempty],
                bounds[nonempty],
                sizes[nonempty],
                order[: bounds[-1]],
            )


def iter_column_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Combine a few batches of doubles at a time into an array indexed by column and then by row. Null becomes NaN."""
    batches = iter(batches)
    while chunk := list(islice(batches, BATCHES_PER_TRAVERSAL)):
        yield np.array(
            [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        )
