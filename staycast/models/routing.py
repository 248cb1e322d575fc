"""Executor-side helpers for vectorized routing of rows through a tree.

A tree has few nodes near the root, and the trees of an ensemble often share split conditions. Each condition is
therefore evaluated once into a bitmask with one bit per row, and a node's rows are its parent's rows ANDed with a mask.
"""

from collections.abc import Sequence

import numpy as np

from staycast.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Deeper levels have so many nodes that a per-row node lookup is faster. A path of this length also fits in one byte.
PATH_LEVELS = 8


def take_unchecked(
    values: np.ndarray, indices: np.ndarray, axis: int | None = None
) -> np.ndarray:
    """Gather values at indices known to be valid. NumPy's bounds check would more than double the run time."""
    return values.take(indices, axis, mode="wrap")


def nodes_by_path(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray, levels: int
) -> list[np.ndarray]:
    """For each depth from 0 to ``levels``, return the node each path from ``roots`` reaches, along a new last axis.

    Bit i of a path is set if it branches right at depth i. A leaf is its own left and right child.
    """
    nodes = [np.expand_dims(roots, -1)]
    for _ in range(levels):
        nodes.append(np.concatenate([left[nodes[-1]], right[nodes[-1]]], axis=-1))
    return nodes


def compute_row_paths(
    bitmasks: np.ndarray, mask_indices: Sequence[np.ndarray], row_count: int
) -> np.ndarray:
    """Return each row's path. At depth i of path p, the rows set in ``bitmasks[mask_indices[i][p]]`` go right."""
    paths = np.zeros(row_count, np.uint8)
    node_masks = np.empty((2 ** len(mask_indices), bitmasks.shape[1]), np.uint8)
    node_masks[0] = 0xFF
    for level_indices in mask_indices:
        left = node_masks[: len(level_indices)]
        right = node_masks[len(level_indices) : 2 * len(level_indices)]
        bitmasks.take(level_indices, axis=0, out=right, mode="wrap")
        right &= left
        if 2 * len(level_indices) < len(node_masks):
            left ^= right
        paths += np.unpackbits(np.bitwise_or.reduce(right), count=row_count) * np.uint8(
            len(level_indices)
        )
    return paths
