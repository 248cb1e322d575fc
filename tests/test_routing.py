"""Tests for bitmask-based tree traversal, using synthetic rows and trees."""

import numpy as np
import pytest

from staycast.models.branches import grow_subtree
from staycast.models.tree_growth import (
    NUM_BINS,
    Route,
    SplitRules,
    build_split_bitmasks,
    pack_label_counts,
    new_tree,
)


@pytest.mark.parametrize("depth", [0, 1, 5, 8, 9, 14])
def test_bitmask_routing_matches_row_by_row_traversal(depth):
    rng = np.random.default_rng(depth)
    root = new_tree()
    bins = rng.integers(0, NUM_BINS, (9, 1_003), np.uint8)
    labels = rng.integers(0, 2, 1_003, np.uint8)
    root["totals"] = complex(len(labels), labels.sum())
    tree = grow_subtree(
        root,
        0,
        bins,
        pack_label_counts(np.ones_like(labels), labels),
        SplitRules(42, 9, 1, depth, 1),
    )

    def reference_leaf_index(row: int, node_index: int = 0) -> int:
        *_, left, feature, split_bin = tree[node_index].item()
        return (
            node_index
            if left == node_index
            else reference_leaf_index(row, left + int(bins[feature, row] > split_bin))
        )

    rows = np.arange(0, len(labels), 2)
    leaf_indices = Route.through(tree, len(bins)).at_leaves(
        np.arange(len(tree)), bins, build_split_bitmasks(bins), rows
    )
    assert leaf_indices.tolist() == [reference_leaf_index(row) for row in rows]
