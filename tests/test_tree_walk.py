"""Tests for batch scoring, using synthetic rows and trees."""

import numpy as np
import pandas as pd
import pytest

from staycast.models.ensemble import TreeEnsemble
from staycast.models.routing import PATH_LEVELS
from staycast.models.tree_walk import TreeArrays, Walk

EDGE_CASE_VALUES = [np.nan, np.inf, -np.inf, 0.0, -0.0]


def make_random_forest(thresholds: np.ndarray) -> TreeArrays:
    rng = np.random.default_rng(0)
    node_keys = [
        (tree_id, node_no)
        for tree_id, height in enumerate([0, 1, 3, *[10] * 5])
        for node_no in range(1, 2 << height)
    ]
    nodes = pd.DataFrame(node_keys, columns=["tree_id", "node_no"]).assign(
        feature=rng.choice(["a", "b", "absent"], len(node_keys), p=[0.48, 0.48, 0.04]),
        threshold=rng.choice([*thresholds, *EDGE_CASE_VALUES], len(node_keys)),
        train_rows=1,
        value=rng.random(len(node_keys)),
        gain=0.0,
    )
    return TreeEnsemble.of(
        ["a", "b"], nodes[(nodes.node_no < 8) | (rng.random(len(nodes)) < 0.97)]
    ).arrays


def reference_leaf_index(trees: TreeArrays, node: int, row: np.ndarray) -> int:
    while trees.right[node] != node:
        node = trees.right[node] - (row[trees.feature[node]] <= trees.threshold[node])
    return node


@pytest.mark.parametrize(
    "threshold_count, passed_by_bits", [(21, PATH_LEVELS), (20_001, 5)]
)
def test_deduplicates_split_conditions_and_matches_reference_traversal(
    threshold_count, passed_by_bits
):
    trees = make_random_forest(np.linspace(-10, 10, threshold_count))
    rows = np.random.default_rng(1).choice(
        [*range(-10, 11), *EDGE_CASE_VALUES], (203, 2)
    )
    traversal = Walk.through(trees)
    expected = [
        [reference_leaf_index(trees, root, row) for row in rows] for root in trees.roots
    ]

    assert len(traversal.questions) == passed_by_bits
    assert len(set(zip(traversal.features, traversal.thresholds, strict=True))) == len(
        traversal.features
    )
    assert [leaves.tolist() for leaves in traversal.leaves(rows.T)] == expected
    assert (
        traversal.summed_leaf_values(rows.T).tolist()
        == sum(trees.value[leaves] for leaves in expected).tolist()
    )
    assert traversal.summed_leaf_values(rows[:0].T).tolist() == []
