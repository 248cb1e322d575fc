"""Tests for growing and applying a single subtree of a deep tree, using synthetic rows."""

import numpy as np
import pytest

from staycast.models import branches
from staycast.models.tree_growth import (
    NUM_BINS,
    SplitRules,
    node_depth,
    pack_label_counts,
    mixed_nodes,
    new_tree,
)

RNG = np.random.default_rng(0)
ROW_BINS = RNG.integers(0, [[NUM_BINS], [5], [1], [2]], (4, 600)).astype(np.uint8)
COPIES = RNG.integers(1, 13, 600).astype(np.uint8)
LABELS = RNG.integers(0, 2, 600).astype(np.uint8)


def grow_tree(rules: SplitRules) -> np.ndarray:
    root = new_tree()
    root["totals"] = sum_label_counts(np.ones(len(LABELS), bool))
    return branches.grow_subtree(
        root, 0, ROW_BINS, pack_label_counts(COPIES, LABELS), rules
    )


def sum_label_counts(mask: np.ndarray) -> complex:
    return complex(COPIES[mask].sum(), (COPIES * LABELS)[mask].sum())


def reference_gain(
    mask: np.ndarray, feature: int, split_bin: int, min_leaf_rows: int
) -> float:
    left, right = (
        sum_label_counts(mask & side_mask)
        for side_mask in (ROW_BINS[feature] <= split_bin, ROW_BINS[feature] > split_bin)
    )
    if min(left.real, right.real) < min_leaf_rows:
        return 0.0
    return sum(
        sign * counts.imag**2 / counts.real
        for sign, counts in ((1, left), (1, right), (-1, left + right))
    )


@pytest.mark.parametrize("tries, least_rows", [(4, 1), (4, 20), (1, 1), (1, 20)])
def test_node_totals_match_rows_and_splitting_continues_until_no_gain(
    tries, least_rows
):
    subtree = grow_tree(SplitRules(42, 4, tries, 30, least_rows))
    node_masks = {0: np.ones(len(LABELS), bool)}
    for node_idx, (node_no, totals, gain, left_idx, feature, split_bin) in enumerate(
        subtree.tolist()
    ):
        mask = node_masks.pop(node_idx)
        assert totals == sum_label_counts(mask)
        best_gain = max(
            reference_gain(mask, i, candidate, least_rows)
            for i in range(4)
            for candidate in np.unique(ROW_BINS[i, mask])
        )
        if node_depth(node_no) < 30 and (tries == 4 or left_idx == node_idx):
            assert gain == pytest.approx(best_gain, abs=1e-9)
        if left_idx != node_idx:
            assert gain == pytest.approx(
                reference_gain(mask, feature, split_bin, least_rows), abs=1e-9
            )
            node_masks[left_idx], node_masks[left_idx + 1] = mask & (
                ROW_BINS[feature] <= split_bin
            ), mask & (ROW_BINS[feature] > split_bin)
    assert not node_masks


def test_growing_a_level_does_not_rescan_earlier_levels(monkeypatch):
    scan_sizes = []
    monkeypatch.setattr(
        branches,
        "mixed_nodes",
        lambda tree, *args: scan_sizes.append(len(tree)) or mixed_nodes(tree, *args),
    )
    assert len(grow_tree(SplitRules(42, 4, 2, 30, 1))) >= sum(scan_sizes) > 100


def test_coalescing_small_batches_preserves_votes(monkeypatch):
    monkeypatch.setattr(branches, "WALK_ROWS", 250)
    subtree = grow_tree(SplitRules(42, 4, 2, 30, 1))
    keys = np.arange(600) * 500
    small_batches = [
        (keys[offset::60], ROW_BINS[:, offset::60].copy()) for offset in range(60)
    ]
    coalesced_batches = list(branches.coalesce_batches(iter(small_batches)))

    def aggregate_votes(batches: list[tuple]) -> dict[int, list[int]]:
        return dict(
            branches.tally(
                votes
                for batch in batches
                for votes in branches.votes_by_range(subtree, *batch)
            )
        )

    assert [len(keys) for keys, _ in coalesced_batches] == [250, 250, 100]
    assert aggregate_votes(coalesced_batches) == aggregate_votes(small_batches)
