"""Executor-side helpers for growing trees from histograms of binned rows.

A tree is an array of nodes in level order. Row counts and target sums are packed into the real and imaginary parts of a
complex number. Both are exact, so the resulting tree does not depend on the order in which tasks aggregate them.
A block's bins are indexed by feature and then by row.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from staycast.models.routing import (
    PATH_LEVELS,
    nodes_by_path,
    compute_row_paths,
    take_unchecked,
)
from staycast.session import register_pickle_by_value

register_pickle_by_value(__name__)

NUM_BINS = 32
RANDOM_DRAW_RANGE = 2**32

# Within a task, one double holds both counts exactly: every row adds 1, and a canceled row also adds this value.
CANCELED_COUNT_SCALE = 2.0**26

# Filtering has its own cost, so rows in finished leaves are only dropped once they exceed this fraction of all rows.
MAX_INACTIVE_FRACTION = 0.1

# Near the root, evaluating every node's split on whole columns is faster than a per-row node lookup.
COLUMN_LEVELS = 4

# Rows in bins above ``cut`` go to node ``left + 1``. A leaf is its own ``left`` and has no bin above its cut.
NODE_DTYPE = np.dtype(
    [
        ("no", "<i8"),
        ("totals", "<c16"),
        ("gain", "<f8"),
        ("left", "<i4"),
        ("feature", "<i2"),
        ("cut", "u1"),
    ]
)


class SplitRules(NamedTuple):
    """Tree hyperparameters. A node samples ``tries`` features, and a split must explain ``min_gain`` variance."""

    seed: int
    feature_count: int
    tries: int
    max_depth: int
    min_leaf_rows: int
    min_gain: float = 0.0


class RoutingTable(NamedTuple):
    """The node fields needed to route rows, stored as separate arrays."""

    left: np.ndarray
    feature: np.ndarray
    cut: np.ndarray


def new_tree(node_no: int = 1) -> np.ndarray:
    """Create a single-leaf tree whose totals are not yet computed."""
    return np.array([(node_no, complex(np.nan, np.nan), 0, 0, 0, NUM_BINS)], NODE_DTYPE)


def node_depth(node_no: int) -> int:
    return int(node_no).bit_length() - 1


def hash_random_draws(keys: np.ndarray, seed: int, tree_id: int) -> np.ndarray:
    """Return a pseudorandom integer below ``RANDOM_DRAW_RANGE`` for each hashed key, seeded per tree."""
    multiplier = (
        np.random.SeedSequence([seed, tree_id]).generate_state(1, np.uint64)[0] | 1
    )
    return (keys.view(np.uint64) * multiplier).view("<u4")[1::2].copy()


def bootstrap_sample(
    draws: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a tree's sampled row indices and sample counts. A row counts once per threshold that its draw reaches."""
    rows = np.flatnonzero(draws >= thresholds[0])
    draws = take_unchecked(draws, rows)
    sample_counts = np.ones(len(rows), np.uint8)
    for threshold in thresholds[thresholds <= draws.max(initial=0)][1:]:
        sample_counts += (draws >= threshold).view(np.uint8)
    return rows, sample_counts


def find_leaf_indices(
    tree: np.ndarray, bins: np.ndarray, rows: np.ndarray | None = None
) -> np.ndarray:
    """Return the leaf index for each of ``rows``, or for all rows by default."""
    height = node_depth(tree["no"][-1]) - node_depth(tree["no"][0])
    top_nodes = np.broadcast_to(
        _traverse_top_levels(tree[: 2**COLUMN_LEVELS].tolist(), bins, 0, COLUMN_LEVELS),
        bins.shape[1],
    )
    nodes = (top_nodes if rows is None else take_unchecked(top_nodes, rows)).astype(
        np.intp
    )
    return traverse_levels(
        get_split_arrays(tree),
        bins,
        np.arange(len(nodes)) if rows is None else rows,
        nodes,
        height - COLUMN_LEVELS,
    )


def _traverse_top_levels(
    nodes: list[tuple], bins: np.ndarray, node: int, levels: int
) -> np.ndarray:
    if levels:
        *_, left, feature, cut = nodes[node]
        if left != node:
            if_left, if_right = (
                _traverse_top_levels(nodes, bins, child, levels - 1)
                for child in (left, left + 1)
            )
            return if_left ^ (if_left ^ if_right) * (bins[feature] > cut).view(np.uint8)
    return np.uint8(node)


def get_split_arrays(tree: np.ndarray) -> RoutingTable:
    return RoutingTable(
        tree["left"].astype(np.intp),
        tree["feature"].astype(np.intp),
        tree["cut"].copy(),
    )


def traverse_levels(
    splits: RoutingTable,
    bins: np.ndarray,
    rows: np.ndarray,
    nodes: np.ndarray,
    levels: int,
) -> np.ndarray:
    """Advance ``rows`` from their current ``nodes`` by ``levels`` levels and return the nodes they reach."""
    feature_offsets = splits.feature * bins.shape[1]
    for _ in range(levels):
        flat_indices = take_unchecked(feature_offsets, nodes)
        flat_indices += rows
        goes_right = take_unchecked(bins, flat_indices) > take_unchecked(
            splits.cut, nodes
        )
        nodes = take_unchecked(splits.left, nodes)
        nodes += goes_right
    return nodes


def build_split_bitmasks(bins: np.ndarray) -> np.ndarray:
    """Build a row bitmask of ``bin > cut`` at each index ``cut * len(bins) + feature``, one bit plane at a time."""
    bitmasks = np.empty((NUM_BINS, len(bins), (bins.shape[1] + 7) // 8), np.uint8)
    bitmasks[0] = 0
    for bit in range((NUM_BINS - 1).bit_length()):
        is_set = np.packbits(bins & np.uint8(1 << bit), axis=1)
        lower_masks = bitmasks[: 1 << bit]
        np.bitwise_and(is_set, lower_masks, out=bitmasks[1 << bit : 2 << bit])
        lower_masks |= is_set
    return bitmasks.reshape(NUM_BINS * len(bins), -1)


class Route(NamedTuple):
    """A tree prepared for traversal with ``build_split_bitmasks``, which pays off when many trees share the masks."""

    questions: list[np.ndarray]
    path_ends: np.ndarray
    forks: RoutingTable
    lower_levels: int

    @classmethod
    def through(cls, tree: np.ndarray, feature_count: int) -> "Route":
        splits = get_split_arrays(tree)
        height = node_depth(tree["no"][-1])
        *top_levels, path_ends = nodes_by_path(
            0,
            splits.left,
            splits.left + (splits.cut < NUM_BINS),
            min(height, PATH_LEVELS),
        )
        mask_indices = (
            np.minimum(splits.cut, NUM_BINS - 1).astype(np.intp) * feature_count
            + splits.feature
        )
        return cls(
            [mask_indices[nodes] for nodes in top_levels],
            path_ends,
            splits,
            height - len(top_levels),
        )

    def at_leaves(
        self,
        node_values: np.ndarray,
        bins: np.ndarray,
        bitmasks: np.ndarray,
        rows: np.ndarray,
    ) -> np.ndarray:
        """Return the ``node_values`` entry for the leaf that each of ``rows`` reaches."""
        paths = take_unchecked(
            compute_row_paths(bitmasks, self.questions, bins.shape[1]), rows
        )
        if not self.lower_levels:
            return take_unchecked(node_values[self.path_ends], paths)
        return take_unchecked(
            node_values,
            traverse_levels(
                self.forks,
                bins,
                rows,
                take_unchecked(self.path_ends, paths),
                self.lower_levels,
            ),
        )


def find_splittable_nodes(
    tree: np.ndarray, depth: int, rules: SplitRules
) -> np.ndarray:
    """Return the nodes at ``depth`` that have enough rows for two leaves."""
    return np.flatnonzero(
        (tree["no"] >> depth == 1) & ~(tree["totals"].real < 2 * rules.min_leaf_rows)
    )


def mixed_nodes(tree: np.ndarray, depth: int, rules: SplitRules) -> np.ndarray:
    """Return the splittable nodes that are impure, i.e. contain both classes."""
    nodes = find_splittable_nodes(tree, depth, rules)
    totals = tree["totals"][nodes]
    return nodes[(totals.imag != 0) & (totals.imag != totals.real)]


def draw_feature_orders(
    rules: SplitRules, tree_id: int, tree: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """For each node, return all feature indices in the order they are considered for a split."""
    rng = np.random.default_rng([rules.seed, tree_id, tree["no"][nodes[0]]])
    features = np.tile(np.arange(rules.feature_count), (len(nodes), 1))
    return (
        rng.permuted(features, axis=1)
        if rules.tries < rules.feature_count
        else features
    )


def map_nodes_to_slots(tree: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Map every tree node to its index in ``nodes``, or to ``len(nodes)`` if it is not listed."""
    slots = np.full(len(tree), len(nodes))
    slots[nodes] = np.arange(len(nodes))
    return slots


def pack_label_counts(sample_counts: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Pack each row's sample count and canceled count into a single double."""
    tallies = (sample_counts * labels) * CANCELED_COUNT_SCALE
    tallies += sample_counts
    return tallies


def unpack_label_counts(tallies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack sums of ``pack_label_counts`` values into row counts and canceled counts."""
    canceled = np.floor(tallies * (1 / CANCELED_COUNT_SCALE))
    return tallies - canceled * CANCELED_COUNT_SCALE, canceled


class SlottedRows(NamedTuple):
    """A subset of a block's ``rows``, each assigned to one of ``size`` slots. Slot ``size`` marks inactive rows."""

    size: int
    rows: np.ndarray
    slots: np.ndarray
    tallies: np.ndarray


def build_slotted_rows(
    size: int, rows: np.ndarray, slots: np.ndarray, tallies: np.ndarray
) -> SlottedRows:
    is_active = slots < size
    if np.count_nonzero(is_active) >= (1 - MAX_INACTIVE_FRACTION) * len(slots):
        return SlottedRows(size, rows, slots, tallies)
    active = np.flatnonzero(is_active)
    return SlottedRows(
        size,
        take_unchecked(rows, active),
        take_unchecked(slots, active),
        take_unchecked(tallies, active),
    )


def iter_bin_histograms(
    slotted_rows: SlottedRows, candidate_features: np.ndarray, bins: np.ndarray
) -> Iterator[np.ndarray]:
    """For each i, yield the tallies summed by ``slot * NUM_BINS + bin`` of feature ``candidate_features[slot, i]``."""
    feature_offsets = np.zeros(
        (candidate_features.shape[1], slotted_rows.size + 1), np.intp
    )
    num_cells = slotted_rows.size * NUM_BINS
    feature_offsets[:, :-1] = candidate_features.T * bins.shape[1]
    histogram_offsets = (
        slotted_rows.slots.astype(np.min_scalar_type(num_cells + NUM_BINS)) * NUM_BINS
    )
    for offset_by_slot in feature_offsets:
        flat_indices = take_unchecked(offset_by_slot, slotted_rows.slots)
        flat_indices += slotted_rows.rows
        flat_indices[:] = histogram_offsets + take_unchecked(bins, flat_indices)
        yield np.bincount(flat_indices, slotted_rows.tallies, num_cells)[:num_cells]


def packed_counts(tallies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode a histogram as a bitmask of non-empty cells plus both counts for each. Deep histograms are sparse."""
    is_nonempty = (tallies != 0).ravel()
    n, canceled = unpack_label_counts(
        take_unchecked(tallies, np.flatnonzero(is_nonempty))
    )
    return np.packbits(is_nonempty), np.array(
        [n, canceled], np.min_scalar_type(int(n.max(initial=0)))
    )


def add_packed_counts(
    histogram: np.ndarray, nonempty_mask: np.ndarray, counts: np.ndarray
) -> None:
    """Add the output of ``packed_counts`` to a flat histogram in place."""
    np.add.at(
        histogram,
        np.flatnonzero(np.unpackbits(nonempty_mask).view(bool)),
        counts[0] + 1j * counts[1],
    )


def compute_split_gains(
    n_left: np.ndarray,
    sum_left: np.ndarray,
    n: np.ndarray,
    total: np.ndarray,
    rules: SplitRules,
) -> np.ndarray:
    """Return the gain of sending ``n_left`` of ``n`` rows, with target sum ``sum_left``, left; 0 for invalid splits."""
    n_right = n - n_left
    gain = (sum_left * n - total * n_left) ** 2 / np.maximum(n_left * n_right * n, 1)
    gain *= (np.minimum(n_left, n_right) >= rules.min_leaf_rows) & (
        gain >= rules.min_gain * n
    )
    return gain


def split(
    tree: np.ndarray,
    nodes: np.ndarray,
    candidate_features: np.ndarray,
    histogram: np.ndarray,
    rules: SplitRules,
) -> np.ndarray:
    """Return the tree with the best positive-gain split, if any, applied to each of ``nodes``. Ties go to the first.

    The gain is the decrease in the targets' sum of squared errors. For labels, that is half the Gini impurity gain.
    """
    cells = np.flatnonzero(histogram.ravel().real != 0)
    if not len(cells):
        return tree
    cell_totals = histogram.ravel().take(cells).astype(complex)
    run_starts, run_lengths = _find_runs(cells // NUM_BINS)
    totals = np.add.reduceat(cell_totals, run_starts)
    cell_totals[run_starts[1:]] -= totals[:-1]
    left_totals = np.cumsum(cell_totals)
    node_totals = totals.repeat(run_lengths)
    gain = compute_split_gains(
        left_totals.real, left_totals.imag, node_totals.real, node_totals.imag, rules
    )

    slots = cells // histogram[0].size
    run_starts, run_lengths = _find_runs(slots)
    tree = tree.view(np.uint8).copy().view(NODE_DTYPE)
    tree["totals"][nodes[slots[run_starts]]] = node_totals[run_starts]
    best = np.flatnonzero(
        (gain > 0) & (gain == np.maximum.reduceat(gain, run_starts).repeat(run_lengths))
    )
    best = best[_find_runs(slots[best])[0]]

    parents = nodes[slots[best]]
    tree["feature"][parents], tree["cut"][parents] = (
        candidate_features.take(cells[best] // NUM_BINS),
        cells[best] % NUM_BINS,
    )
    tree["gain"][parents] = gain[best]
    return concat_nodes(
        [tree, create_child_nodes(tree, parents, left_totals[best], len(tree))]
    )


def create_child_nodes(
    tree: np.ndarray, parents: np.ndarray, left_totals: np.ndarray, start_index: int
) -> np.ndarray:
    """Create two leaves for each of ``parents``, indexed from ``start_index``, and link the parents in place."""
    children = np.zeros((len(parents), 2), NODE_DTYPE)
    children["no"] = 2 * tree["no"][parents, None] + [0, 1]
    children["totals"] = np.column_stack(
        [left_totals, tree["totals"][parents] - left_totals]
    )
    children["left"], children["cut"] = (
        start_index + np.arange(children.size).reshape(-1, 2),
        NUM_BINS,
    )
    tree["left"][parents] = children["left"][:, 0]
    return children.ravel()


def concat_nodes(node_arrays: Sequence[np.ndarray]) -> np.ndarray:
    """Concatenate node arrays. Copying raw bytes is much faster than copying field by field."""
    return np.concatenate([nodes.view(np.uint8) for nodes in node_arrays]).view(
        NODE_DTYPE
    )


def _find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    run_starts = np.flatnonzero(is_run_start)
    return run_starts, np.diff(run_starts, append=len(values))
