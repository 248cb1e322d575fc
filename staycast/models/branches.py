"""Executor-side code for growing and scoring one subtree of a deep tree, after Spark has co-located its rows."""

from collections.abc import Iterable, Iterator

import numpy as np

from staycast.models.routing import take_unchecked
from staycast.models.tree_growth import (
    NUM_BINS,
    CANCELED_COUNT_SCALE,
    NODE_DTYPE,
    RoutingTable,
    SlottedRows,
    SplitRules,
    unpack_label_counts,
    node_depth,
    traverse_levels,
    draw_feature_orders,
    compute_split_gains,
    concat_nodes,
    find_leaf_indices,
    create_child_nodes,
    mixed_nodes,
    new_tree,
    map_nodes_to_slots,
    build_slotted_rows,
    iter_bin_histograms,
)
from staycast.session import register_pickle_by_value

register_pickle_by_value(__name__)

# A subtree has few enough rows for its counts to be exact in single precision.
STORED_NODE_DTYPE = np.dtype(
    list(zip(NODE_DTYPE.names, ("<i4", "<c8", "<f4", "<i4", "<i2", "u1"), strict=True))
)

# Votes are fixed-point integers, so identical rows get identical sums regardless of summation order.
VOTE_SCALE = 2**31
RANGE_ROWS = 2**16

# Preparing a subtree for traversal costs as much as routing thousands of rows, so rows are batched to this size.
WALK_ROWS = 50_000


def group_rows_by_leaf(
    tree: np.ndarray, bins: np.ndarray, rows: np.ndarray | None = None
) -> Iterator[tuple]:
    """Yield the index of each leaf reached by ``rows``, with the positions in ``rows`` of those that reach it."""
    return _group_indices(
        find_leaf_indices(tree, bins, rows).astype(np.min_scalar_type(len(tree)))
    )


def leaf_to_subtree(node: np.void) -> np.ndarray:
    """Create a single-node subtree from a leaf of a tree's top levels."""
    subtree = new_tree(node["no"])
    subtree["totals"] = node["totals"]
    return subtree


def grow_subtree(
    root: np.ndarray,
    tree_id: int,
    bins: np.ndarray,
    label_counts: np.ndarray,
    rules: SplitRules,
) -> np.ndarray:
    """Grow a leaf to full depth. A node with no valid split on its sampled features falls back to the remaining ones.

    Only the deepest level is processed. ``positions`` holds each row's node index in that level, or one past the end
    once the row has reached a final leaf.
    """
    levels, num_nodes = [root.copy()], 1
    rows = np.arange(len(label_counts))
    positions = np.zeros(len(label_counts), np.intp)
    for depth in range(node_depth(root["no"][0]), rules.max_depth):
        if not len(nodes := mixed_nodes(level := levels[-1], depth, rules)):
            break
        slotted_rows = build_slotted_rows(
            len(nodes),
            rows,
            take_unchecked(
                np.append(map_nodes_to_slots(level, nodes), len(nodes)), positions
            ),
            label_counts,
        )
        _, rows, slots, label_counts = slotted_rows
        sampled_features, fallback_features = np.hsplit(
            draw_feature_orders(rules, tree_id, level, nodes), [rules.tries]
        )
        children = create_child_nodes(
            level,
            *_choose_splits(level, nodes, sampled_features, slotted_rows, bins, rules),
            num_nodes,
        )
        if (
            len(unsplit := np.flatnonzero(level["cut"][nodes] == NUM_BINS))
            and fallback_features.size
        ):
            slotted_rows = build_slotted_rows(
                len(unsplit),
                rows,
                take_unchecked(
                    np.append(map_nodes_to_slots(nodes, unsplit), len(unsplit)), slots
                ),
                label_counts,
            )
            splits = _choose_splits(
                level,
                nodes[unsplit],
                fallback_features[unsplit],
                slotted_rows,
                bins,
                rules,
            )
            children = concat_nodes(
                [
                    children,
                    create_child_nodes(level, *splits, num_nodes + len(children)),
                ]
            )
        positions = traverse_levels(
            _build_slot_routing(level, nodes, num_nodes, len(children)),
            bins,
            rows,
            slots,
            1,
        )
        levels.append(children)
        num_nodes += len(children)
    return concat_nodes(levels)


def _choose_splits(
    level: np.ndarray,
    nodes: np.ndarray,
    features: np.ndarray,
    slotted_rows: SlottedRows,
    bins: np.ndarray,
    rules: SplitRules,
) -> tuple[np.ndarray, np.ndarray]:
    """Write each node's best split to ``level`` if its gain is positive. Return the split nodes and their left totals.

    Ties go to the first candidate. Histograms of deep nodes are sparse, so only non-empty bins are kept, one candidate
    feature at a time.
    """
    n = level["totals"].real[nodes]
    canceled = level["totals"].imag[nodes]
    sparse_histograms = []
    for histogram in iter_bin_histograms(slotted_rows, features, bins):
        nonzero = np.flatnonzero(histogram != 0)
        sparse_histograms.append((nonzero, take_unchecked(histogram, nonzero).cumsum()))
    cells, cumulative_counts = map(np.concatenate, zip(*sparse_histograms, strict=True))
    slots = cells // NUM_BINS
    packed_totals = n + canceled * CANCELED_COUNT_SCALE
    n_left, canceled_left = unpack_label_counts(
        cumulative_counts
        - take_unchecked(packed_totals.cumsum() - packed_totals, slots)
    )
    gain = compute_split_gains(
        n_left,
        canceled_left,
        take_unchecked(n, slots),
        take_unchecked(canceled, slots),
        rules,
    )

    max_gain = np.zeros(len(nodes))
    first_best = np.full(len(nodes), len(cells))
    np.maximum.at(max_gain, slots, gain)
    ties = np.flatnonzero(gain == take_unchecked(max_gain, slots))
    np.minimum.at(first_best, take_unchecked(slots, ties), ties)
    split_slots = np.flatnonzero(max_gain > 0)
    parents = nodes[split_slots]
    best = first_best[split_slots]
    candidate_idx = np.searchsorted(
        np.cumsum([len(nonzero) for nonzero, _ in sparse_histograms]),
        best,
        side="right",
    )
    level["feature"][parents], level["cut"][parents] = (
        features[split_slots, candidate_idx],
        cells[best] % NUM_BINS,
    )
    level["gain"][parents] = gain[best]
    return parents, n_left[best] + 1j * canceled_left[best]


def _build_slot_routing(
    level: np.ndarray, nodes: np.ndarray, first_child: int, child_count: int
) -> RoutingTable:
    """Build a routing table from node slots to child indices. Leaves and inactive rows route to ``child_count``."""
    cut = np.append(level["cut"][nodes], np.uint8(NUM_BINS))
    left = np.where(
        cut < NUM_BINS, np.append(level["left"][nodes], 0) - first_child, child_count
    )
    return RoutingTable(
        left, np.append(level["feature"][nodes], 0).astype(np.intp), cut
    )


def coalesce_batches(
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Concatenate (keys, bins) batches until they reach ``WALK_ROWS``. More subtrees mean smaller input batches."""
    buffer, num_rows = [], 0
    for keys, bins in batches:
        buffer.append((keys, bins))
        if (num_rows := num_rows + len(keys)) >= WALK_ROWS:
            yield tuple(map(np.hstack, zip(*buffer, strict=True)))
            buffer, num_rows = [], 0
    if buffer:
        yield tuple(map(np.hstack, zip(*buffer, strict=True)))


def votes_by_range(
    subtree: np.ndarray, keys: np.ndarray, bins: np.ndarray
) -> Iterator[tuple[int, tuple]]:
    """Score rows with a subtree and yield (range start, (offsets, votes)) for each range of row numbers."""
    totals = take_unchecked(subtree["totals"], find_leaf_indices(subtree, bins)).astype(
        complex
    )
    votes = np.rint(totals.imag / totals.real * VOTE_SCALE).astype(np.uint32)
    for range_id, rows in _group_indices(keys // RANGE_ROWS):
        yield range_id * RANGE_ROWS, (
            keys.take(rows).astype(np.uint16),
            votes.take(rows),
        )


def tally(ballots: Iterable[tuple[int, tuple]]) -> Iterator[tuple[int, list[int]]]:
    """Sum votes per row and yield (range start, sums) for each range, truncated after the last row with a vote."""
    sums, lengths = {}, {}
    for start, (offsets, votes) in ballots:
        if start not in sums:
            sums[start], lengths[start] = np.zeros(RANGE_ROWS, np.int64), 0
        sums[start][offsets] += votes
        lengths[start] = max(lengths[start], int(offsets.max()) + 1)
    return ((start, sums[start][:length].tolist()) for start, length in lengths.items())


def _group_indices(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(values, kind="stable")
    sorted_values = values.take(order)
    groups = np.split(
        order, np.flatnonzero(sorted_values[1:] != sorted_values[:-1]) + 1
    )
    return ((int(values[rows[0]]), rows) for rows in groups if len(rows))
