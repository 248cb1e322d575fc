"""Gradient-boosted trees for large datasets, using MLlib's algorithm on blocks of binned rows.

The first tree fits the labels as -1 and 1, and each later one the gradients of the logistic loss. A row's margin, half
of its log-odds, is stored with its bins. Each tree level takes one pass, in which Spark aggregates one histogram.
Only the smaller of two siblings is aggregated; the other is derived exactly by histogram subtraction from the parent.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack
from operator import add

import numpy as np
from pyspark import RDD

from staycast.models.binning import build_node_table, persisted
from staycast.models.ensemble import TreeEnsemble
from staycast.models.routing import take_unchecked
from staycast.models.settings import (
    GAIN_PER_GAMMA,
    Settings,
    boosting_max_features,
    feature_subset_size,
)
from staycast.models.training_set import TrainingSet
from staycast.models.tree_growth import (
    NUM_BINS,
    RANDOM_DRAW_RANGE,
    SplitRules,
    draw_feature_orders,
    find_leaf_indices,
    hash_random_draws,
    new_tree,
    find_splittable_nodes,
    map_nodes_to_slots,
    split,
)

# Gradients are quantized to multiples of this step, which keeps their sums exact for up to two billion rows.
GRADIENT_STEP = 2.0**-20

# Each row adds this constant plus its gradient, packing a count and a sum into one double. As no gradient exceeds 4,
# both can be unpacked exactly for up to ``MAX_PACKED_ROWS`` rows.
ROW_COUNT_SCALE = 2.0**18
MAX_PACKED_ROWS = 2**15 - 1

# A pass does so little work per row that startup overhead would dominate smaller tasks.
MIN_TASK_ROWS = 400_000

# Persisting blocks costs far more than scoring them with a tree, so margins are persisted only at this tree interval.
STORED_TREES = 5

# At this tree interval, margins are recomputed from the input blocks to keep the RDD lineage short.
LINEAGE_TREES = 100

# Up to this many nodes, a joint histogram of bin pairs fits in the CPU cache, so two features are aggregated at once.
MAX_PAIRED_NODES = 4

# Above this many cells, partial histograms are merged on the executors before they are collected.
MAX_COLLECTED_CELLS = 4_000_000


def fit_large_boosting(train: TrainingSet, settings: Settings) -> TreeEnsemble:
    """Fit gradient-boosted trees. The result depends on the data and seed but not on partitioning."""
    feature_count = len(train.features)
    blocks = train.blocks()
    rules = SplitRules(
        seed=settings["random_state"],
        feature_count=feature_count,
        tries=min(
            feature_subset_size(boosting_max_features(settings), feature_count),
            feature_count,
        ),
        max_depth=settings["max_depth"],
        min_leaf_rows=settings["min_samples_leaf"],
        min_gain=settings["gamma"] * GAIN_PER_GAMMA,
    )
    weights = [1.0, *[settings["learning_rate"]] * (settings["n_estimators"] - 1)]
    trees = []
    is_sampled = settings["subsample"] < 1

    def init_margins(block: tuple) -> tuple:
        keys, labels, bins = block
        return keys if is_sampled else None, labels, bins, np.zeros(len(labels))

    unscored = blocks.coalesce(
        _choose_task_count(blocks.getNumPartitions(), train.size)
    ).map(init_margins)
    with ExitStack() as stack:
        cached, num_cached_trees = unscored, 0
        for tree_id in range(len(weights)):
            previous_cached, reset_lineage = cached, tree_id % LINEAGE_TREES == 0
            if reset_lineage:
                cached, num_cached_trees = unscored, 0
            scored = _update_scores(
                cached, trees[num_cached_trees:], weights[num_cached_trees:tree_id]
            )
            if reset_lineage or tree_id - num_cached_trees == STORED_TREES:
                cached, num_cached_trees = (
                    stack.enter_context(persisted(scored)),
                    tree_id,
                )
            trees.append(_grow_tree(scored, tree_id, rules, settings["subsample"]))
            if cached is not previous_cached:
                previous_cached.unpersist()
    nodes = build_node_table(
        ((i, tree) for i, tree in enumerate(trees) if tree["totals"][0].real > 0),
        train.edges(),
    )
    return TreeEnsemble.of(
        train.features,
        nodes.assign(value=2 * nodes.value * np.take(weights, nodes.tree_id)),
        True,
    )


def _choose_task_count(num_partitions: int, rows: int) -> int:
    """Return a divisor of ``num_partitions``, so that tasks get equal numbers of partitions and none straggles."""
    min_tasks = min(max(2, rows // MIN_TASK_ROWS), num_partitions)
    return next(
        count
        for count in range(min_tasks, num_partitions + 1)
        if num_partitions % count == 0
    )


def _update_scores(
    scored: RDD, trees: Sequence[np.ndarray], weights: Sequence[float]
) -> RDD:
    def update_margins(block: tuple) -> tuple:
        keys, labels, bins, margins = block
        for tree, weight in zip(trees, weights, strict=True):
            node_values = weight * np.nan_to_num(
                tree["totals"].imag / tree["totals"].real
            )
            margins = margins + take_unchecked(
                node_values, find_leaf_indices(tree, bins)
            )
        return keys, labels, bins, margins

    return scored.map(update_margins)


def _grow_tree(
    scored: RDD, tree_id: int, rules: SplitRules, row_share: float
) -> np.ndarray:
    tree, parents = new_tree(), None
    for depth in range(rules.max_depth):
        if not len(nodes := find_splittable_nodes(tree, depth, rules)):
            break
        if parents is None:
            histogram = _sum_gradients(scored, tree_id, tree, nodes, rules, row_share)
        else:
            was_split = tree["cut"][parents] < NUM_BINS
            left = tree["left"][parents[was_split]]
            right_is_smaller = tree["totals"].real[left + 1] < tree["totals"].real[left]
            smaller = left + right_is_smaller
            larger = left + ~right_is_smaller
            smaller_histogram = _sum_gradients(
                scored, tree_id, tree, smaller, rules, row_share
            )
            histogram = np.concatenate(
                [smaller_histogram, histogram[:, was_split] - smaller_histogram], axis=1
            )
            histogram = histogram[
                :, map_nodes_to_slots(tree, np.concatenate([smaller, larger]))[nodes]
            ]
        candidate_features = draw_feature_orders(rules, tree_id, tree, nodes)[
            :, : rules.tries
        ]
        tree = split(
            tree,
            nodes,
            candidate_features,
            histogram[candidate_features, np.arange(len(nodes))[:, None]],
            rules,
        )
        parents = nodes
    return tree


def _sum_gradients(
    scored: RDD,
    tree_id: int,
    tree: np.ndarray,
    nodes: np.ndarray,
    rules: SplitRules,
    row_share: float,
) -> np.ndarray:
    """Aggregate the sampled rows of ``nodes`` into a complex histogram by feature, node and bin.

    The real part holds row counts and the imaginary part holds gradient sums.
    """
    shape = (rules.feature_count, len(nodes), NUM_BINS)
    width = len(nodes) * NUM_BINS
    num_paired = rules.feature_count // 2 * 2 if len(nodes) <= MAX_PAIRED_NODES else 0

    def iter_feature_histograms(
        offsets: np.ndarray, bins: np.ndarray, packed: np.ndarray
    ) -> Iterator[np.ndarray]:
        for first, second in zip(
            bins[:num_paired:2], bins[1:num_paired:2], strict=True
        ):
            cells = (offsets + first).astype(np.uint16) * NUM_BINS + second
            joint_histogram = np.bincount(cells, packed, width * NUM_BINS).reshape(
                -1, NUM_BINS, NUM_BINS
            )
            yield from (joint_histogram.sum(axis).ravel() for axis in (2, 1))
        for column in bins[num_paired:]:
            yield np.bincount(offsets + column, packed, width)

    def build_histogram(partition: Iterable[tuple]) -> Iterator[np.ndarray]:
        histogram = np.zeros((rules.feature_count, width), complex)
        offset_by_node = (map_nodes_to_slots(tree, nodes) * NUM_BINS).astype(
            np.min_scalar_type(width)
        )
        for keys, labels, bins, margins in partition:
            offsets = take_unchecked(offset_by_node, find_leaf_indices(tree, bins))
            is_included = offsets < width
            if row_share < 1:
                is_included &= hash_random_draws(keys, rules.seed, tree_id) < int(
                    row_share * RANDOM_DRAW_RANGE
                )
            if not is_included.all():
                rows = np.flatnonzero(is_included)
                offsets, labels, bins, margins = (
                    take_unchecked(arr, rows, -1)
                    for arr in (offsets, labels, bins, margins)
                )
            signs = 2.0 * labels - 1
            targets = (
                4 * signs / (1 + np.exp(2 * signs * margins)) if tree_id else signs
            )
            packed = np.rint(targets / GRADIENT_STEP) * GRADIENT_STEP + ROW_COUNT_SCALE
            for start in range(0, len(packed), MAX_PACKED_ROWS):
                chunk = slice(start, start + MAX_PACKED_ROWS)
                sums = np.array(
                    list(
                        iter_feature_histograms(
                            offsets[chunk], bins[:, chunk], packed[chunk]
                        )
                    )
                )
                counts = np.rint(sums / ROW_COUNT_SCALE)
                histogram.real += counts
                histogram.imag += sums - counts * ROW_COUNT_SCALE
        yield histogram.reshape(shape)

    partial_sums = scored.mapPartitions(build_histogram)
    if scored.getNumPartitions() * math.prod(shape) <= MAX_COLLECTED_CELLS:
        return sum(partial_sums.collect())
    return partial_sums.treeReduce(add)
