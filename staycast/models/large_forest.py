"""Random forests for large datasets.

MLlib stores a bootstrap count and a node ID for every row and tree, which is many times the size of the data. Here
both are recomputed in each pass from the row's key and bins. A pass grows all trees by one level: tasks aggregate
their rows into a histogram per tree, and Spark merges each tree's histograms and picks its splits.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial

import numpy as np
from pyspark import RDD

from staycast.models.binning import build_node_table
from staycast.models.ensemble import TreeEnsemble
from staycast.models.routing import take_unchecked
from staycast.models.settings import (
    Settings,
    effective_min_leaf_rows,
    feature_subset_size,
)
from staycast.models.training_set import TrainingSet
from staycast.models.tree_growth import (
    NUM_BINS,
    RANDOM_DRAW_RANGE,
    Route,
    SplitRules,
    add_packed_counts,
    build_split_bitmasks,
    bootstrap_sample,
    node_depth,
    draw_feature_orders,
    pack_label_counts,
    hash_random_draws,
    mixed_nodes,
    new_tree,
    packed_counts,
    map_nodes_to_slots,
    build_slotted_rows,
    split,
    iter_bin_histograms,
)
from staycast.session import shared

# Limits the number of histogram cells that each task shuffles in one pass.
MAX_PASS_CELLS = 25_000_000

# The probability of a higher bootstrap count is below the resolution of the random draws.
MAX_BOOTSTRAP_COPIES = 12

Trees = dict[int, np.ndarray]


def fit_large_forest(train: TrainingSet, settings: Settings) -> TreeEnsemble:
    """Fit a random forest. The result depends on the data and seed but not on partitioning."""
    rules = build_split_rules(train, settings)
    trees = grow_by_levels(train, settings, partial(mixed_nodes, rules=rules))
    return build_forest(
        train.edges(), ((tree_id, _pruned(tree)) for tree_id, tree in trees.items())
    )


def _pruned(tree: np.ndarray) -> np.ndarray:
    """Return a copy in which sibling leaves that predict the same class are merged bottom-up, as in MLlib."""
    tree, keep_mask = tree.copy(), np.ones(len(tree), bool)
    is_leaf = tree["cut"] == NUM_BINS
    predicted = 2 * tree["totals"].imag > tree["totals"].real
    for depth in reversed(range(node_depth(tree["no"][-1]))):
        parents = np.flatnonzero((tree["no"] >> depth == 1) & ~is_leaf)
        children = tree["left"][parents] + [[0], [1]]
        can_merge = is_leaf[children].all(axis=0) & np.equal(*predicted[children])
        is_leaf[parents[can_merge]], keep_mask[children[:, can_merge]] = True, False
    new_indices = np.cumsum(keep_mask) - 1
    tree["left"] = np.where(is_leaf, new_indices, new_indices[tree["left"]])
    tree["cut"][is_leaf], tree["gain"][is_leaf] = NUM_BINS, 0
    return tree[keep_mask]


def build_forest(
    edges: Mapping[str, np.ndarray], trees: Iterable[tuple[int, np.ndarray]]
) -> TreeEnsemble:
    """Build an ensemble from trees or subtrees. Duplicate nodes are dropped, keeping the last occurrence."""
    nodes = build_node_table(trees, edges).drop_duplicates(
        ["tree_id", "node_no"], keep="last"
    )
    return TreeEnsemble.of(list(edges), nodes.assign(gain=2 * nodes.gain))


def build_split_rules(train: TrainingSet, settings: Settings) -> SplitRules:
    feature_count = len(train.features)
    subset_size = min(
        feature_subset_size(settings["max_features"], feature_count), feature_count
    )
    return SplitRules(
        settings["random_state"],
        feature_count,
        subset_size,
        settings["max_depth"],
        effective_min_leaf_rows(settings),
    )


def bootstrap_thresholds(settings: Settings) -> np.ndarray:
    """Return the minimum random draw for a row to be sampled once, twice, and so on. Bootstrap counts are Poisson."""
    rate = settings["max_samples"]
    poisson_pmf = [
        math.exp(-rate) * rate**k / math.factorial(k)
        for k in range(MAX_BOOTSTRAP_COPIES)
    ]
    cdf = np.cumsum(poisson_pmf if settings["bootstrap"] else [1 - rate])
    return np.minimum(cdf * RANDOM_DRAW_RANGE, RANDOM_DRAW_RANGE - 1).astype(np.uint32)


def grow_by_levels(
    train: TrainingSet,
    settings: Settings,
    select_nodes: Callable[[np.ndarray, int], np.ndarray],
) -> Trees:
    """Grow all trees level by level, splitting the nodes that ``select_nodes`` returns. Empty trees are dropped."""
    rules = build_split_rules(train, settings)
    thresholds = bootstrap_thresholds(settings)
    blocks = train.blocks()
    trees = {tree_id: new_tree() for tree_id in range(settings["n_estimators"])}
    for depth in range(rules.max_depth):
        level = [
            (tree_id, tree, nodes)
            for tree_id, tree in trees.items()
            if len(nodes := select_nodes(tree, depth))
        ]
        num_passes = math.ceil(
            sum(len(nodes) for _, _, nodes in level)
            * rules.tries
            * NUM_BINS
            / MAX_PASS_CELLS
        )
        for pass_idx in range(min(num_passes, len(level))):
            trees |= _grow_level(blocks, level[pass_idx::num_passes], rules, thresholds)
    return {
        tree_id: tree for tree_id, tree in trees.items() if tree["totals"][0].real > 0
    }


def _grow_level(
    blocks: RDD, level: list[tuple], rules: SplitRules, thresholds: np.ndarray
) -> Trees:
    def build_histograms(partition: Iterable[tuple]) -> Iterator[tuple[int, tuple]]:
        plans, histograms = [], []
        for tree_id, tree, nodes in level_bc.value:
            candidate_features = draw_feature_orders(rules, tree_id, tree, nodes)[
                :, : rules.tries
            ].copy()
            plans.append(
                (
                    tree_id,
                    Route.through(tree, rules.feature_count),
                    map_nodes_to_slots(tree, nodes),
                    candidate_features,
                )
            )
            histograms.append(np.zeros((rules.tries, len(nodes) * NUM_BINS)))
        for keys, labels, bins in partition:
            bitmasks = build_split_bitmasks(bins)
            for (tree_id, route, slot_by_node, candidate_features), histogram in zip(
                plans, histograms, strict=True
            ):
                rows, weights = bootstrap_sample(
                    hash_random_draws(keys, rules.seed, tree_id), thresholds
                )
                slots = route.at_leaves(slot_by_node, bins, bitmasks, rows)
                slotted_rows = build_slotted_rows(
                    len(candidate_features),
                    rows,
                    slots,
                    pack_label_counts(weights, take_unchecked(labels, rows)),
                )
                for sums, block_counts in zip(
                    histogram,
                    iter_bin_histograms(slotted_rows, candidate_features, bins),
                    strict=True,
                ):
                    sums += block_counts
        return enumerate(map(packed_counts, histograms))

    def choose_splits(
        histograms: Iterable[tuple[int, tuple]],
    ) -> Iterator[tuple[int, np.ndarray]]:
        merged = {}
        for tree_idx, (nonzero_bitmap, counts) in histograms:
            if tree_idx not in merged:
                merged[tree_idx] = np.zeros(8 * len(nonzero_bitmap), complex)
            add_packed_counts(merged[tree_idx], nonzero_bitmap, counts)
        for tree_idx, histogram in merged.items():
            tree_id, tree, nodes = level_bc.value[tree_idx]
            candidate_features = draw_feature_orders(rules, tree_id, tree, nodes)[
                :, : rules.tries
            ]
            histograms_by_slot = (
                histogram.reshape(rules.tries, -1, NUM_BINS).swapaxes(0, 1).copy()
            )
            yield tree_id, split(
                tree, nodes, candidate_features, histograms_by_slot, rules
            )

    with shared(blocks.context, level) as level_bc:
        num_tasks = min(len(level), blocks.getNumPartitions())
        histograms_by_tree = blocks.mapPartitions(build_histograms).partitionBy(
            num_tasks, int
        )
        updated_trees = dict(histograms_by_tree.mapPartitions(choose_splits).collect())
        histograms_by_tree.cleanShuffleDependencies()
    return updated_trees
