"""Random forests whose trees grow with the training data and are too large for a single process.

As in PLANET (Panda et al., 2009), the top of each tree is grown from histograms until its nodes hold a bounded number
of rows. Spark then shuffles the rows by node, a task grows the subtree below each node, and the subtrees are stored
as a table. Scoring works the same way: the top trees route rows to their subtrees, and the votes are summed per row.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark import RDD, Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
)

from staycast.models.binning import BinEdges, build_binned_blocks, persisted
from staycast.models.branches import (
    VOTE_SCALE,
    STORED_NODE_DTYPE,
    coalesce_batches,
    grow_subtree,
    leaf_to_subtree,
    group_rows_by_leaf,
    tally,
    votes_by_range,
)
from staycast.models.ensemble import MAX_NODES, TreeEnsemble
from staycast.models.large_forest import (
    Trees,
    bootstrap_thresholds,
    build_forest,
    build_split_rules,
    grow_by_levels,
)
from staycast.models.routing import take_unchecked
from staycast.models.settings import Settings
from staycast.models.training_set import TrainingSet
from staycast.models.tree_growth import (
    NODE_DTYPE,
    bootstrap_sample,
    pack_label_counts,
    hash_random_draws,
    mixed_nodes,
)
from staycast.session import shared
from staycast.sources.storage import materialize_and_count, create_scratch_folder
from staycast.sources.workspace import Workspace

MAX_BRANCH_ROWS = 200_000

# Each row is shuffled once per tree. Processing the trees in batches bounds peak shuffle disk usage.
WAVE_ROWS = 25_000_000
MIN_TREES_PER_BATCH = 4
MIN_TASK_ROWS, MAX_TASK_ROWS = 200_000, 2_000_000

SUBTREE_SCHEMA = "tree_id bigint, place bigint, nodes binary, gains array<double>"

# A subtree row can take a few megabytes, so write small Parquet row groups, which are read one at a time.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


@dataclass(frozen=True, eq=False)
class DeepForest:
    """A forest stored as top trees (``crowns``) and a table of subtrees (``branches``).

    Each subtree is keyed by ``tree_id`` and ``place``, the index of the top-tree leaf that it extends.
    """

    edges: BinEdges
    crowns: Trees
    branches: DataFrame

    def save(self, workspace: Workspace, name: str) -> None:
        _append_subtrees(self.branches, workspace.path(f"{name}/branches"))
        rows = [
            (tree_id, top_tree.tobytes()) for tree_id, top_tree in self.crowns.items()
        ]
        workspace.write_table(
            f"{name}/crowns",
            workspace.spark.createDataFrame(rows, "tree_id bigint, nodes binary"),
        )
        workspace.write_document(
            f"{name}/edges.json",
            {name: edges.tolist() for name, edges in self.edges.items()},
        )

    @classmethod
    def load(cls, workspace: Workspace, name: str) -> "DeepForest":
        edges = {
            feature: np.array(values)
            for feature, values in workspace.read_document(f"{name}/edges.json").items()
        }
        rows = sorted(workspace.read_table(f"{name}/crowns").collect())
        top_trees = {
            tree_id: np.frombuffer(nodes, NODE_DTYPE) for tree_id, nodes in rows
        }
        return cls(edges, top_trees, workspace.read_table(f"{name}/branches"))

    def with_probability(self, df: DataFrame) -> DataFrame:
        """Add a ``probability`` column. Scoring is eager: the rows and votes are materialized in scratch storage."""
        spark = df.sparkSession
        input_df, row_count = materialize_and_count(
            df.withColumn("_row", monotonically_increasing_id())
        )
        path = f"{create_scratch_folder(spark)}/votes"
        with (
            persisted(
                build_binned_blocks(
                    input_df, col("_row"), lit(0), self.edges, row_count
                )
            ) as blocks,
            shared(spark.sparkContext, self.crowns) as top_trees_bc,
        ):
            for tree_ids in _batch_tree_ids(list(self.crowns), row_count):
                votes = self._votes(
                    blocks,
                    top_trees_bc,
                    tree_ids,
                    _choose_task_count(spark, row_count * len(tree_ids)),
                )
                votes_df = spark.createDataFrame(
                    votes, "first bigint, votes array<bigint>", verifySchema=False
                )
                exploded_df = votes_df.select(
                    "first", posexplode("votes").alias("place", "votes")
                )
                exploded_df.selectExpr("first + place AS _row", "votes").write.parquet(
                    path, "append"
                )
                votes.cleanShuffleDependencies()
        votes = spark.read.schema("_row bigint, votes bigint").parquet(path)
        vote_totals_df = votes.groupBy("_row").agg(F.sum("votes").alias("_votes"))
        probability = col("_votes") / (VOTE_SCALE * len(self.crowns))
        return (
            input_df.join(vote_totals_df, "_row")
            .withColumn("probability", probability)
            .drop("_row", "_votes")
        )

    def _votes(
        self,
        blocks: RDD,
        top_trees_bc: Broadcast,
        tree_ids: Sequence[int],
        num_tasks: int,
    ) -> RDD:
        """Sum the votes of the given trees for each row.

        A secondary sort puts each subtree just before the row batches routed to it, so the batches can be streamed.
        """

        def route_rows(block: tuple) -> Iterator[tuple]:
            keys, _, bins = block
            for tree_id in tree_ids:
                for leaf_idx, rows in group_rows_by_leaf(
                    top_trees_bc.value[tree_id], bins
                ):
                    yield (tree_id, leaf_idx, 1), (
                        take_unchecked(keys, rows),
                        take_unchecked(bins, rows, axis=1),
                    )

        def score_partition(partition: Iterable[tuple]) -> Iterator[tuple]:
            for (tree_id, leaf_idx), group in groupby(
                partition, lambda record: record[0][:2]
            ):
                subtree = leaf_to_subtree(top_trees_bc.value[tree_id][leaf_idx])
                for (_, _, is_row_batch), subgroup in groupby(group, itemgetter(0)):
                    values = map(itemgetter(1), subgroup)
                    if is_row_batch:
                        for keys, bins in coalesce_batches(values):
                            yield from votes_by_range(subtree, keys, bins)
                    else:
                        subtree = np.frombuffer(next(values), STORED_NODE_DTYPE)

        subtrees = (
            self.branches.filter(col("tree_id").between(tree_ids[0], tree_ids[-1]))
            .drop("gains")
            .rdd
        )
        records = subtrees.map(
            lambda row: ((row.tree_id, row.place, 0), row.nodes)
        ).union(blocks.flatMap(route_rows))
        votes = records.repartitionAndSortWithinPartitions(
            num_tasks, lambda key: hash(key[:2])
        ).mapPartitions(score_partition)
        return votes.partitionBy(
            blocks.getNumPartitions(), lambda start_id: hash((start_id,))
        ).mapPartitions(tally)

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the gain, averaged over the trees with nonzero gain."""
        gains = np.zeros((max(self.crowns) + 1, len(self.edges)))
        gains_df = self.branches.select(
            "tree_id", posexplode("gains").alias("feature", "gain")
        )
        sorted_sum = expr(
            "aggregate(sort_array(collect_list(gain)), 0D, (total, gain) -> total + gain)"
        )
        for tree_id, feature, gain in (
            gains_df.groupBy("tree_id", "feature").agg(sorted_sum).collect()
        ):
            gains[tree_id, feature] = gain
        for tree_id, top_tree in self.crowns.items():
            gains[tree_id] += np.bincount(
                top_tree["feature"], top_tree["gain"], len(self.edges)
            )
        gains = gains[gains.any(axis=1)]
        shares = (gains / gains.sum(axis=1, keepdims=True)).sum(axis=0) / max(
            len(gains), 1
        )
        return dict(zip(self.edges, shares.tolist(), strict=True))

    def as_ensemble(self, spark: SparkSession) -> TreeEnsemble:
        """Collect the forest into one node table for model explanation. Raise if the subtrees exceed ``MAX_NODES``."""
        stored_bytes = self.branches.agg(F.sum(length("nodes"))).first()[0] or 0
        if stored_bytes > MAX_NODES * STORED_NODE_DTYPE.itemsize:
            raise ValueError(
                f"The forest has more than {MAX_NODES} nodes; limit its depth or number of trees"
            )
        rows = self.branches.select("tree_id", "nodes").collect()
        subtrees = [
            (tree_id, np.frombuffer(nodes, STORED_NODE_DTYPE).astype(NODE_DTYPE))
            for tree_id, nodes in rows
        ]
        return build_forest(self.edges, [*self.crowns.items(), *subtrees])


def fit_deep_forest(train: TrainingSet, settings: Settings) -> DeepForest:
    """Fit a deep random forest. Its subtrees stay in scratch storage until the forest is saved."""
    spark = train.rows.sparkSession
    rules = build_split_rules(train, settings)
    max_subtree_rows = MAX_BRANCH_ROWS
    thresholds = bootstrap_thresholds(settings)
    blocks = train.blocks()
    path = f"{create_scratch_folder(spark)}/branches"

    def find_oversized_nodes(tree: np.ndarray, depth: int) -> np.ndarray:
        nodes = mixed_nodes(tree, depth, rules)
        return nodes[~(tree["totals"].real[nodes] <= max_subtree_rows)]

    def route_sampled_rows(tree_ids: Sequence[int], block: tuple) -> Iterator[tuple]:
        keys, labels, bins = block
        for tree_id in tree_ids:
            top_tree, (sampled_rows, weights) = top_trees_bc.value[
                tree_id
            ], bootstrap_sample(
                hash_random_draws(keys, rules.seed, tree_id), thresholds
            )
            for leaf_idx, sample_indices in group_rows_by_leaf(
                top_tree, bins, sampled_rows
            ):
                if top_tree["totals"][leaf_idx].real <= max_subtree_rows:
                    rows = take_unchecked(sampled_rows, sample_indices)
                    yield (tree_id, leaf_idx), (
                        take_unchecked(bins, rows, axis=1),
                        take_unchecked(weights, sample_indices),
                        take_unchecked(labels, rows),
                    )

    def grow_subtrees(partition: Iterable[tuple]) -> Iterator[tuple]:
        for (tree_id, leaf_idx), group in groupby(partition, itemgetter(0)):
            bins, weights, labels = map(
                np.hstack, zip(*(row_batch for _, row_batch in group), strict=True)
            )
            root = leaf_to_subtree(top_trees_bc.value[tree_id][leaf_idx])
            subtree = grow_subtree(
                root, tree_id, bins, pack_label_counts(weights, labels), rules
            )
            gains = np.bincount(
                subtree["feature"], subtree["gain"], rules.feature_count
            )
            yield tree_id, leaf_idx, subtree.astype(
                STORED_NODE_DTYPE
            ).tobytes(), gains.tolist()

    top_trees = grow_by_levels(train, settings, find_oversized_nodes)
    with shared(spark.sparkContext, top_trees) as top_trees_bc:
        for tree_ids in _batch_tree_ids(list(top_trees), train.size):
            num_tasks = _choose_task_count(spark, train.size * len(tree_ids))
            rows_by_subtree = blocks.flatMap(
                partial(route_sampled_rows, tree_ids)
            ).repartitionAndSortWithinPartitions(num_tasks, hash)
            _append_subtrees(
                spark.createDataFrame(
                    rows_by_subtree.mapPartitions(grow_subtrees), SUBTREE_SCHEMA
                ),
                path,
            )
            rows_by_subtree.cleanShuffleDependencies()
    return DeepForest(
        train.edges(), top_trees, spark.read.schema(SUBTREE_SCHEMA).parquet(path)
    )


def _append_subtrees(subtrees_df: DataFrame, path: str) -> None:
    subtrees_df.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(
        path, "append", compression="zstd"
    )


def _batch_tree_ids(tree_ids: Sequence[int], rows: int) -> list[list[int]]:
    batch_size = max(MIN_TREES_PER_BATCH, WAVE_ROWS // max(rows, 1))
    return [
        batch.tolist()
        for batch in np.array_split(tree_ids, math.ceil(len(tree_ids) / batch_size))
    ]


def _choose_task_count(spark: SparkSession, rows: int) -> int:
    return max(
        2,
        min(2 * spark.sparkContext.defaultParallelism, rows // MIN_TASK_ROWS),
        rows // MAX_TASK_ROWS,
    )
