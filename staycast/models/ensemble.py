"""Tree ensembles represented as node tables.

This format is used for imported forests, for model families that MLlib lacks, and for explaining all tree models.
Node 1 is a tree's root; node n has the children 2n and 2n + 1, and is a leaf unless both exist.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import exp, expr, lit, pandas_udf

from staycast.functions.fragments import quoted
from staycast.models.tree_walk import UNKNOWN_FEATURE, TreeArrays, Walk
from staycast.schemas import LABEL

NODE_SCHEMA = "tree_id bigint, node_no bigint, feature string, threshold double, train_rows bigint, value double, gain double"
NODE_COLUMNS = [field.split()[0] for field in NODE_SCHEMA.split(",")]

# At 40 bytes per node, this caps a broadcast ensemble at 200 MB.
MAX_NODES = 5_000_000


def collect_nodes(nodes_df: DataFrame) -> pd.DataFrame:
    """Collect a node table to the driver. Raise if it is too large to broadcast."""
    arrow_table = nodes_df.limit(MAX_NODES + 1).toArrow()
    if arrow_table.num_rows > MAX_NODES:
        raise ValueError(
            f"The ensemble has more than {MAX_NODES} nodes; limit its depth or its number of trees"
        )
    return arrow_table.to_pandas()


def feature_struct(features: Sequence[str]) -> Column:
    """Pack the features into a struct of doubles, which a pandas UDF receives as a DataFrame."""
    return expr(
        f"struct({', '.join(f'double({quoted(name)}) AS x{i}' for i, name in enumerate(features))})"
    )


def gini_gain(
    n_left: np.ndarray, k_left: np.ndarray, n_right: np.ndarray, k_right: np.ndarray
) -> np.ndarray:
    """Return the parent's impurity 2k(n - k) / n minus its children's, in a form that is exactly 0 for no gain."""
    return (
        2
        * (k_left * n_right - k_right * n_left) ** 2
        / np.maximum(n_left * n_right * (n_left + n_right), 1)
    )


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """An ensemble of decision trees over ``features``.

    In a forest, a leaf's ``value`` is a probability and the trees are averaged. If ``boosted``, it is a contribution
    to the log-odds and the trees are summed. ``gain`` is a split's decrease in impurity.
    """

    features: Sequence[str]
    nodes: pd.DataFrame
    boosted: bool = False

    @classmethod
    def of(
        cls, features: Sequence[str], nodes: pd.DataFrame, boosted: bool = False
    ) -> "TreeEnsemble":
        sorted_nodes = nodes.loc[nodes.node_no > 0, NODE_COLUMNS].sort_values(
            ["tree_id", "node_no"], ignore_index=True
        )
        return cls(tuple(features), sorted_nodes, boosted)

    @classmethod
    def from_forest_nodes(
        cls, forest_nodes: DataFrame, features: Sequence[str]
    ) -> "TreeEnsemble":
        """Build a forest from a ``forest_nodes`` table. Trees without a root are ignored."""
        return cls.of(
            features,
            collect_nodes(
                forest_nodes.selectExpr("*", "cancel_share AS value", "0D AS gain")
            ),
        )

    @cached_property
    def arrays(self) -> TreeArrays:
        node_idx = np.arange(len(self.nodes))
        node_numbers = self.nodes.node_no.to_numpy(np.int64)
        is_right_child = (
            (node_numbers % 2 == 1)
            & (self._parents >= 0)
            & (self._parents == np.roll(self._parents, 1))
        )
        right = node_idx.copy()
        right[self._parents[is_right_child]] = node_idx[is_right_child]

        feature = pd.Index(self.features).get_indexer(self.nodes.feature)
        is_valid_split = (right != node_idx) & (feature != UNKNOWN_FEATURE)
        roots = node_idx[node_numbers == 1]
        max_node_numbers = (
            self.nodes.groupby("tree_id").node_no.transform("max").to_numpy()[roots]
        )
        return TreeArrays(
            roots=roots,
            heights=np.array(
                [int(node_no).bit_length() - 1 for node_no in max_node_numbers],
                dtype=int,
            ),
            feature=feature,
            threshold=np.where(
                is_valid_split, self.nodes.threshold.to_numpy(float), np.nan
            ),
            right=right,
            train_rows=self.nodes.train_rows.to_numpy(float),
            value=self.nodes.value.to_numpy(float),
        )

    @property
    def tree_count(self) -> int:
        return len(self.arrays.roots)

    def broadcast(self, spark: SparkSession) -> Broadcast:
        """Broadcast ``arrays`` as a plain tuple, so executors can unpickle it without this package."""
        return spark.sparkContext.broadcast(tuple(self.arrays))

    def probability(self, spark: SparkSession) -> Column:
        """Return the probability of class 1. Null features go to the right child; an empty forest returns null."""
        if self.tree_count == 0:
            return lit(0.5 if self.boosted else None).cast("double")
        arrays_bc = self.broadcast(spark)

        @pandas_udf("double")
        def sum_leaf_values(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
            traversal = Walk.through(TreeArrays(*arrays_bc.value))
            for batch in batches:
                yield pd.Series(traversal.summed_leaf_values(batch.to_numpy(float).T))

        total = sum_leaf_values(feature_struct(self.features))
        return 1 / (1 + exp(-total)) if self.boosted else total / self.tree_count

    def with_probability(self, df: DataFrame) -> DataFrame:
        return df.withColumn("probability", self.probability(df.sparkSession))

    def as_ensemble(self, spark: SparkSession) -> "TreeEnsemble":
        return self

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the gain.

        Forests average the shares over the trees with positive gain; boosted ensembles sum the gain over all trees.
        """
        splits = self.nodes[
            (self.arrays.right != self.nodes.index) & (self.nodes.gain > 0)
        ]
        normalizer = splits.gain.sum()
        if not self.boosted:
            normalizer = (
                splits.groupby("tree_id").gain.transform("sum")
                * splits.tree_id.nunique()
            )
        shares = (splits.gain / normalizer).groupby(splits.feature).sum()
        return {name: float(shares.get(name, 0.0)) for name in self.features}

    def with_gains_on(self, labeled_df: DataFrame) -> "TreeEnsemble":
        """Return a copy with each split's gain recomputed as its decrease in Gini impurity on ``labeled_df``."""
        node_counts = self._rows_per_node(labeled_df)
        splits = np.flatnonzero(self.arrays.right != self.nodes.index)
        right = self.arrays.right[splits]
        gain = np.zeros(len(self.nodes))
        gain[splits] = gini_gain(*node_counts[right - 1].T, *node_counts[right].T)
        return replace(self, nodes=self.nodes.assign(gain=gain))

    def _rows_per_node(self, labeled_df: DataFrame) -> np.ndarray:
        """Count the total and canceled rows that reach each node."""
        arrays_bc = self.broadcast(labeled_df.sparkSession)
        num_nodes = len(self.nodes)

        def count_leaf_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            traversal = Walk.through(TreeArrays(*arrays_bc.value))
            counts = np.zeros((num_nodes, 2), dtype=np.int64)
            for batch in batches:
                labels = batch.pop(LABEL).to_numpy(np.int64)
                for leaves in traversal.leaves(batch.to_numpy(float).T):
                    np.add.at(counts.ravel(), 2 * leaves + labels, 1)
            nonempty = np.flatnonzero(counts.any(axis=1))
            yield pd.DataFrame(
                {
                    "node": nonempty,
                    "n": counts[nonempty].sum(axis=1),
                    "k": counts[nonempty, 1],
                }
            )

        partial_counts_df = labeled_df.select(LABEL, *self.features).mapInPandas(
            count_leaf_rows, "node bigint, n bigint, k bigint"
        )
        leaf_counts = collect_nodes(partial_counts_df.groupBy("node").sum("n", "k"))
        node_idx, counts = leaf_counts.pop("node").to_numpy(), leaf_counts.to_numpy(
            float
        )
        node_counts = np.zeros((num_nodes, 2))
        while len(node_idx):
            np.add.at(node_counts, node_idx, counts)
            has_parent = self._parents[node_idx] >= 0
            node_idx, counts = self._parents[node_idx[has_parent]], counts[has_parent]
        return node_counts

    @cached_property
    def _parents(self) -> np.ndarray:
        """The index of each node's parent, or -1 if it has none."""
        node_keys = pd.MultiIndex.from_arrays([self.nodes.tree_id, self.nodes.node_no])
        return node_keys.get_indexer(
            pd.MultiIndex.from_arrays([self.nodes.tree_id, self.nodes.node_no // 2])
        )
