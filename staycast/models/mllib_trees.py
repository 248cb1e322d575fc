"""MLlib random forests and gradient-boosted trees. Models of any size are saved, loaded and scored in the JVM."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from staycast.functions.fragments import typed_array, quoted
from staycast.models.ensemble import TreeEnsemble, collect_nodes
from staycast.sources.storage import create_scratch_folder, scratch_scope

# The margin of boosted trees is half of the log-odds. In a forest, a tree fitted on an empty sample casts no vote.
_BOOSTED_PROBABILITY_SQL = "1 / (1 + exp(-2 * _votes[1]))"
_FOREST_PROBABILITY_SQL = "nvl(try_divide(_votes[1], _votes[0] + _votes[1]), 0.5D)"


# When PySpark creates an ensemble model, it wraps each tree in a Python model, which takes longer than fitting
# shallow trees. These subclasses skip the wrappers because nothing here uses them.
class _ForestModel(RandomForestClassificationModel):
    trees = ()


class _BoostingModel(GBTClassificationModel):
    trees = ()


class ForestEstimator(RandomForestClassifier):
    _create_model = _ForestModel


class BoostingEstimator(GBTClassifier):
    _create_model = _BoostingModel


@dataclass(frozen=True)
class MllibTrees:
    """A ``fitted`` MLlib model and the ``features`` that make up its input vector."""

    features: Sequence[str]
    fitted: RandomForestClassificationModel | GBTClassificationModel

    @property
    def boosted(self) -> bool:
        return isinstance(self.fitted, GBTClassificationModel)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, features: Sequence[str], boosted: bool
    ) -> "MllibTrees":
        model_class = _BoostingModel if boosted else _ForestModel
        java_class = getattr(
            spark._jvm,
            f"org.apache.spark.ml.classification.{model_class.__base__.__name__}",
        )
        return cls(tuple(features), model_class(java_class.load(path)))

    def with_probability(self, df: DataFrame) -> DataFrame:
        features_sql = typed_array(
            (f"nvl({quoted(name)}, double('nan'))" for name in self.features), "double"
        )
        model = self.fitted.setFeaturesCol("_inputs").setRawPredictionCol("_votes")
        model = model.setProbabilityCol("").setPredictionCol("")
        return (
            model.transform(
                df.withColumn("_inputs", array_to_vector(expr(features_sql)))
            )
            .withColumn("_votes", vector_to_array("_votes"))
            .withColumn(
                "probability",
                expr(
                    _BOOSTED_PROBABILITY_SQL
                    if self.boosted
                    else _FOREST_PROBABILITY_SQL
                ),
            )
            .drop("_inputs", "_votes")
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the impurity decrease, or all zeros if no tree has a split."""
        return dict(
            zip(
                self.features,
                self.fitted.featureImportances.toArray().tolist(),
                strict=True,
            )
        )

    def as_ensemble(self, spark: SparkSession) -> TreeEnsemble:
        """Convert the trees to a node table for explainability. Python can read nodes only from the saved model."""
        weight_sql = (
            "rawCount" if self.boosted else "(impurityStats[0] + impurityStats[1])"
        )
        value_sql = (
            "prediction"
            if self.boosted
            else f"try_divide(impurityStats[1], {weight_sql})"
        )
        with scratch_scope(spark):
            path = f"{create_scratch_folder(spark)}/model"
            self.fitted.save(path)
            nodes_df = spark.read.parquet(f"{path}/data").selectExpr(
                "bigint(treeID) AS tree_id", "nodeData.*"
            )
            nodes = collect_nodes(
                nodes_df.filter("rawCount > 0").selectExpr(
                    "tree_id",
                    "id",
                    "leftChild",
                    "rightChild",
                    "split.featureIndex AS feature",
                    "get(split.leftCategoriesOrThreshold, 0) AS threshold",
                    "rawCount AS train_rows",
                    f"{value_sql} AS value",
                    f"greatest(gain, 0) * {weight_sql} AS gain",
                )
            ).sort_values(["tree_id", "id"], ignore_index=True)

        root_indices = np.arange(len(nodes)) - nodes.id.to_numpy()
        left = nodes.leftChild.to_numpy()
        right = nodes.rightChild.to_numpy()
        node_no = np.ones(len(nodes), dtype=np.int64)
        level_nodes = np.unique(root_indices)
        while len(parents := level_nodes[left[level_nodes] >= 0]):
            level_nodes = np.concatenate(
                [
                    root_indices[parents] + left[parents],
                    root_indices[parents] + right[parents],
                ]
            )
            node_no[level_nodes] = np.concatenate(
                [2 * node_no[parents], 2 * node_no[parents] + 1]
            )
        nodes = nodes.assign(
            node_no=node_no,
            feature=np.array([*self.features, None], dtype=object)[nodes.feature],
        )
        if self.boosted:
            nodes = nodes.assign(
                value=2 * nodes.value * np.array(self.fitted.treeWeights)[nodes.tree_id]
            )
        return TreeEnsemble.of(self.features, nodes, self.boosted)
