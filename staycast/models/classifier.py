"""A fitted classifier of any model family, with its hyperparameters and input schema."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from staycast.functions.fragments import number_literal, quoted
from staycast.functions.metrics import predicted_class
from staycast.models.deep_forest import DeepForest
from staycast.models.ensemble import NODE_SCHEMA, TreeEnsemble, collect_nodes
from staycast.models.mllib_trees import MllibTrees
from staycast.operators.features import all_not_null_sql, require_columns
from staycast.sources.workspace import Workspace


@dataclass(frozen=True)
class LinearModel:
    """A logistic model whose log-odds are linear in the unscaled features."""

    intercept: float
    coefficients: Mapping[str, float]

    @classmethod
    def constant(cls, probability: float) -> "LinearModel":
        """Create an intercept-only model that predicts the same probability for every row."""
        if probability in (0, 1):
            return cls(math.inf if probability else -math.inf, {})
        return cls(math.log(probability / (1 - probability)), {})

    def with_probability(self, df: DataFrame) -> DataFrame:
        terms = [
            f"{number_literal(weight)} * {quoted(name)}"
            for name, weight in self.coefficients.items()
        ]
        log_odds = " + ".join([number_literal(self.intercept), *terms])
        return df.withColumn("probability", expr(f"1 / (1 + exp(-({log_odds})))"))

    def importances(self) -> dict[str, float]:
        """Return an empty dict, since coefficients on different scales cannot be used to rank features."""
        return {}


def with_predictions(df: DataFrame, probability: Column) -> DataFrame:
    """Add the ``probability`` column and the corresponding predicted class, ``y_pred``."""
    return df.withColumn("probability", probability).withColumn(
        "y_pred", predicted_class(col("probability"))
    )


@dataclass(frozen=True)
class Classifier:
    """A fitted model and its metadata. ``inputs`` maps the input columns, in order, to their type names."""

    family: str
    settings: Mapping[str, Any]
    inputs: Mapping[str, str]
    model: MllibTrees | TreeEnsemble | DeepForest | LinearModel

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` and ``y_pred`` to every row. Both are null if any input column is null."""
        require_columns(df, list(self.inputs))
        has_all_inputs = expr(all_not_null_sql(list(self.inputs)))
        return with_predictions(
            self.model.with_probability(df), when(has_all_inputs, col("probability"))
        )

    def save(self, workspace: Workspace, name: str) -> None:
        """Save the model under a new name as plain data: JSON metadata and, for tree models, Parquet tables."""
        metadata = {
            "family": self.family,
            "settings": dict(self.settings),
            "inputs": dict(self.inputs),
        }
        if isinstance(self.model, MllibTrees):
            self.model.fitted.save(workspace.path(f"{name}/mllib"))
            metadata["mllib"] = {"boosted": self.model.boosted}
        elif isinstance(self.model, TreeEnsemble):
            nodes = pa.Table.from_pandas(self.model.nodes, preserve_index=False)
            workspace.write_table(
                f"{name}/nodes", workspace.spark.createDataFrame(nodes, NODE_SCHEMA)
            )
            metadata["trees"] = {"boosted": self.model.boosted}
        elif isinstance(self.model, DeepForest):
            self.model.save(workspace, name)
            metadata["deep_forest"] = {"trees": len(self.model.crowns)}
        else:
            metadata["linear"] = {
                "intercept": repr(self.model.intercept),
                "coefficients": self.model.coefficients,
            }
        workspace.write_document(f"{name}/model.json", metadata)

    @classmethod
    def load(cls, workspace: Workspace, name: str) -> "Classifier":
        metadata = workspace.read_document(f"{name}/model.json")
        if "mllib" in metadata:
            model = MllibTrees.load(
                workspace.spark,
                workspace.path(f"{name}/mllib"),
                metadata["inputs"],
                **metadata["mllib"],
            )
        elif "trees" in metadata:
            nodes = collect_nodes(workspace.read_table(f"{name}/nodes"))
            model = TreeEnsemble.of(
                list(metadata["inputs"]), nodes, metadata["trees"]["boosted"]
            )
        elif "deep_forest" in metadata:
            model = DeepForest.load(workspace, name)
        else:
            model = LinearModel(
                float(metadata["linear"]["intercept"]),
                metadata["linear"]["coefficients"],
            )
        return cls(metadata["family"], metadata["settings"], metadata["inputs"], model)
