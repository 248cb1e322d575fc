"""Check the saved forest's explanations against brute-force reference implementations."""

import math

import numpy as np
import pandas as pd
import pytest
from staycast.models.fitting import fit
from staycast.operators.permutation import build_permuted_copies
from staycast.schemas import MODEL_FEATURES
from tests.made_up_tables import make_learnable_bookings, write_tables

FEATURES = list(MODEL_FEATURES)
SHAP_COLUMNS = [f"shap_{name}" for name in FEATURES]
COALITIONS = np.arange(2 ** len(FEATURES))


def coalition_values(
    nodes: dict, row: pd.Series, tree_id: int, node_no: int = 1
) -> np.ndarray:
    """Return a tree's value for every coalition, where bit i of a coalition is set if it includes feature i."""
    node = nodes[tree_id, node_no]
    children = [nodes.get((tree_id, 2 * node_no + side)) for side in (0, 1)]
    if None in children:
        return np.full(len(COALITIONS), node["cancel_share"])
    left, right = (
        coalition_values(nodes, row, tree_id, child["node_no"]) for child in children
    )
    if node["feature"] not in FEATURES:
        return right
    path_values = (
        left
        if node["threshold"] is not None and row[node["feature"]] <= node["threshold"]
        else right
    )
    sizes = [child["train_rows"] for child in children]
    mean_values = np.average(
        [left, right], axis=0, weights=sizes if sum(sizes) else None
    )
    return np.where(
        COALITIONS >> FEATURES.index(node["feature"]) & 1, path_values, mean_values
    )


def shapley_value(values: np.ndarray, feature_index: int) -> float:
    subsets = COALITIONS[COALITIONS >> feature_index & 1 == 0]
    weights = np.array(
        [
            1 / (len(FEATURES) * math.comb(len(FEATURES) - 1, size))
            for size in range(len(FEATURES))
        ]
    )
    return weights[np.bitwise_count(subsets)] @ (
        values[subsets | 1 << feature_index] - values[subsets]
    )


def test_permutes_one_column_across_all_partitions(spark, many_ranges):
    df = spark.range(0, 400, 1, 4).selectExpr(
        "id AS row_pos", "id AS canceled", "id AS a", "id AS b"
    )
    permuted = (
        build_permuted_copies(df, ["a", "b"], seed=1).where("shuffled = 'a'").toPandas()
    )

    assert sorted(permuted.a) == sorted(permuted.b) == list(range(400))
    assert (permuted.b == permuted.canceled).all()
    assert abs(permuted.a.corr(permuted.b)) < 0.2
