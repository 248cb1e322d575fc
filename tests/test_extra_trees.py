import numpy as np
import pandas as pd
import pytest
from staycast.models.ensemble import TreeEnsemble
from staycast.models.fitting import fit
from staycast.models.training_set import training_set
from staycast.models.tree_walk import Walk, iter_open_leaf_runs

FEATURES = ["smooth", "tied", "constant"]
SETTINGS = {"n_estimators": 3, "max_depth": 3, "min_samples_leaf": 4}


@pytest.fixture(scope="module")
def table() -> pd.DataFrame:
    rng = np.random.default_rng(0)
    smooth = rng.normal(size=300)
    labels = (smooth + rng.normal(size=300) > 0).astype(int)
    features = {
        "smooth": smooth,
        "tied": rng.choice([0, 0, 0, 1, 10**9], 300),
        "constant": -0.0,
    }
    return pd.DataFrame({"row_pos": range(300), "canceled": labels, **features})


def fit_tree_nodes(
    spark, table: pd.DataFrame, features: list[str] = FEATURES
) -> pd.DataFrame:
    with training_set(spark.createDataFrame(table), features) as train:
        return fit("extra_trees", train, SETTINGS).model.nodes


@pytest.fixture(scope="module")
def nodes(spark, table) -> pd.DataFrame:
    return fit_tree_nodes(spark, table)


def test_node_statistics_match_routed_rows(table, nodes):
    assert nodes.node_no.max() >= 2 ** SETTINGS["max_depth"]
    rows_by_node = {(tree_id, 1): table for tree_id in range(SETTINGS["n_estimators"])}
    for node in nodes.itertuples():
        rows = rows_by_node.pop((node.tree_id, node.node_no))
        assert node.train_rows == len(rows) >= SETTINGS["min_samples_leaf"]
        assert node.value == pytest.approx(rows.canceled.mean())
        if node.feature is not None:
            left_mask = rows[node.feature] <= node.threshold
            rows_by_node[node.tree_id, 2 * node.node_no] = rows[left_mask]
            rows_by_node[node.tree_id, 2 * node.node_no + 1] = rows[~left_mask]
    assert not rows_by_node


def test_trees_are_independent_of_row_order(spark, table, nodes):
    pd.testing.assert_frame_equal(
        fit_tree_nodes(spark, table.assign(row_pos=-table.row_pos)), nodes
    )


def test_constant_features_produce_only_root_nodes(spark, table):
    roots = fit_tree_nodes(spark, table, ["constant"])
    assert list(roots.value) == [table.canceled.mean()] * SETTINGS["n_estimators"]


def test_scan_yields_one_contiguous_run_per_open_leaf(table, nodes):
    walk = Walk.through(TreeEnsemble.of(FEATURES, nodes).arrays)
    columns = table[FEATURES].to_numpy(float).T
    is_open = (
        nodes.feature.isna() & (nodes.node_no % 2 == 0) & (nodes.tree_id != 1)
    ).to_numpy()
    leaf_runs = list(iter_open_leaf_runs(walk, columns, is_open))

    assert [leaf for runs in leaf_runs for leaf in runs.leaves] == list(
        np.flatnonzero(is_open)
    )
    for runs in leaf_runs:
        leaves, labels = nodes.loc[runs.leaves], np.split(
            table.canceled.to_numpy()[runs.rows], runs.starts[1:]
        )
        assert (
            [len(run) for run in labels] == list(runs.sizes) == list(leaves.train_rows)
        )
        assert [run.mean() for run in labels] == list(leaves.value)
