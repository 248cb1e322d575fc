"""Tests for random forests trained on blocks of binned rows."""

import numpy as np
import pandas as pd
import pytest

from staycast.models import fitting
from staycast.models.fitting import fit
from staycast.models.large_forest import bootstrap_thresholds, fit_large_forest
from staycast.models.settings import resolve_settings
from staycast.models.training_set import training_set
from staycast.models.tree_growth import bootstrap_sample, hash_random_draws
from tests.tree_rows import FEATURES, make_noisy_df, predict_probabilities


def test_single_tree_matches_mllib_without_sampling(spark):
    settings = resolve_settings(
        "random_forest",
        {"n_estimators": 1, "max_depth": 6, "max_features": "all", "bootstrap": False},
    )
    with training_set(make_noisy_df(spark, 4_000), FEATURES) as train:
        expected = fit("random_forest", train, settings).model
        actual = fit_large_forest(train, settings)
        assert predict_probabilities(actual, train.rows) == pytest.approx(
            predict_probabilities(expected, train.rows), abs=1e-12
        )


def test_large_input_does_not_store_per_tree_bootstrap_counts(spark, monkeypatch):
    monkeypatch.delattr(fitting, "ForestEstimator")
    df = make_noisy_df(spark, 60_000)
    settings = {"n_estimators": 4, "max_depth": 2}
    with training_set(df, FEATURES) as train, training_set(
        df.repartition(5), FEATURES
    ) as shuffled:
        forest, shuffled_forest = (
            fit("random_forest", dataset, settings).model
            for dataset in (train, shuffled)
        )
        assert train.blocks().map(
            lambda block: sum(array.nbytes for array in block)
        ).sum() == 60_000 * (8 + 1 + 3)
    pd.testing.assert_frame_equal(forest.nodes, shuffled_forest.nodes)
    assert list(forest.nodes.train_rows[forest.nodes.node_no == 1]) == pytest.approx(
        [60_000] * 4, rel=0.02
    )


def test_bootstrap_samples_are_poisson_and_independent():
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, 200_000)
    sample_counts = np.zeros((2, 200_000), int)
    for tree_id in range(2):
        row_indices, weights = bootstrap_sample(
            hash_random_draws(keys, 42, tree_id),
            bootstrap_thresholds(resolve_settings("random_forest")),
        )
        sample_counts[tree_id, row_indices] = weights
    assert np.bincount(sample_counts[0])[:4] / len(keys) == pytest.approx(
        np.exp(-1) / [1, 1, 2, 6], abs=0.005
    )
    assert abs(np.corrcoef(sample_counts)[0, 1]) < 0.01


def test_binning_does_not_repartition_by_row_position(spark):
    with training_set(make_noisy_df(spark, 1_000), FEATURES) as train:
        assert b"hashpartitioning" in train.rows.rdd.toDebugString()
        assert b"hashpartitioning" not in train.blocks().toDebugString()
        assert train.blocks().map(lambda block: len(block[0])).sum() == 1_000
