"""Tests for gradient-boosted trees trained on blocks of binned rows."""

import pytest

from staycast.models import fitting, large_boosting
from staycast.models.fitting import fit
from staycast.models.settings import resolve_settings
from staycast.models.training_set import training_set
from tests.tree_rows import FEATURES, make_noisy_df, predict_probabilities


def test_matches_mllib_without_sampling(spark, monkeypatch):
    monkeypatch.setattr(large_boosting, "LINEAGE_TREES", 3)
    monkeypatch.setattr(large_boosting, "MAX_COLLECTED_CELLS", 500)
    settings = resolve_settings("gradient_boosting", {"n_estimators": 5, "gamma": 1})
    with training_set(make_noisy_df(spark, 4_000), FEATURES) as train:
        expected = predict_probabilities(
            fit("gradient_boosting", train, settings).model, train.rows
        )
        model = large_boosting.fit_large_boosting(train, settings)
        assert predict_probabilities(model, train.rows) == pytest.approx(
            expected, abs=1e-6
        )


def test_large_input_trains_on_blocks_with_row_and_feature_sampling(spark, monkeypatch):
    monkeypatch.delattr(fitting, "BoostingEstimator")
    with training_set(make_noisy_df(spark, 70_000), FEATURES) as train:
        unsampled, sampled = (
            fit(
                "gradient_boosting",
                train,
                {"n_estimators": 2, "max_depth": 2, **overrides},
            ).model.nodes
            for overrides in ({}, {"subsample": 0.8, "colsample_bytree": 0.3})
        )
    assert unsampled.train_rows[0] == 70_000
    assert sampled.train_rows[0] == pytest.approx(56_000, rel=0.02)
    assert list(sampled.feature) != list(unsampled.feature)


def test_histogram_passes_below_root_aggregate_at_most_half_the_rows(
    spark, monkeypatch
):
    row_counts = []
    sum_gradients = large_boosting._sum_gradients

    def sum_gradients_spy(*args):
        histogram = sum_gradients(*args)
        row_counts.append(histogram[0].real.sum())
        return histogram

    monkeypatch.setattr(large_boosting, "_sum_gradients", sum_gradients_spy)
    monkeypatch.setattr(large_boosting, "MAX_COLLECTED_CELLS", 200)
    with training_set(make_noisy_df(spark, 4_000), FEATURES) as train:
        nodes = large_boosting.fit_large_boosting(
            train, resolve_settings("gradient_boosting", {"n_estimators": 1})
        ).nodes
    assert (
        row_counts[0] == 4_000 and len(row_counts) == 3 and max(row_counts[1:]) <= 2_000
    )
    assert nodes.train_rows[nodes.feature.isna()].sum() == 4_000


def test_blocks_are_cached_uncompressed(spark):
    with training_set(make_noisy_df(spark, 100), FEATURES) as train:
        storage_level = train.blocks().getStorageLevel()
    assert storage_level.deserialized and storage_level.useDisk


def test_margin_persist_interval_and_feature_pairing_do_not_change_trees(
    spark, monkeypatch
):
    persisted_rdds = []
    persisted = large_boosting.persisted
    monkeypatch.setattr(
        large_boosting,
        "persisted",
        lambda blocks: persisted_rdds.append(blocks) or persisted(blocks),
    )
    settings = resolve_settings("gradient_boosting", {"n_estimators": 7})
    with training_set(make_noisy_df(spark, 4_000), FEATURES) as train:
        nodes = large_boosting.fit_large_boosting(train, settings).nodes
        assert len(persisted_rdds) == 2 and not any(
            blocks.is_cached for blocks in persisted_rdds
        )
        monkeypatch.setattr(large_boosting, "STORED_TREES", 1)
        monkeypatch.setattr(large_boosting, "MAX_PAIRED_NODES", 0)
        assert nodes.equals(large_boosting.fit_large_boosting(train, settings).nodes)
