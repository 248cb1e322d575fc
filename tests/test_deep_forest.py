"""Tests for forests whose subtrees are trained, stored and applied on the executors."""

import pytest

from staycast.models import deep_forest, fitting, large_forest
from staycast.models.classifier import Classifier
from staycast.models.fitting import fit
from staycast.models.settings import resolve_settings
from staycast.models.training_set import training_set
from tests.tree_rows import FEATURES, make_noisy_df, predict_probabilities


def test_subtree_training_matches_level_wise_training(spark, monkeypatch):
    monkeypatch.setattr(deep_forest, "MAX_BRANCH_ROWS", 700)
    monkeypatch.setattr(deep_forest, "WAVE_ROWS", 1)
    monkeypatch.setattr(large_forest, "_pruned", lambda tree: tree)
    settings = resolve_settings(
        "random_forest",
        {"n_estimators": 5, "max_depth": 7, "max_features": "all", "bootstrap": False},
    )
    with training_set(make_noisy_df(spark, 3_000), FEATURES) as train:
        level_wise_model = large_forest.fit_large_forest(train, settings)
        deep_model = deep_forest.fit_deep_forest(train, settings)
        expected = predict_probabilities(level_wise_model, train.rows)
        assert predict_probabilities(deep_model, train.rows) == pytest.approx(
            expected, abs=1e-9
        )
        assert predict_probabilities(
            deep_model.as_ensemble(spark), train.rows
        ) == pytest.approx(expected, abs=1e-12)
        assert predict_probabilities(deep_model, train.rows.limit(0)) == []
    assert deep_model.importances() == pytest.approx(level_wise_model.importances())


def test_unlimited_depth_forest_saves_and_scores_without_mllib(
    spark, workspace, monkeypatch
):
    monkeypatch.delattr(fitting, "ForestEstimator")
    df = make_noisy_df(spark, 6_000)
    with training_set(df, FEATURES) as train:
        fit("random_forest", train, {"n_estimators": 30, "max_depth": None}).save(
            workspace, "model"
        )

    null_feature_df = spark.sql("SELECT -1L, int(NULL), 1, 1, 0L")
    scored_pdf = (
        Classifier.load(workspace, "model").score(df.union(null_feature_df)).toPandas()
    )

    assert len(scored_pdf) == 6_001 and list(
        scored_pdf.row_pos[scored_pdf.probability.isna()]
    ) == [-1]
    by_features = scored_pdf.groupby(FEATURES)
    assert (by_features.probability.nunique() == 1).all()
    assert (scored_pdf.y_pred == scored_pdf.canceled)[
        by_features.canceled.transform("nunique") == 1
    ].mean() > 0.97
