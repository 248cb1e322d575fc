from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import RandomForestClassifier
from staycast.jobs.runs import run_leaderboard
from staycast.models import adaboost, tuning
from staycast.models.classifier import Classifier
from staycast.models.fitting import fit
from staycast.models.settings import resolve_settings, resolve_logged_settings
from staycast.models.training_set import training_set
from staycast.operators.features import prepare_bookings
from staycast.schemas import MODEL_FEATURES
from staycast.sources.storage import list_names
from staycast.sources.tables import read_table, create_small_df
from tests.comparison import brute_force_auc, run_sql
from tests.made_up_tables import (
    make_booking,
    make_bookings_df,
    make_learnable_bookings,
    write_tables,
)

FEATURES = list(MODEL_FEATURES)


@pytest.fixture(scope="module")
def model_rows(learnable_dir) -> dict[str, pd.DataFrame]:
    return dict(
        list(
            run_sql(learnable_dir, "FROM @model_input_rows ORDER BY row_pos")
            .to_pandas()
            .groupby("slice")
        )
    )


def predict_probabilities(classifier: Classifier, df) -> list[float]:
    return [
        row.probability for row in classifier.score(df).select("probability").collect()
    ]


def assert_model_quality(
    classifier: Classifier, predictions: pd.DataFrame, val_df
) -> None:
    """Assert that the predictions match the classifier's scores and that it has a high AUC on holdout data.

    The validation slice is too small for the AUC check: even the rule that generated the labels scores only 0.92 on it.
    """
    assert list(
        predictions.sort_values("row_pos").probability
    ) == predict_probabilities(classifier, val_df.orderBy("row_pos"))
    holdout_df = prepare_bookings(
        make_bookings_df(val_df.sparkSession, make_learnable_bookings(3000, seed=2)),
        ["canceled"],
    )
    scored = classifier.score(holdout_df).select("canceled", "probability").toPandas()
    assert brute_force_auc(scored.canceled, scored.probability) > 0.9


def test_validates_setting_names_and_values():
    assert (
        resolve_settings("random_forest", {"max_depth": None, "max_features": 0.5})[
            "max_depth"
        ]
        == 30
    )
    invalid_settings = {
        "adaboost": {"max_depth": 2},
        "gradient_boosting": {"subsample": 1.5},
        "extra_trees": {"max_depth": 31},
    }
    for family, overrides in {"oracle": {}, **invalid_settings}.items():
        with pytest.raises(ValueError):
            resolve_settings(family, overrides)
    logged_params = {
        "C": "nan",
        "penalty": "l1",
        "max_iter": "many",
        "target": "canceled",
    }
    assert resolve_logged_settings("logistic_regression", logged_params) == {
        "penalty": "l1",
        "C": 1.0,
        "max_iter": 100,
        "tol": 1e-6,
    }


def test_resolves_settings_by_estimator_class_name():
    explicit_defaults = {
        "ccp_alpha": 0.0,
        "class_weight": None,
        "max_samples": None,
        "n_jobs": -1,
        "random_state": None,
    }
    assert resolve_settings(
        "RandomForestClassifier", explicit_defaults
    ) == resolve_settings("random_forest")
    assert resolve_settings(
        "LogisticRegression", {"solver": "saga", "random_state": 1}
    ) == resolve_settings("logistic_regression")
    with pytest.raises(ValueError, match="does not offer ccp_alpha"):
        resolve_settings("RandomForestClassifier", {"ccp_alpha": 0.1})


@pytest.mark.parametrize(("labels", "expected"), [([], 0.0), ([0, 0], 0.0), ([1], 1.0)])
def test_empty_or_single_class_input_yields_constant_model(
    spark, workspace, labels, expected
):
    df = create_small_df(
        spark, enumerate(labels), "row_pos long, canceled long"
    ).selectExpr("*", "1D AS x")
    with training_set(df, ["x"]) as train:
        fit("random_forest", train).save(workspace, "model")
    holdout_df = create_small_df(spark, [(5.0,), (None,)], "x double")
    assert predict_probabilities(Classifier.load(workspace, "model"), holdout_df) == [
        expected,
        None,
    ]


def test_forest_is_independent_of_parallelism(spark, monkeypatch):
    forests = []
    for cores in (1, 64):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        df = spark.range(0, 80_000, 1, cores).selectExpr(
            "id AS row_pos", "id % 97 AS x", "id % 97 % 2 AS canceled"
        )
        with training_set(df, ["x"]) as train:
            forests.append(
                fit("random_forest", train, {"n_estimators": 50, "max_depth": 2}).model
            )
    pd.testing.assert_frame_equal(
        *(forest.as_ensemble(spark).nodes for forest in forests)
    )


def test_adaboost_stops_early_on_zero_error_stump(spark):
    df = create_small_df(
        spark,
        [(i, int(i < 3), float(i)) for i in range(6)],
        "row_pos long, canceled long, x double",
    )
    with training_set(df, ["x"]) as train:
        assert adaboost.fit_stumps(train, 10) == [
            adaboost.Stump("x", 2.0, 1, 0, 0.0, 1.0)
        ]
        assert [p > 0.5 for p in predict_probabilities(fit("adaboost", train), df)] == [
            True
        ] * 3 + [False] * 3


@pytest.mark.parametrize(
    "grid", [*tuning.GRIDS.values(), tuning.REGULARISED_BOOSTING_GRID]
)
def test_sampled_grid_points_are_unique_and_balanced(grid):
    points = pd.DataFrame(
        tuning.sample_grid_points(grid, tuning.DEFAULT_TRIALS), dtype=object
    )
    assert len(points) >= 16 and not points.duplicated().any()
    for name, values in grid.items():
        assert all(
            abs((points[name] == value).sum() - len(points) / len(values)) <= 1
            for value in values
        )
