"""Fit a classifier by model family. MLlib is used where available, unless the dataset is too large for its trees."""

from collections.abc import Mapping
from typing import Any

from pyspark.ml.classification import LogisticRegression

from staycast.models import adaboost
from staycast.models.classifier import Classifier, LinearModel
from staycast.models.deep_forest import DeepForest, fit_deep_forest
from staycast.models.ensemble import MAX_NODES, TreeEnsemble
from staycast.models.extra_trees import fit_extra_trees
from staycast.models.large_boosting import fit_large_boosting
from staycast.models.large_forest import fit_large_forest
from staycast.models.mllib_trees import BoostingEstimator, ForestEstimator, MllibTrees
from staycast.models.settings import (
    GAIN_PER_GAMMA,
    Settings,
    boosting_max_features,
    resolve_family,
    effective_min_leaf_rows,
    resolve_settings,
)
from staycast.models.training_set import TrainingSet

# Beyond this depth, caching each row's node ID is cheaper than sending the trees to every task at every level.
DEEP_TREE_DEPTH = 6

# At or above these sample sizes, trees are grown from blocks of binned rows. Deep forests switch sooner,
# because MLlib sends whole trees and a histogram of every splittable node with each task.
LARGE_SAMPLE_ROWS = 50_000
LARGE_DEEP_SAMPLE_ROWS = 5_000

# Up to this depth, the histogram of a whole level is small enough to send from every task.
MAX_HISTOGRAM_DEPTH = 10


def fit(
    family: str, train: TrainingSet, settings: Mapping[str, Any] | None = None
) -> Classifier:
    """Fit a classifier on all training rows. If there is nothing to learn, it predicts their cancellation rate."""
    family, resolved_settings = resolve_family(family), resolve_settings(
        family, settings
    )
    if train.can_be_learned:
        model = _FITTERS[family](train, resolved_settings)
    else:
        model = LinearModel.constant(train.positives / max(train.size, 1))
    return Classifier(family, resolved_settings, train.input_types, model)


def compute_forest_importances(
    train: TrainingSet, settings: Mapping[str, Any] | None = None
) -> dict[str, float]:
    """Fit a random forest and return each feature's share of the impurity decrease; all 0 if no tree can split."""
    if not train.can_be_learned:
        return dict.fromkeys(train.features, 0.0)
    return _fit_forest(train, resolve_settings("random_forest", settings)).importances()


def _is_shallow(settings: Settings) -> bool:
    max_node_count = settings["n_estimators"] * 2 ** (settings["max_depth"] + 1)
    return settings["max_depth"] <= MAX_HISTOGRAM_DEPTH and max_node_count <= MAX_NODES


def _fit_forest(
    train: TrainingSet, settings: Settings
) -> MllibTrees | TreeEnsemble | DeepForest:
    is_unweighted_gini = (settings["criterion"], settings["class_weight"]) == (
        "gini",
        "None",
    )
    sample_size = train.size * settings["max_samples"]
    if (
        is_unweighted_gini
        and _is_shallow(settings)
        and sample_size >= LARGE_SAMPLE_ROWS
    ):
        return fit_large_forest(train, settings)
    if (
        is_unweighted_gini
        and not _is_shallow(settings)
        and sample_size >= LARGE_DEEP_SAMPLE_ROWS
    ):
        return fit_deep_forest(train, settings)
    estimator = ForestEstimator(
        numTrees=settings["n_estimators"],
        maxDepth=settings["max_depth"],
        featureSubsetStrategy=settings["max_features"],
        minInstancesPerNode=effective_min_leaf_rows(settings),
        impurity=settings["criterion"],
        bootstrap=settings["bootstrap"],
        subsamplingRate=settings["max_samples"],
        seed=settings["random_state"],
        weightCol="weight",
        cacheNodeIds=settings["max_depth"] > DEEP_TREE_DEPTH,
    )
    return MllibTrees(
        train.features,
        estimator.fit(train.vectors(balanced=settings["class_weight"] == "balanced")),
    )


def _fit_boosted_trees(
    train: TrainingSet, settings: Settings
) -> MllibTrees | TreeEnsemble:
    if (
        _is_shallow(settings)
        and train.size * settings["subsample"] >= LARGE_SAMPLE_ROWS
    ):
        return fit_large_boosting(train, settings)
    estimator = BoostingEstimator(
        maxIter=settings["n_estimators"],
        maxDepth=settings["max_depth"],
        stepSize=settings["learning_rate"],
        subsamplingRate=settings["subsample"],
        featureSubsetStrategy=boosting_max_features(settings),
        minInfoGain=settings["gamma"] * GAIN_PER_GAMMA,
        minInstancesPerNode=settings["min_samples_leaf"],
        seed=settings["random_state"],
    )
    return MllibTrees(train.features, estimator.fit(train.vectors()))


def _fit_logistic(train: TrainingSet, settings: Settings) -> LinearModel:
    # C weights the summed loss against the penalty, while MLlib weights the penalty against the mean loss.
    model = LogisticRegression(
        regParam=(
            0.0 if settings["penalty"] == "None" else 1 / (settings["C"] * train.size)
        ),
        elasticNetParam=1.0 if settings["penalty"] == "l1" else 0.0,
        maxIter=settings["max_iter"],
        tol=settings["tol"],
        standardization=False,
    ).fit(train.vectors())
    return LinearModel(
        model.intercept,
        dict(zip(train.features, model.coefficients.toArray().tolist(), strict=True)),
    )


def _fit_adaboost(train: TrainingSet, settings: Settings) -> TreeEnsemble:
    return adaboost.as_ensemble(
        adaboost.fit_stumps(train, settings["n_estimators"], settings["pool_size"]),
        train,
    )


_FITTERS = {
    "random_forest": _fit_forest,
    "extra_trees": fit_extra_trees,
    "gradient_boosting": _fit_boosted_trees,
    "logistic_regression": _fit_logistic,
    "adaboost": _fit_adaboost,
}
