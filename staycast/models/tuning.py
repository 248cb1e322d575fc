"""Hyperparameter search over a grid, maximising validation F1.

Grid points are sampled from the full grid with a fixed seed, independently of the data. Each trial is fitted separately
on the full training set, so its model can be reproduced from its settings alone. Only its scores are retained.
"""

import random
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import cycle, product
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from staycast.models.fitting import fit
from staycast.models.scores import ClassificationScores, compute_scores_by
from staycast.models.settings import DEFAULT_SEED, Settings, resolve_settings
from staycast.models.training_set import TrainingSet
from staycast.session import run_concurrently
from staycast.sources.storage import scratch_scope

Grid = Mapping[str, Sequence[Any]]

# Hyperparameter search space for each model family.
_FOREST_GRID = {
    "n_estimators": (30, 100, 200),
    "max_depth": (10, 20, 30),
    "max_features": ("0.5", "0.7", "sqrt"),
    "min_samples_split": (2, 5),
    "min_samples_leaf": (1, 2),
}
GRIDS: dict[str, Grid] = {
    "random_forest": _FOREST_GRID,
    "extra_trees": _FOREST_GRID,
    "gradient_boosting": {
        "n_estimators": (30, 100, 200),
        "learning_rate": (0.01, 0.05, 0.1),
        "max_depth": (3, 5, 7),
        "subsample": (0.8, 1.0),
    },
    "logistic_regression": {
        "penalty": ("l1", "l2"),
        "C": (0.01, 0.1, 1, 10),
        "max_iter": (100, 200),
    },
}
REGULARISED_BOOSTING_GRID: Grid = {
    "n_estimators": (50, 100, 200),
    "max_depth": (3, 6, 10),
    "learning_rate": (0.01, 0.1, 0.2),
    "subsample": (0.8, 1.0),
    "colsample_bytree": (0.8, 1.0),
    "gamma": (0, 1),
}
DEFAULT_TRIALS = 20


@dataclass(frozen=True)
class Trial:
    """A grid ``point``, its fully resolved ``settings``, and the resulting validation scores.

    Once the grid is exhausted, further trials are not refitted: they reuse the trial numbered ``repeat_of``.
    """

    number: int
    point: Settings
    settings: Settings
    scores: ClassificationScores
    repeat_of: int | None = None


def get_best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the highest F1, choosing the first on ties."""
    return max(trials, key=lambda trial: trial.scores.f1)


def sample_grid_points(
    grid: Grid, num_points: int, seed: int = DEFAULT_SEED
) -> list[Settings]:
    """Sample up to ``num_points`` distinct grid points, using each hyperparameter's values about equally often."""
    remaining = [
        tuple(zip(grid, values, strict=True)) for values in product(*grid.values())
    ]
    random.Random(seed).shuffle(remaining)
    sampled, usage_counts = [], Counter()
    while remaining and len(sampled) < num_points:
        point = min(
            remaining,
            key=lambda candidate: sum(
                usage_counts[param_value] for param_value in candidate
            ),
        )
        remaining.remove(point)
        usage_counts.update(point)
        sampled.append(dict(point))
    return sampled


def search(
    family: str,
    train: TrainingSet,
    val_df: DataFrame,
    trial_count: int = DEFAULT_TRIALS,
    grid: Grid | None = None,
    seed: int = DEFAULT_SEED,
) -> list[Trial]:
    """Run ``trial_count`` trials concurrently and return them, numbered from 1."""
    points = sample_grid_points(
        GRIDS.get(family, {}) if grid is None else grid, trial_count, seed
    )
    if not points:
        raise ValueError(
            "A search needs at least one trial, and one value for each setting of its grid"
        )
    pending = [
        Trial(i + 1, point, resolve_settings(family, point), ClassificationScores())
        for i, point in enumerate(points)
    ]

    def run_trial(trial: Trial) -> Trial:
        with scratch_scope(val_df.sparkSession):
            predictions = (
                fit(family, train, trial.settings)
                .score(val_df)
                .withColumn("slice", lit("val"))
            )
            return replace(
                trial, scores=compute_scores_by(predictions, "slice", ["val"])["val"]
            )

    trials = run_concurrently(
        val_df.sparkSession, [partial(run_trial, trial) for trial in pending]
    )
    repeats = zip(range(len(trials) + 1, trial_count + 1), cycle(trials))
    return trials + [
        replace(trial, number=number, repeat_of=trial.number)
        for number, trial in repeats
    ]
