"""AdaBoost with decision stumps (Freund and Schapire, 1997), which MLlib does not provide.

A naive implementation scans the training data once per stump. This one fits many stumps with two scans. The first
aggregates sample weights by feature and bin to find each feature's best stump. The second aggregates them by error
mask, which records which of those candidates misclassify a row. Rows with the same mask are reweighted identically,
so boosting can continue over the candidates from the aggregates alone, with exact errors. Sample weights are never
stored; they are recomputed from the stumps fitted so far.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, percentile_approx

from staycast.functions.fragments import typed_array, number_literal, quoted
from staycast.models.ensemble import NODE_COLUMNS, TreeEnsemble
from staycast.models.training_set import TrainingSet
from staycast.operators.profiles import unpivot_numeric
from staycast.schemas import LABEL
from staycast.session import cached

THRESHOLDS_PER_FEATURE = 64
# A stump must beat random guessing by more than floating-point rounding error.
MIN_EDGE = 1e-9


@dataclass(frozen=True)
class Stump:
    """A decision stump that predicts ``left_class`` for values <= ``threshold`` and ``right_class`` otherwise."""

    feature: str
    threshold: float
    left_class: int
    right_class: int
    weighted_error: float
    stump_weight: float


def fit_stumps(train: TrainingSet, max_stumps: int, pool_size: int = 1) -> list[Stump]:
    """Fit up to ``max_stumps`` stumps in boosting order, stopping early if one has zero error or none beats chance.

    Each pair of scans fits up to ``pool_size`` stumps. With 1, every round picks the best of all stumps under the
    current weights.
    """
    if train.size == 0 or not train.features:
        return []
    thresholds = _candidate_thresholds(train)
    stumps: list[Stump] = []
    with cached(_bin_features(train, thresholds)) as binned:
        while len(stumps) < max_stumps and (
            not stumps or stumps[-1].weighted_error > 0
        ):
            weighted = binned.withColumn("weight", _row_weight(stumps, thresholds))
            pool = _find_best_splits(weighted, len(thresholds))[:pool_size]
            new_stumps = _boost_from_pool(
                weighted, pool, thresholds, min(len(pool), max_stumps - len(stumps))
            )
            if not new_stumps:
                break
            stumps += new_stumps
    return stumps


def as_ensemble(stumps: Sequence[Stump], train: TrainingSet) -> TreeEnsemble:
    """Convert stumps to trees with training row counts. Each adds its weight to the log-odds of its predicted class."""
    count_exprs = (
        f"count_if({quoted(stump.feature)} <= {number_literal(stump.threshold)})"
        for stump in stumps
    )
    left_counts = train.rows.agg(expr(typed_array(count_exprs, "bigint"))).first()[0]
    nodes = []
    for tree_id, (stump, n_left) in enumerate(zip(stumps, left_counts, strict=True)):
        nodes.append(
            (
                tree_id,
                1,
                stump.feature,
                stump.threshold,
                train.size,
                0.0,
                stump.stump_weight,
            )
        )
        for node_no, predicted, n_rows in (
            (2, stump.left_class, n_left),
            (3, stump.right_class, train.size - n_left),
        ):
            nodes.append(
                (
                    tree_id,
                    node_no,
                    None,
                    None,
                    n_rows,
                    (2 * predicted - 1) * stump.stump_weight,
                    0.0,
                )
            )
    return TreeEnsemble.of(
        train.features, pd.DataFrame(nodes, columns=NODE_COLUMNS), boosted=True
    )


def _candidate_thresholds(train: TrainingSet) -> dict[str, list[float]]:
    """Return quantile thresholds per feature. The last is the feature's maximum, which gives a constant stump."""
    probabilities = [i / THRESHOLDS_PER_FEATURE for i in range(THRESHOLDS_PER_FEATURE)]
    values = unpivot_numeric(train.rows, train.features).groupBy("column_no")
    stats = sorted(
        values.agg(
            percentile_approx("value", probabilities, 1_000), F.max("value")
        ).collect()
    )
    return {
        train.features[i]: sorted({*quantiles, max_value})
        for i, quantiles, max_value in stats
    }


def _bin_features(train: TrainingSet, thresholds: dict[str, list[float]]) -> DataFrame:
    """Return the label and ``bin_<i>`` columns, each holding the number of thresholds below feature i's value."""
    value_cols, bin_cols = (
        [f"{prefix}_{i}" for i in range(len(thresholds))] for prefix in ("value", "bin")
    )
    edges = [
        [-math.inf, *(math.nextafter(cut, math.inf) for cut in cuts), math.inf]
        for cuts in thresholds.values()
    ]
    df = train.rows.selectExpr(
        LABEL, *(f"double({quoted(name)})" for name in thresholds)
    ).toDF(LABEL, *value_cols)
    df = Bucketizer(
        splitsArray=edges, inputCols=value_cols, outputCols=bin_cols
    ).transform(df)
    return df.selectExpr(LABEL, *(f"tinyint({name}) AS {name}" for name in bin_cols))


def _row_weight(stumps: Sequence[Stump], thresholds: dict[str, list[float]]) -> Column:
    """Return the sample weight, proportional to the product of exp(stump_weight) over stumps that misclassify a row."""
    votes = {name: np.zeros(len(cuts)) for name, cuts in thresholds.items()}
    for stump in stumps:
        is_left = np.array(thresholds[stump.feature]) <= stump.threshold
        votes[stump.feature] += stump.stump_weight * (
            np.where(is_left, stump.left_class, stump.right_class) - 0.5
        )
    lookup_tables = (json.dumps(per_bin.tolist()) for per_bin in votes.values())
    margin = " + ".join(
        f"from_json('{table}', 'array<double>')[bin_{i}]"
        for i, table in enumerate(lookup_tables)
    )
    return expr(f"exp((1 - 2 * {LABEL}) * ({margin}))")


def _find_best_splits(weighted: DataFrame, feature_count: int) -> list[tuple[int, int]]:
    """Return each feature's best split as (feature index, threshold index), ordered by ascending weighted error."""
    bins = typed_array((f"bin_{i}" for i in range(feature_count)), "int")
    signed = weighted.selectExpr(
        f"weight * (2 * {LABEL} - 1) AS balance",
        f"posexplode({bins}) AS (feature, bin)",
    )
    signed_weights = np.zeros((feature_count, THRESHOLDS_PER_FEATURE + 1))
    for feature, bin_idx, signed_weight in (
        signed.groupBy("feature", "bin").sum("balance").collect()
    ):
        signed_weights[feature, bin_idx] = signed_weight
    left_sums = signed_weights.cumsum(axis=1)
    scores = np.abs(2 * left_sums - left_sums[:, -1:])
    ranked_features = np.argsort(-scores.max(axis=1), kind="stable")
    return [
        (int(feature), int(scores[feature].argmax())) for feature in ranked_features
    ]


def _boost_from_pool(
    weighted: DataFrame,
    pool: Sequence[tuple[int, int]],
    thresholds: dict[str, list[float]],
    max_stumps: int,
) -> list[Stump]:
    """Run up to ``max_stumps`` rounds, each picking the best split in the pool, of either polarity, and reweighting."""
    error_bits = (
        f"shiftleft(int(int(bin_{i} > {bin_idx}) != {LABEL}), {bit})"
        for bit, (i, bin_idx) in enumerate(pool)
    )
    sums = (
        weighted.groupBy(expr(f"{' + '.join(error_bits)} AS faults"))
        .sum("weight")
        .toArrow()
        .sort_by("faults")
    )
    error_masks, weights = (column.to_numpy() for column in sums.columns)
    is_misclassified = (error_masks >> np.arange(len(pool))[:, None]) & 1
    is_misclassified = np.vstack([is_misclassified, 1 - is_misclassified])

    stumps = []
    while len(stumps) < max_stumps:
        errors = is_misclassified @ weights / weights.sum()
        best = int(errors.argmin())
        error = float(errors.min())
        if error > 0.5 - MIN_EDGE:
            break
        left_class, (feature, bin_idx) = best // len(pool), pool[best % len(pool)]
        name = list(thresholds)[feature]
        stump_weight = math.log((1 - error) / error) if error else 1.0
        stumps.append(
            Stump(
                name,
                thresholds[name][bin_idx],
                left_class,
                1 - left_class,
                error,
                stump_weight,
            )
        )
        if not error:
            break
        weights = weights * np.exp(stump_weight * is_misclassified[best])
    return stumps
