"""Evaluate predictions against labels: confusion matrices, log loss, and ROC and precision-recall curves."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, explode, expr, lit

from staycast.functions.metrics import confusion_counts, f1_agg, f1_score, safe_divide
from staycast.operators.keys import first_per_key, lookup, materialize_and_lookup
from staycast.operators.ordering import OrderedGroups
from staycast.schemas import KEY, LABEL

HAS_VALID_SCORE = "score BETWEEN 0 AND 1"
LOG_LOSS_EPSILON = 1e-15

# Each class's score distribution is approximated by 400 quantiles. The CDF error is at most 1 / 800 + 1 / 2000, and
# the AUC error at most twice that, which is below 0.005.
_GRID_POINTS = 400
_GRID_ACCURACY = 2_000


def get_latest_labels(outcomes: DataFrame) -> DataFrame:
    """Return the latest 0/1 label and its report time for each booking. Ties resolve to the cancellation."""
    return (
        outcomes.filter(f"{LABEL} IN (0, 1)")
        .groupBy(KEY)
        .agg(
            expr(
                f"bigint(max(IF({LABEL} = 1, reported_at, NULL)) <=> max(reported_at)) AS {LABEL}"
            ),
            F.max("reported_at").alias("reported_at"),
        )
    )


def get_served_predictions(prediction_log: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Deduplicate served predictions and left join their labels. The label is null unless the prediction is 0 or 1."""
    served = lookup(
        prediction_log.dropDuplicates(["prediction_id"]),
        get_latest_labels(outcomes),
        [KEY],
        "left",
    )
    return served.withColumn(LABEL, expr(f"IF(y_pred IN (0, 1), {LABEL}, NULL)"))


def labeled_predictions(prediction_log: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Deduplicate the 0/1 predictions and inner join each to its booking's latest label."""
    return lookup(
        prediction_log.filter("y_pred IN (0, 1)").dropDuplicates(["prediction_id"]),
        get_latest_labels(outcomes),
        [KEY],
    )


def compute_confusion_matrix(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return four rows per group, with the ``row_count`` for each combination of label and ``y_pred``."""
    unpivot_sql = f"stack(4, 0L, 0L, tn, 0L, 1L, fp, 1L, 0L, fn, 1L, 1L, tp) AS ({LABEL}, y_pred, row_count)"
    return (
        predictions.groupBy(*group_cols)
        .agg(*confusion_counts(LABEL, "y_pred"))
        .selectExpr(*group_cols, unpivot_sql)
    )


def _class_metrics(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": safe_divide(tp, tp + fp),
        "recall": safe_divide(tp, tp + fn),
        "f1": f1_score(tp, fp, fn),
    }


def compute_positive_class_metrics(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts, accuracy, and positive-class precision, recall and F1. Undefined ratios are 0."""
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    counts = predictions.groupBy(*group_cols).agg(*confusion_counts(LABEL, "y_pred"))
    return counts.withColumns(
        {
            "accuracy": safe_divide(tp + tn, tp + fp + fn + tn),
            **_class_metrics(tp, fp, fn),
        }
    )


def compute_weighted_metrics(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute support-weighted precision, recall and F1, and the log loss over rows with a valid score."""
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    positive_metrics = _class_metrics(tp, fp, fn)
    negative_metrics = _class_metrics(tn, fn, fp)
    row_count = col("row_count")
    weighted = {
        name: (positive_metrics[name] * (tp + fn) + negative_metrics[name] * (tn + fp))
        / row_count
        for name in positive_metrics
    }
    loss_sql = (
        f"0D - ln(greatest(IF({LABEL} = 1, score, 1 - score), {LOG_LOSS_EPSILON}D))"
    )
    totals = predictions.groupBy(*group_cols).agg(
        *confusion_counts(LABEL, "y_pred"),
        count("*").alias("row_count"),
        expr(f"count_if({HAS_VALID_SCORE}) AS scored_count"),
        expr(f"avg(IF({HAS_VALID_SCORE}, {loss_sql}, NULL)) AS log_loss"),
    )
    weighted_cols = [
        value.alias(f"weighted_{name}") for name, value in weighted.items()
    ]
    return totals.select(
        *group_cols, "row_count", *weighted_cols, "scored_count", "log_loss"
    )


def _count_labels_by_score(
    predictions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    return (
        predictions.filter(HAS_VALID_SCORE)
        .groupBy(*group_cols, expr("score + 0D AS score"))
        .agg(
            expr(f"count_if({LABEL} = 1) AS positives"),
            expr(f"count_if({LABEL} = 0) AS negatives"),
        )
    )


_AUC_SQL = "try_divide(sum(positives * (lower_negatives + negatives / 2)), double(sum(positives)) * sum(negatives))"


def compute_roc_auc(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC: the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    return (
        OrderedGroups(
            _count_labels_by_score(predictions, group_cols), group_cols, ["score"]
        )
        .with_earlier(sums={"lower_negatives": "negatives"})
        .groupBy(*group_cols)
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            expr(f"{_AUC_SQL} AS auc"),
        )
    )


def compute_approx_roc_auc(
    predictions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Estimate the ROC AUC to within 0.005 from one quantile sketch per class, even with skewed or tied scores."""
    quantiles_sql = ", ".join(
        f"{(i + 0.5) / _GRID_POINTS}D" for i in range(_GRID_POINTS)
    )
    lower_scores_window = (
        Window.partitionBy(*group_cols)
        .orderBy("score")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        predictions.filter(HAS_VALID_SCORE)
        .groupBy(*group_cols, LABEL)
        .agg(
            count("*").alias("size"),
            expr(
                f"percentile_approx(score, array({quantiles_sql}), {_GRID_ACCURACY}) AS grid"
            ),
        )
        .repartition(*group_cols)
        .withColumn("score", explode("grid"))
        .groupBy(*group_cols, "score")
        .agg(
            expr(f"count_if({LABEL} = 1) AS positives"),
            expr(f"count_if({LABEL} = 0) AS negatives"),
            expr(f"max(size * {LABEL}) AS positive_rows"),
            expr(f"max(size * (1 - {LABEL})) AS negative_rows"),
        )
        .withColumn(
            "lower_negatives",
            coalesce(F.sum("negatives").over(lower_scores_window), lit(0)),
        )
        .groupBy(*group_cols)
        .agg(F.max("positive_rows"), F.max("negative_rows"), expr(_AUC_SQL))
        .toDF(*group_cols, "positives", "negatives", "auc_estimate")
    )


def compute_curve_points(
    predictions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute ROC and precision-recall points at every distinct score, flagging the threshold with the best F1."""
    score_counts = OrderedGroups(
        _count_labels_by_score(predictions, group_cols), group_cols, [-col("score")]
    )
    totals = score_counts.rows.groupBy(*group_cols).agg(
        F.sum("positives").alias("p"), F.sum("negatives").alias("n")
    )
    tp, fp, p, n = map(col, ("tp", "fp", "p", "n"))
    points = (
        materialize_and_lookup(
            score_counts.with_earlier(sums={"tp": "positives", "fp": "negatives"}),
            totals,
            group_cols,
        )
        .withColumns({"tp": tp + col("positives"), "fp": fp + col("negatives")})
        .select(
            *group_cols,
            col("score").alias("threshold"),
            tp,
            fp,
            safe_divide(tp, p).alias("recall"),
            safe_divide(fp, n).alias("false_positive_rate"),
            safe_divide(tp, tp + fp).alias("precision"),
            f1_score(tp, fp, p - tp).alias("f1"),
        )
    )
    best_thresholds = points.groupBy(*group_cols).agg(
        expr("max(struct(f1, threshold)).threshold AS best")
    )
    return (
        materialize_and_lookup(points, best_thresholds, group_cols)
        .withColumn("is_best", expr("threshold = best"))
        .drop("best")
    )


def compare_challenger_to_champion(
    prediction_log: DataFrame, outcomes: DataFrame, version_pairs: DataFrame
) -> DataFrame:
    """Compare the latest predictions of each ``challenger_id`` and ``champion_id`` on the labeled bookings both scored.

    Each version is first deduplicated to one prediction per booking, so a frequently scored booking does not fan out
    in the join: it matches one champion row per challenger.
    """
    newest_first = [desc("scored_at"), desc("prediction_id")]
    latest_predictions = first_per_key(
        prediction_log.filter("y_pred IN (0, 1)"), ["version_id", KEY], newest_first
    )
    challengers = latest_predictions.selectExpr(
        "version_id AS challenger_id", KEY, "y_pred AS challenger"
    )
    champions = latest_predictions.selectExpr(
        "version_id AS champion_id", KEY, "y_pred AS champion"
    )
    paired_predictions = challengers.join(version_pairs, "challenger_id").join(
        champions, ["champion_id", KEY]
    )
    metrics = (
        lookup(paired_predictions, get_latest_labels(outcomes), [KEY])
        .groupBy("challenger_id")
        .agg(
            count("*").alias("shared_bookings"),
            expr("count_if(champion != challenger) AS disagreements"),
            f1_agg(LABEL, "champion").alias("champion_f1"),
            f1_agg(LABEL, "challenger").alias("challenger_f1"),
        )
    )
    comparisons = version_pairs.join(metrics, "challenger_id", "left").fillna(
        0, metrics.columns[1:]
    )
    return comparisons.withColumn("promote", expr("challenger_f1 > champion_f1"))
