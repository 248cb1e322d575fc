"""Jobs that evaluate served model versions against delayed ground-truth labels."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import add_months, avg, col, count, expr, lag, when

from staycast.functions.metrics import f1_agg
from staycast.functions.times import month_start
from staycast.operators import evaluation
from staycast.operators.run_history import get_registered_champions
from staycast.schemas import LABEL
from staycast.sources.tables import read_table
from staycast.sources.workspace import Workspace

_VERSION_KEYS = ["version_id"]
_VERSION_MONTH_KEYS = ["version_id", "month_start"]


def _read_log_and_outcomes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    predictions_df = read_table(spark, data_dir, "prediction_log").withColumn(
        "month_start", month_start("scored_at")
    )
    return predictions_df, read_table(spark, data_dir, "booking_outcomes")


def _load_labeled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.labeled_predictions(*_read_log_and_outcomes(spark, data_dir))


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix per served version from the reported labels."""
    return evaluation.compute_confusion_matrix(
        _load_labeled_predictions(spark, data_dir), _VERSION_KEYS
    )


def classification_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute accuracy and cancellation-class precision, recall and F1 per served version, and write them as JSON."""
    metrics_df = evaluation.compute_positive_class_metrics(
        _load_labeled_predictions(spark, data_dir), _VERSION_KEYS
    )
    return Workspace.open(spark, output_dir, "classification_metrics").write_json(
        "reports/served_metrics", metrics_df
    )


def weighted_metrics_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log loss and class-weighted precision, recall and F1 per served version."""
    return evaluation.compute_weighted_metrics(
        _load_labeled_predictions(spark, data_dir), _VERSION_KEYS
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per served version."""
    return evaluation.compute_roc_auc(
        _load_labeled_predictions(spark, data_dir), _VERSION_KEYS
    )


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ROC AUC per served version and month, to within 0.005 and without sorting scores."""
    return evaluation.compute_approx_roc_auc(
        _load_labeled_predictions(spark, data_dir), _VERSION_MONTH_KEYS
    )


def threshold_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC and precision-recall curve points per served version at every score threshold."""
    return evaluation.compute_curve_points(
        _load_labeled_predictions(spark, data_dir), _VERSION_KEYS
    )


def champion_vs_challengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each champion with the other versions of its model on the bookings that both scored."""
    versions_df = read_table(spark, data_dir, "model_versions")
    champions_df = get_registered_champions(versions_df).selectExpr(
        "model_name", "version_id AS champion_id"
    )
    pairs_df = versions_df.selectExpr("model_name", "version_id AS challenger_id").join(
        champions_df, "model_name"
    )
    return evaluation.compare_challenger_to_champion(
        *_read_log_and_outcomes(spark, data_dir),
        pairs_df.filter("challenger_id != champion_id"),
    )


def monthly_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each served version's volume, label coverage, predicted and actual cancellation rate, and F1 by month."""
    version_window = Window.partitionBy("version_id").orderBy("month_start")
    is_consecutive_month = add_months(
        lag("month_start").over(version_window), 1
    ) == col("month_start")
    return (
        evaluation.get_served_predictions(*_read_log_and_outcomes(spark, data_dir))
        .groupBy(*_VERSION_MONTH_KEYS)
        .agg(
            count("*").alias("served"),
            count(LABEL).alias("labeled"),
            expr(f"avg(IF({LABEL} IS NULL, NULL, y_pred)) AS predicted_rate"),
            avg(LABEL).alias("actual_rate"),
            when(count(LABEL) > 0, f1_agg(LABEL, "y_pred")).alias("f1"),
        )
        .withColumn(
            "previous_f1", when(is_consecutive_month, lag("f1").over(version_window))
        )
    )
