"""Column expressions for classification and drift metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, lit, ln, try_divide

PSI_SHARE_FLOOR = 0.0001


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def f1_score(tp: Column, fp: Column, fn: Column) -> Column:
    return safe_divide(2 * tp, 2 * tp + fp + fn)


def f1_agg(label_col: str, prediction_col: str) -> Column:
    """Aggregate two 0/1 columns into the F1 score of class 1, or 0 if it is undefined."""
    actual = col(label_col)
    predicted = col(prediction_col)
    return safe_divide(2 * F.sum(actual * predicted), F.sum(actual + predicted))


def confusion_counts(label_col: str, prediction_col: str) -> list[Column]:
    """Return the ``tp``, ``fp``, ``fn`` and ``tn`` aggregates, with 1 as the positive class."""
    cells = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
    return [
        expr(
            f"count_if({label_col} = {actual} AND {prediction_col} = {predicted})"
        ).alias(name)
        for name, (actual, predicted) in cells.items()
    ]


def predicted_class(probability: Column) -> Column:
    """Return 1 if the probability exceeds 0.5 and 0 otherwise. Nulls are preserved."""
    return (probability > 0.5).cast("bigint")


def psi_term(expected_share: Column, actual_share: Column) -> Column:
    """Compute one bin's contribution to the population stability index. Shares have a lower bound to avoid log(0)."""
    expected, actual = (
        greatest(share, lit(PSI_SHARE_FLOOR))
        for share in (expected_share, actual_share)
    )
    return (actual - expected) * ln(actual / expected)
