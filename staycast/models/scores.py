"""Classification scores as Python values, for comparing and logging models."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from staycast.operators.evaluation import compute_positive_class_metrics

K = TypeVar("K")


@dataclass(frozen=True)
class ClassificationScores:
    """Confusion matrix counts and derived metrics, with class 1 as positive. All are 0 for empty input."""

    tp: int = 0
    fp: int = 0
    fn: int = 0
    tn: int = 0
    accuracy: float = 0.0
    precision: float = 0.0
    recall: float = 0.0
    f1: float = 0.0

    @property
    def rows(self) -> int:
        return self.tp + self.fp + self.fn + self.tn

    @property
    def positives(self) -> int:
        return self.tp + self.fn


def compute_scores_by(
    predictions: DataFrame, column: str, values: Iterable[K]
) -> dict[K, ClassificationScores]:
    """Group the predictions by ``column`` and return the scores for each of ``values``."""
    scores = dict.fromkeys(values, ClassificationScores())
    for row in compute_positive_class_metrics(
        predictions.filter(col(column).isin(*scores)), [column]
    ).collect():
        metrics = row.asDict()
        scores[row[column]] = ClassificationScores(
            **{name: value for name, value in metrics.items() if name != column}
        )
    return scores


def training_metrics(scores: Mapping[str, ClassificationScores]) -> dict[str, float]:
    """Return the six metrics reported for a fitted model, from its scores on ``train`` and ``val``."""
    train, val = scores["train"], scores["val"]
    return {
        "accuracy_train": train.accuracy,
        "accuracy_val": val.accuracy,
        "f1_train": train.f1,
        "f1_val": val.f1,
        "recall_val": val.recall,
        "precision_val": val.precision,
    }
