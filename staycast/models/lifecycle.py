"""Model lifecycle steps, from training to champion promotion. Each step persists its results in a workspace."""

import datetime
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from staycast.models import tuning
from staycast.models.classifier import Classifier
from staycast.models.fitting import fit
from staycast.models.scores import (
    ClassificationScores,
    compute_scores_by,
    training_metrics,
)
from staycast.models.settings import resolve_family
from staycast.models.training_set import TrainingSet
from staycast.operators.keys import union_all
from staycast.operators.run_history import FINAL_METRICS, TRIAL_METRIC
from staycast.session import run_concurrently
from staycast.sources.tables import create_small_df
from staycast.sources.workspace import Workspace
from staycast.stores.registry import TASK, ModelRegistry
from staycast.stores.tracking import Run, now

MODEL_NAME = "cancel_risk"
PRODUCTION_DOCUMENT = "models/production.json"
CHAMPION_DOCUMENT = "models/champion.json"
TRAINING_CONFIG_DOCUMENT = "models/training_config.json"

REPORTED_IMPORTANCES = 15
EXAMPLE_ROWS = 5


@dataclass(frozen=True)
class SavedModel:
    """A classifier stored under ``folder`` by the run ``run_id``, with its scores on ``train`` and ``val``."""

    classifier: Classifier
    scores: Mapping[str, ClassificationScores]
    run_id: str
    folder: str
    saved_at: datetime.datetime

    def to_document(self) -> dict[str, Any]:
        return {
            "run_id": self.run_id,
            "folder": self.folder,
            "saved_at": self.saved_at.isoformat(),
            "columns": list(self.classifier.inputs),
            "metrics": training_metrics(self.scores),
            "scores": {name: vars(scores) for name, scores in self.scores.items()},
        }

    @classmethod
    def load(cls, workspace: Workspace, document_path: str) -> "SavedModel":
        """Load the model referenced by a document such as ``PRODUCTION_DOCUMENT``."""
        document = workspace.read_document(document_path)
        scores = {
            name: ClassificationScores(**values)
            for name, values in document["scores"].items()
        }
        saved_at = datetime.datetime.fromisoformat(document["saved_at"])
        return cls(
            Classifier.load(workspace, document["folder"]),
            scores,
            document["run_id"],
            document["folder"],
            saved_at,
        )


@dataclass(frozen=True)
class ModelVersionBuilder:
    """Trains versions of one model on ``train``, evaluates them on ``val``, and logs each as a child of ``run``."""

    workspace: Workspace
    run: Run
    train: TrainingSet
    val: DataFrame
    model_name: str = MODEL_NAME

    def train_model(
        self, family: str, settings: Mapping[str, Any] | None = None
    ) -> SavedModel:
        """Fit, evaluate and save one model."""
        family = resolve_family(family)
        with self.run.child(
            f"train {family}",
            "training",
            model_name=self.model_name,
            model_family=family,
        ) as run:
            return self.save(run, fit(family, self.train, settings))

    def train_production(
        self, family: str | None = None, settings: Mapping[str, Any] | None = None
    ) -> SavedModel:
        """Train the production model. Defaults to the last promoted config, or a random forest if there is none."""
        if (
            family is None
            and not settings
            and self.workspace.has_document(TRAINING_CONFIG_DOCUMENT)
        ):
            config = self.workspace.read_document(TRAINING_CONFIG_DOCUMENT)
            family = config["family"]
            settings = config["settings"]
        saved_model = self.train_model(family or "random_forest", settings)
        self.workspace.write_document(PRODUCTION_DOCUMENT, saved_model.to_document())
        return saved_model

    def tune(
        self,
        family: str,
        trial_count: int = tuning.DEFAULT_TRIALS,
        grid: tuning.Grid | None = None,
    ) -> tuple[list[tuning.Trial], SavedModel]:
        """Search a family's hyperparameter grid, log every trial, then refit and save the best model."""
        family = resolve_family(family)
        with self.run.child(
            f"tune {family}", "tuning", model_name=self.model_name, model_family=family
        ) as run:
            trials = tuning.search(family, self.train, self.val, trial_count, grid)
            for trial in trials:
                run.log_metrics({TRIAL_METRIC: trial.scores.f1}, step=trial.number)
                with run.child(
                    f"trial {trial.number}", "tuning", model_family=family
                ) as trial_run:
                    trial_run.log_params(trial.settings)
                    if trial.repeat_of:
                        trial_run.tags["repeat_of_trial"] = str(trial.repeat_of)
                    trial_run.log_metrics({"f1_val": trial.scores.f1})
            return trials, self.save(
                run, fit(family, self.train, tuning.get_best_trial(trials).settings)
            )

    def save(self, run: Run, classifier: Classifier) -> SavedModel:
        """Save a classifier with its input example and reports, and log its settings and metrics to ``run``."""
        folder = f"models/{run.run_id}"
        slices = {"train": self.train.source, "val": self.val}
        combined_df = union_all(
            df.withColumn("slice", lit(name)) for name, df in slices.items()
        )
        scores, examples, _ = run_concurrently(
            self.workspace.spark,
            [
                lambda: compute_scores_by(
                    classifier.score(combined_df), "slice", slices
                ),
                lambda: self.train.source.orderBy("row_pos")
                .select(*classifier.inputs)
                .take(EXAMPLE_ROWS),
                lambda: classifier.save(self.workspace, folder),
            ],
        )
        metrics = training_metrics(scores)
        val_scores = scores["val"]
        importances = sorted(
            classifier.model.importances().items(), key=lambda item: (-item[1], item[0])
        )
        reports = {
            "metrics": metrics,
            "confusion_matrix": {
                "canceled=0": [val_scores.tn, val_scores.fp],
                "canceled=1": [val_scores.fn, val_scores.tp],
            },
            "feature_importances": dict(importances[:REPORTED_IMPORTANCES]),
            "input_example": [row.asDict() for row in examples],
        }
        for name, content in reports.items():
            self.workspace.write_document(f"{folder}/{name}.json", content)

        run.tags.update(
            task=TASK,
            model_path=self.workspace.path(folder),
            features=", ".join(classifier.inputs),
        )
        run.log_params(classifier.settings)
        run.log_metrics(
            {"train_rows": scores["train"].rows, "val_rows": val_scores.rows}
        )
        run.log_metrics(dict(zip(FINAL_METRICS, metrics.values(), strict=True)))
        return SavedModel(classifier, scores, run.run_id, folder, now())

    def register(self, models: Sequence[SavedModel], champion: SavedModel) -> None:
        """Register any new models in the order they were saved, and point the alias at ``champion``."""
        spark = self.workspace.spark
        runs = [
            (
                self.model_name,
                model.run_id,
                model.saved_at,
                self.workspace.path(model.folder),
            )
            for model in models
        ]
        ModelRegistry(self.workspace).register(
            create_small_df(
                spark,
                runs,
                "model_name string, run_id string, created_at timestamp_ntz, model_path string",
            ),
            create_small_df(
                spark,
                [(self.model_name, champion.run_id)],
                "model_name string, run_id string",
            ),
        )
        self.workspace.write_document(CHAMPION_DOCUMENT, champion.to_document())

    def challenge(self, incumbent: SavedModel, challenger: SavedModel) -> SavedModel:
        """Register both models and return the champion. Promotion requires a strictly higher validation F1."""
        champion = (
            challenger
            if challenger.scores["val"].f1 > incumbent.scores["val"].f1
            else incumbent
        )
        self.register([incumbent, challenger], champion)
        if champion is challenger:
            config = {
                "family": champion.classifier.family,
                "settings": champion.classifier.settings,
            }
            self.workspace.write_document(TRAINING_CONFIG_DOCUMENT, config)
        self.run.tags["status"] = "promoted" if champion is challenger else "unchanged"
        return champion
