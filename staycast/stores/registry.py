"""Model registry that tracks numbered versions and the champion alias for each model name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit
from pyspark.sql.types import StructType

from staycast.operators.keys import lookup, union_all
from staycast.operators.ordering import with_rank
from staycast.operators.run_history import CHAMPION_ALIAS
from staycast.schemas import TABLE_SCHEMAS
from staycast.sources.workspace import Workspace
from staycast.stores.keyed_table import KeyedTable

TASK = "classification"


class ModelRegistry:
    """Stores the ``model_versions`` columns, plus a ``task`` tag and the saved model path for each new version."""

    def __init__(self, workspace: Workspace):
        schema = StructType.fromDDL(
            f"{TABLE_SCHEMAS['model_versions']}, task string, model_path string"
        )
        self._table = KeyedTable(
            workspace.spark, workspace.path("model_registry"), schema, ["version_id"]
        )

    def versions(self) -> DataFrame:
        return self._table.read()

    def start_from(self, versions: DataFrame) -> "ModelRegistry":
        """Seed the registry from an existing ``model_versions`` table, unless it is already initialized."""
        if not self._table.exists():
            self._table.merge(
                union_all([self.versions(), versions]), one_row_per_key=True
            )
        return self

    def register(self, runs: DataFrame, champions: DataFrame) -> None:
        """Register each new run as the next version of its model and reassign champion aliases in a single merge.

        ``runs`` has ``model_name``, ``run_id``, ``created_at`` and optionally ``model_path``. ``champions`` has at
        most one ``run_id`` per ``model_name``; that run's highest version becomes the model's only champion.
        """
        existing_versions = self.versions()
        max_versions = existing_versions.groupBy("model_name").agg(
            F.max("version_no").alias("highest")
        )
        unregistered_runs = runs.join(
            existing_versions, ["model_name", "run_id"], "left_anti"
        )
        new_versions = (
            with_rank(
                unregistered_runs,
                "version_no",
                ["model_name"],
                ["created_at", "run_id"],
            )
            .transform(lookup, max_versions, ["model_name"], "left")
            .withColumn("version_no", expr("version_no + coalesce(highest, 0)"))
            .withColumn(
                "version_id",
                expr("shiftrightunsigned(xxhash64(model_name, version_no), 1)"),
            )
            .withColumns({"task": lit(TASK), "is_added": lit(True)})
        )
        versions = union_all([existing_versions, new_versions])
        champion_versions = versions.join(
            champions, ["model_name", "run_id"], "left_semi"
        )
        champion_versions = champion_versions.groupBy("model_name").agg(
            F.max("version_no").alias("champion_no")
        )
        alias_expr = f"""CASE WHEN version_no = champion_no THEN '{CHAMPION_ALIAS}'
                         WHEN champion_no IS NULL OR version_alias != '{CHAMPION_ALIAS}' THEN version_alias END"""
        changes = (
            lookup(versions, champion_versions, ["model_name"], "left")
            .filter(f"is_added OR NOT version_alias <=> {alias_expr}")
            .withColumn("version_alias", expr(alias_expr))
        )
        self._table.merge(changes, one_row_per_key=True)

    def find(self, model_name: str, version: int | str) -> Row:
        """Return the highest model version matching a version number or alias. It must have a saved model."""
        column = "version_alias" if isinstance(version, str) else "version_no"
        matching_versions = self.versions().filter(
            (col("model_name") == model_name) & (col(column) == version)
        )
        row = matching_versions.orderBy(desc("version_no")).first()
        if row is None or row.model_path is None:
            raise LookupError(
                f"The registry has no saved model {model_name!r} with {column} {version!r}"
            )
        return row

    def version_numbers(
        self, model_name: str, run_ids: Sequence[str]
    ) -> dict[str, int]:
        """Return the model's highest registered version number for each run ID."""
        versions = self.versions().filter(
            (col("model_name") == model_name) & col("run_id").isin(*run_ids)
        )
        return dict(versions.groupBy("run_id").max("version_no").collect())
