"""The output directory for a job's tables, reports and models."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from staycast.functions.fragments import quoted
from staycast.functions.times import parse_strict_timestamp
from staycast.schemas import SLICES
from staycast.sources import storage


@dataclass(frozen=True)
class Workspace:
    """Named outputs under a root directory. Writing to an existing name overwrites it."""

    spark: SparkSession
    root: str

    @classmethod
    def open(
        cls, spark: SparkSession, output_dir: str | None, job_name: str
    ) -> "Workspace":
        """Open the workspace at ``output_dir``, or a new one on shared storage if no directory is given."""
        return cls(
            spark,
            (
                str(output_dir).rstrip("/")
                if output_dir
                else storage.new_unique_path(spark, job_name)
            ),
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def has_table(self, name: str) -> bool:
        return storage.is_complete(self.spark, self.path(name))

    def read_table(self, name: str) -> DataFrame:
        """Read a table, raising ``FileNotFoundError`` if it is missing or only partially written."""
        if not self.has_table(name):
            raise FileNotFoundError(f"No complete table at {self.path(name)}")
        return self.spark.read.parquet(self.path(name))

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back."""
        return self._write(name, df, "overwrite")

    def append_table(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a table and read back the full table."""
        return self._write(name, df, "append")

    def write_slices(
        self, name: str, df: DataFrame, slices: Sequence[str] = SLICES
    ) -> DataFrame:
        """Overwrite a table with one partition per slice, at ``<name>/slice=<slice>``, in a single pass over ``df``.

        Only the listed slices are written. A slice with no rows is written as an empty table.
        """
        written_df = self._write(
            name, df.filter(col("slice").isin(*slices)), "overwrite", ["slice"]
        )
        existing_folders = storage.list_names(self.spark, self.path(name))
        for folder in (f"slice={slice_name}" for slice_name in slices):
            if folder not in existing_folders:
                self._write(f"{name}/{folder}", df.drop("slice").limit(0), "append")
        return written_df.selectExpr(*map(quoted, df.columns))

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Overwrite a CSV table, with a header in each file, nulls as empty fields and second-precision timestamps."""
        writer = df.write.options(
            header=True, escape='"', timestampNTZFormat="yyyy-MM-dd HH:mm:ss"
        )
        writer.csv(self.path(name), mode="overwrite")

    def read_csv(self, name: str, schema: StructType) -> DataFrame:
        """Read a CSV table with the given schema. Invalid timestamps become null; any other mismatch is an error."""
        timestamp_cols = [
            field.name
            for field in schema
            if isinstance(field.dataType, TimestampNTZType)
        ]
        raw_schema = StructType(
            [
                StructField(f.name, StringType()) if f.name in timestamp_cols else f
                for f in schema
            ]
        )
        reader = self.spark.read.options(
            header=True, escape='"', enforceSchema=False, mode="FAILFAST"
        )
        raw_df = reader.csv(self.path(name), schema=raw_schema)
        return raw_df.withColumns(
            {column: parse_strict_timestamp(col(column)) for column in timestamp_cols}
        )

    def write_json(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table of JSON records and read it back with the same schema."""
        df.write.json(self.path(name), mode="overwrite", ignoreNullFields=False)
        return self.spark.read.json(self.path(name), schema=df.schema, mode="FAILFAST")

    def has_document(self, name: str) -> bool:
        return storage.exists(self.spark, self.path(name))

    def write_document(self, name: str, content: Any) -> None:
        storage.write_document(self.spark, self.path(name), content)

    def read_document(self, name: str) -> Any:
        return storage.read_document(self.spark, self.path(name))

    def _write(
        self,
        name: str,
        df: DataFrame,
        mode: str,
        partition_by: Sequence[str] | None = None,
    ) -> DataFrame:
        df.write.options(**storage.WRITE_OPTIONS).parquet(
            self.path(name), mode=mode, partitionBy=partition_by
        )
        return self.spark.read.schema(df.schema).parquet(self.path(name))
