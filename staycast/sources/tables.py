"""Input table readers and helpers for safely converting between small DataFrames and Python values."""

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staycast.schemas import TABLE_SCHEMAS
from staycast.sources import storage

MAX_CONFIGURATION_ROWS = 200_000


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_with_file_schema(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with the schema inferred from its files, for schema validation jobs.

    The provenance columns added during ingestion are dropped because they are not part of the data.
    """
    return spark.read.parquet(table_path(data_dir, name)).drop("file_name", "line_no")


def list_input_files(
    spark: SparkSession, data_dir: str, *table_names: str
) -> DataFrame:
    """List the ``path``, ``length`` and modification time (``change``) of the tables' files without opening them."""
    existing_paths = [
        path
        for path in (table_path(data_dir, name) for name in table_names)
        if storage.exists(spark, path)
    ]
    if not existing_paths:
        return create_small_df(spark, [], "path string, length bigint, change bigint")
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(existing_paths)
    )
    return files.selectExpr("path", "length", "unix_millis(modificationTime) AS change")


def repartition_to_cores(df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores before expensive per-row work if ``source_df`` has few partitions."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if 2 * source_df.rdd.getNumPartitions() <= num_cores
        else df
    )


def collect_bounded(
    df: DataFrame, description: str, limit: int = MAX_CONFIGURATION_ROWS
) -> list[Row]:
    """Collect a small table, such as a rule suite, to the driver. Raise ``ValueError`` if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}")
    return rows


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few Python rows, using Arrow so that downstream jobs avoid Python worker overhead."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).coalesce(1)
