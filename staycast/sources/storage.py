"""Shared storage utilities built on the cluster's configured Hadoop file systems."""

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# A table is complete only once its _SUCCESS marker exists, and an overwrite replaces all of its partitions.
WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "partitionOverwriteMode": "static",
}

_SCOPED_SCRATCH_FOLDERS: ContextVar[list[str]] = ContextVar("scratch_folders")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="staycast-"))
    return sc.getCheckpointDir()


def new_unique_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/staycast/{prefix}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder for intermediate results, deleted when the active ``scratch_scope`` or the application exits."""
    folder = new_unique_path(spark, "scratch")
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    _SCOPED_SCRATCH_FOLDERS.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders created in this context. They must not be read afterwards."""
    created_folders: list[str] = []
    token = _SCOPED_SCRATCH_FOLDERS.set(created_folders)
    try:
        yield
    finally:
        _SCOPED_SCRATCH_FOLDERS.reset(token)
        for folder in created_folders:
            file_system, path = _resolve_hadoop_path(spark, folder)
            file_system.delete(path, True)
            file_system.cancelDeleteOnExit(path)


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to shared storage and read it back to truncate its lineage. The result survives executor loss."""
    path = f"{create_scratch_folder(df.sparkSession)}/rows"
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_and_count(
    df: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with the number of rows matching ``condition``.

    An ``Observation`` would avoid the extra count, but in Spark 4.1 it leaves the session unable to apply MLlib models.
    """
    materialized_df = materialize(df)
    return materialized_df, materialized_df.filter(condition).count()


def encode_path_segment(text: str) -> str:
    """Percent-encode a data-derived name as a single path segment, preventing path traversal."""
    return quote(text, safe="").replace(".", "%2E")


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location, so that it resolves the same way on every node."""
    file_system, path = _resolve_hadoop_path(spark, str(location))
    return file_system.makeQualified(path).toString()


def make_folder(spark: SparkSession, location: str) -> None:
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    file_system, path = _resolve_hadoop_path(spark, source)
    if not file_system.rename(path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"Could not rename {source} to {target}")


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def is_complete(spark: SparkSession, table_path: str) -> bool:
    """Return whether the table has a ``_SUCCESS`` marker, meaning that its write completed."""
    return exists(spark, f"{table_path}/_SUCCESS")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def write_document(spark: SparkSession, location: str, content: Any) -> None:
    """Write a small JSON document, such as a feature list or a set of metrics, as a single file."""
    text = json.dumps(content, indent=2, ensure_ascii=False, default=str)
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.create(path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_document(spark: SparkSession, location: str) -> Any:
    file_system, path = _resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        raise FileNotFoundError(location)
    stream = file_system.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
