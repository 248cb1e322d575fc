"""Streaming sinks with exactly-once semantics across query restarts."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from staycast.sources.storage import list_names
from staycast.sources.tables import create_small_df
from staycast.sources.workspace import Workspace
from staycast.stores.keyed_table import KeyedTable


@dataclass(frozen=True)
class StreamingTable:
    """A configured stream writer, ready to start with any trigger, and a function that reads its output table."""

    writer: DataStreamWriter
    read: Callable[[], DataFrame]


@dataclass(frozen=True)
class BatchLog:
    """An append-only table partitioned by batch ID. A partition is visible only once complete and is then immutable."""

    workspace: Workspace
    name: str
    schema: StructType

    def write(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write a batch idempotently, skipping it if an earlier attempt succeeded, and return the stored rows."""
        if not self.workspace.has_table(self._folder(batch_id)):
            self.workspace.write_table(self._folder(batch_id), rows)
        return self._read([self._folder(batch_id)])

    def read(self, before: float = math.inf) -> DataFrame:
        names = list_names(self.workspace.spark, self.workspace.path(self.name))
        batch_ids = (
            int(name.removeprefix("batch_id="))
            for name in names
            if name.startswith("batch_id=")
        )
        partition_dirs = (
            self._folder(batch_id) for batch_id in batch_ids if batch_id < before
        )
        return self._read(list(filter(self.workspace.has_table, partition_dirs)))

    def _read(self, partition_dirs: Sequence[str]) -> DataFrame:
        spark = self.workspace.spark
        paths = map(self.workspace.path, partition_dirs)
        return (
            spark.read.schema(self.schema).parquet(*paths)
            if partition_dirs
            else create_small_df(spark, [], self.schema)
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.name}/batch_id={batch_id}"


def create_checkpointed_writer(
    stream_df: DataFrame, workspace: Workspace, name: str
) -> DataStreamWriter:
    """Create a stream writer that checkpoints its progress and state in the workspace."""
    return stream_df.writeStream.option(
        "checkpointLocation", workspace.path(f"checkpoints/{name}")
    )


def append_to_table(
    stream_df: DataFrame, workspace: Workspace, name: str
) -> StreamingTable:
    """Append the stream's rows to a table. Spark's file sink exposes only files from committed batches to readers."""
    path = workspace.path(name)
    writer = (
        create_checkpointed_writer(stream_df, workspace, name)
        .format("parquet")
        .option("path", path)
    )
    return StreamingTable(
        writer, lambda: workspace.spark.read.schema(stream_df.schema).parquet(path)
    )


def upsert_to_table(
    agg_df: DataFrame, workspace: Workspace, name: str, key: Sequence[str]
) -> StreamingTable:
    """Upsert a streaming aggregation into a keyed table. Each batch writes only the groups it updated."""
    table = KeyedTable(workspace.spark, workspace.path(name), agg_df.schema, key)
    writer = create_checkpointed_writer(agg_df, workspace, name).outputMode("update")
    return StreamingTable(
        writer.foreachBatch(
            lambda batch_df, _: table.merge(batch_df, one_row_per_key=True)
        ),
        table.read,
    )
