"""File-based streaming sources (feeds) and helpers for running streaming queries over them."""

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from staycast.schemas import TABLE_SCHEMAS
from staycast.session import session_settings
from staycast.sources import storage
from staycast.sources.tables import list_input_files, create_small_df, table_path
from staycast.sources.workspace import Workspace

# Fixed when a query first starts, so size it for future volume. Defaults to the session's shuffle partitions.
STATE_PARTITIONS_SETTING = "spark.staycast.statePartitions"

_STATE_STORE = "spark.sql.streaming.stateStore"

# State has no TTL, so duplicates are detected however late they arrive. RocksDB keeps it on disk, off the heap.
ROCKSDB_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Feed:
    """A Parquet streaming source for an input table, with one folder per batch under ``feeds/<table>``."""

    workspace: Workspace
    table: str

    @property
    def folder(self) -> str:
        return self.workspace.path(f"feeds/{self.table}")

    def read(self) -> DataFrame:
        """Read the feed as a streaming DataFrame with the table's declared schema."""
        reader = self.workspace.spark.readStream.schema(TABLE_SCHEMAS[self.table])
        return reader.parquet(f"{self.folder}/*")

    def deliver(self, df: DataFrame) -> None:
        """Publish ``df`` as a new batch. It is staged and then renamed so that the stream never sees a partial batch."""
        spark = self.workspace.spark
        batch_id = uuid.uuid4().hex
        self.workspace.write_table(f"unfinished_deliveries/{batch_id}", df)
        storage.make_folder(spark, self.folder)
        storage.rename(
            spark,
            self.workspace.path(f"unfinished_deliveries/{batch_id}"),
            f"{self.folder}/{batch_id}",
        )

    def new_files(self, data_dir: str) -> DataFrame:
        """Return the table's ``list_input_files`` rows for files that are new or modified since the last replay."""
        spark = self.workspace.spark
        replay_log_path = self.workspace.path(self._ledger)
        if not storage.exists(spark, table_path(data_dir, self.table)):
            raise FileNotFoundError(table_path(data_dir, self.table))
        files = list_input_files(spark, data_dir, self.table)
        if storage.exists(spark, replay_log_path):
            files = files.subtract(
                spark.read.schema(files.schema).parquet(replay_log_path)
            )
        return files

    def mark_replayed(self, files: DataFrame) -> None:
        self.workspace.append_table(self._ledger, files)

    @property
    def _ledger(self) -> str:
        return f"replayed_files/{self.table}"


def run_available_now(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Start a query from its checkpoint, process all available data, and stop."""
    settings = dict(ROCKSDB_STATE_SETTINGS)
    if num_partitions := spark.conf.get(STATE_PARTITIONS_SETTING, None):
        settings["spark.sql.shuffle.partitions"] = num_partitions
    with session_settings(spark, settings):
        query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay_tables(
    writer: DataStreamWriter,
    data_dir: str,
    splitters: Mapping[Feed, Callable[[DataFrame], Sequence[DataFrame]]],
) -> None:
    """Catch a streaming query up with stored tables by splitting their new files into batches, published in order.

    Delivery is at-least-once because files are marked as replayed only at the end. After an interruption or a file
    rewrite, rows are published again and the queries deduplicate them. The file listing is held in driver memory, as
    it is for any scan.
    """
    spark = next(iter(splitters)).workspace.spark
    if all(storage.exists(spark, feed.folder) for feed in splitters):
        run_available_now(spark, writer)
    files_by_feed, feed_batches = {}, []
    for feed, split_fn in splitters.items():
        new_files_df = feed.new_files(data_dir)
        files, schema = new_files_df.collect(), TABLE_SCHEMAS[feed.table]
        files_by_feed[feed] = create_small_df(spark, files, new_files_df.schema)
        feed_batches.append(
            split_fn(spark.read.schema(schema).parquet(*(file.path for file in files)))
        )
    for step_batches in zip(*feed_batches, strict=True):
        for feed, batch_df in zip(splitters, step_batches, strict=True):
            feed.deliver(batch_df)
        run_available_now(spark, writer)
    for feed, files in files_by_feed.items():
        feed.mark_replayed(files)
