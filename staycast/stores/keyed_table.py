"""A merge-on-read Parquet table that supports upserts and exposes one current row per key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    desc_nulls_last,
    expr,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
)
from pyspark.sql.types import IntegralType, StructType

from staycast.functions.fragments import quoted
from staycast.operators.keys import first_per_key, union_all
from staycast.sources import storage
from staycast.sources.tables import create_small_df

MAX_PENDING_MERGES = 50

# Keeps a broadcast below 150 MB, assuming each key is a few numbers or a short string.
MAX_BROADCAST_KEYS = 1_000_000

_LOSSLESS_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


@dataclass(frozen=True)
class KeyedTable:
    """A table stored as numbered folders under ``path``: a snapshot followed by the changes merged since.

    A merge writes only the incoming rows, regardless of table size. Reads deduplicate by key, keeping the highest
    ``precedence`` (nulls rank lowest) and breaking ties by the latest merge, so merges are idempotent. Incomplete
    folders are ignored, so an interrupted merge leaves the previous state readable. Folders are immutable and never
    deleted. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    precedence: Sequence[str] = ()

    def exists(self) -> bool:
        return bool(self._live_folders())

    def read(self) -> DataFrame:
        """Return the current row for each key, or an empty DataFrame if nothing has been merged.

        Only rows with a changed key are shuffled, unless there are too many changes to broadcast their keys.
        """
        reader = self.spark.read.schema(self.schema)
        dfs = [
            reader.parquet(f"{self.path}/{folder}") for folder in self._live_folders()
        ]
        if len(dfs) < 2:
            return dfs[0] if dfs else create_small_df(self.spark, [], self.schema)
        snapshot, *deltas = (
            df.withColumn("_merge_no", lit(i)) for i, df in enumerate(dfs)
        )
        changes = union_all(deltas)
        if changes.count() > MAX_BROADCAST_KEYS:
            return self._winners(union_all([snapshot, changes]), "_merge_no").drop(
                "_merge_no"
            )
        unmatched_df, matched_df = self._apart(snapshot, changes)
        return union_all(
            [unmatched_df, self._winners(union_all([matched_df, changes]), "_merge_no")]
        ).drop("_merge_no")

    def merge(
        self,
        changes: DataFrame,
        one_row_per_key: bool = False,
        skip_unchanged: bool = False,
    ) -> None:
        """Upsert ``changes``, inserting new keys and replacing rows of equal or lower precedence.

        Set ``one_row_per_key`` if the input is already deduplicated to avoid a shuffle. ``skip_unchanged`` reads the
        table to filter out rows that it already contains, which is useful for full reloads.
        """
        rows = changes.selectExpr(*map(quoted, self.schema.names))
        rows = rows if one_row_per_key else self._winners(rows)
        live_folders = self._live_folders()
        with storage.scratch_scope(self.spark):
            rows = self._not_held(rows) if live_folders and skip_unchanged else rows
            self._add_folder(rows, "changes" if live_folders else "snapshot")
        if len(live_folders) >= MAX_PENDING_MERGES:
            self.compact()

    def compact(self) -> None:
        """Write the current rows as a new snapshot, so that reads are a plain scan again."""
        self._add_folder(self.read(), "snapshot")

    def _not_held(self, rows: DataFrame) -> DataFrame:
        """Return the rows that are new or changed relative to the current table.

        Only rows whose key is on both sides are compared, unless there are too many such keys to broadcast.
        """
        paths = [f"{self.path}/{folder}" for folder in self._live_folders()]
        range_filter = self._range_of(rows)
        if (
            self.spark.read.schema(self.schema)
            .parquet(*paths)
            .filter(range_filter)
            .limit(1)
            .count()
            == 0
        ):
            return rows
        current_df = self.read().filter(range_filter)
        key_cols = [quoted(name) for name in self.key]
        dfs = []
        common_keys, key_count = storage.materialize_and_count(
            current_df.select(*key_cols).intersect(rows.select(*key_cols))
        )
        if key_count == 0:
            return rows
        if key_count <= MAX_BROADCAST_KEYS:
            (_, current_df), (new_df, rows) = self._apart(
                current_df, common_keys
            ), self._apart(rows, common_keys)
            dfs.append(new_df)
        digest = unhex(sha2(to_json(struct("*"), _LOSSLESS_JSON_OPTIONS), 256))
        changed_df = rows.withColumn("_digest", digest).join(
            current_df.select(digest.alias("_digest")), "_digest", "left_anti"
        )
        return union_all([*dfs, changed_df.drop("_digest")])

    def _range_of(self, rows: DataFrame) -> str:
        """Build a SQL predicate covering the min/max range of each integral key and precedence column in ``rows``.

        Stored rows outside these ranges cannot match any input row, so Parquet can skip their row groups using column
        statistics.
        """
        candidate_cols = (*self.key, *self.precedence)
        integral_cols = [
            quoted(name)
            for name in candidate_cols
            if isinstance(self.schema[name].dataType, IntegralType)
        ]
        if not integral_cols:
            return "true"
        ranges = rows.select(
            *(array(F.min(name), F.max(name)) for name in integral_cols)
        ).first()
        return " AND ".join(
            (
                f"{name} IS NULL"
                if low is None
                else f"({name} IS NULL OR {name} BETWEEN {low} AND {high})"
            )
            for name, (low, high) in zip(integral_cols, ranges, strict=True)
        )

    def _apart(
        self, rows: DataFrame, lookup_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into (unmatched, matched) by key, broadcasting the keys of ``lookup_df`` to avoid a shuffle."""
        keys = broadcast(
            lookup_df.selectExpr(
                *(f"{quoted(name)} AS _key_{i}" for i, name in enumerate(self.key))
            )
        )
        join_condition = expr(
            " AND ".join(
                f"{quoted(name)} <=> _key_{i}" for i, name in enumerate(self.key)
            )
        )
        return rows.join(keys, join_condition, "left_anti"), rows.join(
            keys, join_condition, "left_semi"
        )

    def _winners(self, rows: DataFrame, *tie_breakers: str) -> DataFrame:
        order_cols = [*self.precedence, *tie_breakers] or self.key
        return first_per_key(
            rows, self.key, [desc_nulls_last(name) for name in order_cols]
        )

    def _add_folder(self, rows: DataFrame, kind: str) -> None:
        sequence_no = (
            max(
                (int(folder.partition("-")[0]) for folder in self._folders()), default=0
            )
            + 1
        )
        rows.write.options(**storage.WRITE_OPTIONS).parquet(
            f"{self.path}/{sequence_no:010d}-{kind}"
        )

    def _folders(self) -> list[str]:
        return [
            name
            for name in storage.list_names(self.spark, self.path)
            if name.endswith(("-snapshot", "-changes"))
        ]

    def _live_folders(self) -> list[str]:
        """Return the latest complete snapshot folder and the complete change folders after it, oldest first."""
        live_folders = []
        for folder in reversed(self._folders()):
            if storage.is_complete(self.spark, f"{self.path}/{folder}"):
                live_folders.append(folder)
                if folder.endswith("-snapshot"):
                    break
        return live_folders[::-1]
