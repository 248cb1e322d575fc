"""Skew-tolerant helpers for deduplicating, joining and replicating rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, expr, greatest

from staycast.sources.storage import materialize_and_count

# Assumes rows of at most a few hundred bytes, which keeps a broadcast below 100 MB.
MAX_BROADCAST_ROWS = 200_000
COPIES_PER_CHUNK = 10_000


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row in the given order.

    Spark runs this as a window group limit before and after the shuffle, so each task emits at most one row per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def first_per_mostly_unique_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Like ``first_per_key``, but optimised for wide rows whose key is never null and rarely duplicated.

    Duplicate keys are detected from the key columns alone. If they are few enough to broadcast, only their rows are
    sorted and shuffled.
    """
    duplicate_keys, key_count = materialize_and_count(
        df.groupBy(*key).count().filter("count > 1").drop("count")
    )
    if key_count > MAX_BROADCAST_ROWS:
        return first_per_key(df, key, order)
    unique_df, duplicates_df = (
        df.join(broadcast(duplicate_keys), list(key), how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.unionByName(first_per_key(duplicates_df, key, order))


def lookup(
    facts: DataFrame, per_key: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``facts`` to a DataFrame that was just aggregated by the join key.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, but Spark would
    reuse the aggregate's output partitioning. Recomputing the key hides that partitioning from the planner, so the
    hot key is split. Spark decides from the size of ``per_key`` whether to broadcast it.
    """
    return facts.join(_with_recomputed_key(per_key, key), list(key), how)


def _with_recomputed_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return df.withColumns({name: greatest(name, name) for name in key})


def materialize_and_lookup(
    facts: DataFrame, per_key: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like ``lookup``, for a narrow lookup table that is usually small but whose size Spark cannot estimate up front.

    The table is materialized and counted first. If small, it is broadcast to avoid shuffling ``facts``; otherwise a
    sort-merge join with skew handling is used. Spark skips skew handling when that saves a shuffle for a downstream
    aggregate on the same key, so the result's partitioning is hidden from the planner too.
    """
    materialized_df, row_count = materialize_and_count(per_key)
    if row_count <= MAX_BROADCAST_ROWS:
        return facts.join(broadcast(materialized_df), list(key), how)
    return _with_recomputed_key(
        facts.join(materialized_df.hint("merge"), list(key), how), key
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times and drop that column. Counts must be positive.

    Rows are split into chunks and repartitioned before the final explode. Spark cannot balance this itself, because it
    only sees their size before the explode.
    """
    chunks = df.withColumn(
        "_left", explode(expr(f"sequence({count_col}, 1, -{COPIES_PER_CHUNK})"))
    )
    repartitioned_df = chunks.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    copy_index = explode(expr(f"sequence(1, least(_left, {COPIES_PER_CHUNK}))"))
    return repartitioned_df.withColumn("_copy", copy_index).drop(
        count_col, "_left", "_copy"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
