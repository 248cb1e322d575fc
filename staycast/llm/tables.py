"""Helpers for materializing intermediate tables and for skew-resistant joins of inputs of any size."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from staycast.operators.keys import first_per_key
from staycast.session import session_settings
from staycast.sources.storage import create_scratch_folder, scratch_scope

# Keeps a broadcast below 50 MB, assuming rows with only a few numeric columns.
MAX_BROADCAST_ROWS = 500_000

# Shuffle files are never read again once the table is written, so they are safe to delete.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` to shared scratch storage, which survives executor loss, free its shuffle files and read it back."""
    spark = df.sparkSession
    path = f"{folder or create_scratch_folder(spark)}/rows"
    with session_settings(spark, SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def stored_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its result and then delete its intermediate tables."""

    @wraps(operator)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        folder = create_scratch_folder(rows.sparkSession)
        with scratch_scope(rows.sparkSession):
            return materialize(operator(rows, *args, **kwargs), folder)

    return wrapper


def with_join_hint(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Hint a narrow table for a broadcast join if small, else for a sort-merge join, which Spark can split on skew.

    If the row count ``rows`` is not given, the table is materialized and counted.
    """
    if rows is None:
        df = materialize(df)
        rows = df.count()
    return df.hint("broadcast" if rows <= MAX_BROADCAST_ROWS else "merge")


def collect_per_document(details: DataFrame, name: str) -> DataFrame:
    """Aggregate narrow detail rows into one sorted array of structs per ``doc_id`` and apply ``with_join_hint``."""
    details = materialize(details)
    fields = struct(*(column for column in details.columns if column != "doc_id"))
    return with_join_hint(
        details.groupBy("doc_id").agg(sort_array(collect_list(fields)).alias(name)),
        details.count(),
    )


def deduplicate_by_id(
    df: DataFrame, id_column: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest ``content`` for each id.

    The duplicate check reads only the id column. An input with few partitions is repartitioned across all cores.
    """
    rows = df.filter(col(id_column).isNotNull())
    num_duplicate_ids, num_partitions = (
        rows.select(id_column, spark_partition_id().alias("task"))
        .groupBy(id_column)
        .agg(count("*").alias("rows"), F.min("task").alias("task"))
        .agg(count_if(col("rows") > 1), approx_count_distinct("task"))
        .first()
    )
    if num_duplicate_ids:
        keyed_rows = rows.select(
            col(id_column).alias("id"),
            col(content).alias("content"),
            struct("*").alias("row"),
        )
        rows = first_per_key(
            keyed_rows, ["id"], [desc("content"), to_json("row")]
        ).select("row.*")
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism, id_column)
        if 2 * num_partitions <= parallelism
        else rows
    )


def select_document_texts(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``doc_id`` as a long, ``text`` with nulls as empty strings, and any extra columns, deduplicated by id."""
    unique_docs = deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), "text", *extra_columns)
    )
    return unique_docs.withColumn("text", coalesce("text", lit("")))


def tile(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_weight: Column,
    right_weight: Column,
) -> tuple[DataFrame, DataFrame]:
    """Salt and replicate each key's rows into bounded-size tiles so that each left-right pair is in exactly one tile.

    A weight is the fraction of a tile's capacity for that side that one row uses. Both results get a ``tile`` struct
    column to join or cogroup on. Keys missing from either side are dropped. Each input is read twice.
    """
    sides = {"left": (left, left_weight), "right": (right, right_weight)}
    left_bucket_counts, right_bucket_counts = (
        rows.groupBy(key).agg(
            greatest(ceil(F.sum(weight)), lit(1)).alias(f"{side}_parts")
        )
        for side, (rows, weight) in sides.items()
    )
    bucket_counts = with_join_hint(left_bucket_counts.join(right_bucket_counts, key))

    def assign_tiles(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        return (
            rows.join(bucket_counts, key)
            .withColumn(f"{side}_part", pmod(xxhash64(*rows.columns), f"{side}_parts"))
            .withColumn(
                f"{other_side}_part",
                explode(sequence(lit(0), col(f"{other_side}_parts") - 1)),
            )
            .select(*rows.columns, struct(key, "left_part", "right_part"))
            .toDF(*rows.columns, "tile")
        )

    return assign_tiles(left, "left", "right"), assign_tiles(right, "right", "left")
