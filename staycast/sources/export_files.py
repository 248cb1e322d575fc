"""Read CSV export files into a DataFrame of numbered lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from staycast.sources.storage import materialize


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all files under ``path`` into the ``booking_lines`` schema, numbering lines from 1 within each file.

    Large files are split into blocks and read by multiple tasks. Lines get consecutive IDs within each block and are
    materialized so that task retries cannot change the IDs. Cumulative line counts per block then give the offsets
    that convert the IDs to line numbers.
    """
    block_keys = ["file_name", "block"]
    lines = materialize(
        spark.read.text(str(path)).selectExpr(
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS line_id",
            "value AS line_text",
        )
    )
    cumulative_line_count = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offsets = (
        lines.groupBy(*block_keys)
        .agg(count("*").alias("size"), F.max("line_id").alias("last_id"))
        .select(*block_keys, (cumulative_line_count - col("last_id")).alias("shift"))
    )
    return lines.join(offsets, block_keys).selectExpr(
        "file_name", "line_id + shift AS line_no", "line_text"
    )
