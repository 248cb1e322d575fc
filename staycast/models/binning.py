"""Bin features to one byte each and cache the rows in blocks on the executors for multi-pass tree training."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, Row, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from staycast.functions.fragments import quoted
from staycast.models.tree_growth import NUM_BINS

# Only the bin edges are computed from a sample, as in MLlib, which samples 10,000 rows for them.
EDGE_SAMPLE_ROWS = 50_000
MIN_TASK_ROWS = 25_000
MAX_TASK_ROWS = 1_000_000

# Each pass waits for its largest task, so rows are shuffled in chunks much smaller than a partition to limit skew.
CHUNK_ROWS = 2_000

# Every tree rereads a block's bins, so they should fit in a core's CPU cache.
MAX_BLOCK_ROWS = 50_000
MAX_BLOCK_BYTES = 1_000_000

BinEdges = Mapping[str, np.ndarray]


def compute_bin_edges(
    df: DataFrame, features: Sequence[str], num_rows: int
) -> BinEdges:
    """Return ascending bin edges per feature. The result does not depend on partitioning or row order."""
    sampled_df = df.where(
        pmod(xxhash64("row_pos"), lit(max(num_rows, 1))) < EDGE_SAMPLE_ROWS
    )
    sample = sampled_df.select(*as_doubles(features)).toArrow()
    return {
        name: _edges(column.to_numpy())
        for name, column in zip(features, sample.columns, strict=True)
    }


def _edges(sample: np.ndarray) -> np.ndarray:
    """Return the midpoints between distinct values, or if there are too many, those closest to equal-frequency bins."""
    values, counts = np.unique(sample[~np.isnan(sample)], return_counts=True)
    values = np.nan_to_num(values)
    midpoints = values[:-1] / 2 + values[1:] / 2
    if len(midpoints) < NUM_BINS:
        return midpoints
    steps = np.arange(1, NUM_BINS)
    nearest = np.searchsorted(
        (np.cumsum(counts) - counts / 2)[1:],
        steps * counts.sum() / NUM_BINS,
        side="right",
    )
    distinct = np.maximum.accumulate(nearest - steps) + steps
    return midpoints[distinct[distinct < len(midpoints)]]


def as_doubles(features: Iterable[str]) -> list[Column]:
    return [
        expr(f"nvl(double({quoted(name)}), double('nan')) AS x{i}")
        for i, name in enumerate(features)
    ]


def choose_task_count(spark: SparkSession, num_rows: int) -> int:
    """Return the task count for a pass over ``num_rows``. Fewer is better: each sends sums for all active nodes."""
    cores = spark.sparkContext.defaultParallelism
    return max(
        2,
        min(
            num_rows // MIN_TASK_ROWS,
            cores * math.ceil(num_rows / cores / MAX_TASK_ROWS),
        ),
    )


def build_binned_blocks(
    df: DataFrame, key: Column, label: Column, edges: BinEdges, num_rows: int
) -> RDD:
    """Bin all rows into evenly partitioned (keys, labels, bins) blocks. Null and NaN go to the last bin."""
    thresholds = list(edges.values())
    num_tasks = choose_task_count(df.sparkSession, num_rows)
    chunks_per_block = max(
        1, min(MAX_BLOCK_ROWS, MAX_BLOCK_BYTES // len(thresholds)) // CHUNK_ROWS
    )

    def pack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, labels, *columns = (column.to_numpy() for column in batch.columns)
            bins = np.empty((len(columns), len(keys)), np.uint8)
            # With so few thresholds, one vectorized comparison per threshold is faster than a binary search per value.
            for feature_bins, column, feature_edges in zip(
                bins, columns, thresholds, strict=True
            ):
                feature_bins[:] = len(feature_edges)
                for edge in feature_edges:
                    feature_bins -= (column <= edge).view(np.uint8)
            arrays = {"keys": keys, "labels": labels, "bins": bins}
            for start in range(0, len(keys), CHUNK_ROWS):
                chunk = slice(start, start + CHUNK_ROWS)
                yield pa.record_batch(
                    {
                        name: [array[..., chunk].tobytes()]
                        for name, array in arrays.items()
                    }
                )

    def unpack_chunks(chunks: Iterable[Row]) -> Iterator[tuple]:
        chunks = iter(chunks)
        while block_chunks := list(islice(chunks, chunks_per_block)):
            keys, labels, bins = zip(*block_chunks, strict=True)
            columns = np.hstack(
                [
                    np.frombuffer(buffer, np.uint8).reshape(len(thresholds), -1)
                    for buffer in bins
                ]
            )
            yield np.frombuffer(b"".join(keys), np.int64), np.frombuffer(
                b"".join(labels), np.uint8
            ), columns

    selected_df = df.select(
        key.alias("key"), label.cast("tinyint").alias("label"), *as_doubles(edges)
    )
    packed_df = selected_df.mapInArrow(
        pack_chunks, "keys binary, labels binary, bins binary"
    )
    return packed_df.repartition(num_tasks).rdd.mapPartitions(unpack_chunks)


@contextmanager
def persisted(blocks: RDD) -> Iterator[RDD]:
    """Persist blocks on the executors for the duration of a ``with`` block. Lost ones are recomputed from lineage.

    Blocks are already dense byte arrays, so they are stored uncompressed: compression would cost more than a pass.
    """
    blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield blocks
    finally:
        blocks.unpersist()


def build_node_table(
    trees: Iterable[tuple[int, np.ndarray]], edges: BinEdges
) -> pd.DataFrame:
    """Convert (id, tree) pairs to an ensemble node table, with thresholds in feature units and mean target values."""
    tree_ids, node_arrays = zip(*trees, strict=True)
    nodes = np.concatenate(node_arrays)
    thresholds = np.full((len(edges), NUM_BINS + 1), np.nan)
    for row, values in zip(thresholds, edges.values(), strict=True):
        row[: len(values)] = values
    return pd.DataFrame(
        {
            "tree_id": np.repeat(tree_ids, [len(tree) for tree in node_arrays]),
            "node_no": nodes["no"].astype(np.int64),
            "feature": np.where(
                nodes["cut"] < NUM_BINS,
                np.array(list(edges), dtype=object)[nodes["feature"]],
                None,
            ),
            "threshold": thresholds[nodes["feature"], nodes["cut"]],
            "train_rows": nodes["totals"].real.astype(np.int64),
            "value": nodes["totals"].imag.astype(float) / nodes["totals"].real,
            "gain": nodes["gain"].astype(float),
        }
    )
