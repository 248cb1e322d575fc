"""Tests for converting training rows into blocks of binned features."""

import numpy as np
from pyspark.sql.functions import col, lit

from staycast.models.binning import build_binned_blocks
from staycast.sources.tables import create_small_df
from tests.made_up_tables import INF, NAN


def test_bins_include_upper_edge_and_missing_values_go_to_last_bin(spark):
    values = [-INF, -0.0, 0.5, 1.0, 1.5, INF, NAN, None]
    df = create_small_df(spark, enumerate(values), "id bigint, value double")
    [(keys, _, bins)] = build_binned_blocks(
        df, col("id"), lit(0), {"value": np.array([0.0, 1.0])}, 8
    ).collect()
    assert bins[0, np.argsort(keys)].tolist() == [0, 0, 1, 1, 2, 2, 2, 2]


def test_rows_are_balanced_across_partitions(spark):
    blocks_rdd = build_binned_blocks(
        spark.range(0, 50_000, 1, 1), col("id"), lit(0), {"id": np.array([9.5])}, 50_000
    )
    partition_sizes = blocks_rdd.mapPartitions(
        lambda blocks: [sum(len(keys) for keys, _, _ in blocks)]
    ).collect()
    assert sum(partition_sizes) == 50_000 and max(partition_sizes) <= 1.1 * min(
        partition_sizes
    )
