"""Tests for keyed operations below and above the broadcast threshold."""

import pytest
from pyspark.sql.functions import count, desc, spark_partition_id

from staycast.operators import keys


@pytest.fixture
def rows(spark):
    """Return skewed data: key 0 has a third of the rows, keys 1 and 2 have two each, and the rest are unique."""
    return spark.range(0, 300, 1, 4).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 297) AS key"
    )


@pytest.fixture(params=["few keys", "many keys"])
def can_broadcast(request, monkeypatch) -> bool:
    if request.param == "many keys":
        monkeypatch.setattr(keys, "MAX_BROADCAST_ROWS", 2)
    return request.param == "few keys"


def test_materialized_lookup_broadcasts_only_within_threshold(
    rows, can_broadcast, plan_of
):
    joined_df = keys.materialize_and_lookup(
        rows, rows.groupBy("key").count().filter("count > 1"), ["key"], "left"
    )

    assert dict(joined_df.groupBy("count").agg(count("*")).collect()) == {
        100: 100,
        2: 4,
        None: 196,
    }
    plan = plan_of(joined_df)
    assert ("BroadcastExchange" in plan, "hashpartitioning" in plan) == (
        can_broadcast,
        not can_broadcast,
    )


def test_selects_first_row_per_key_with_and_without_broadcast(rows, can_broadcast):
    deduplicated_df = keys.first_per_mostly_unique_key(
        rows, ["key"], [desc("id")]
    ).select("key", "id")
    assert sorted(deduplicated_df.collect()) == sorted(
        rows.groupBy("key").max("id").collect()
    )


def test_repeat_rows_distributes_copies_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(keys, "COPIES_PER_CHUNK", 10)
    repeated_df = keys.repeat_rows(
        spark.range(0, 2, 1, 1).selectExpr("id", "1 + 804 * id AS copies"), "copies"
    )
    assert dict(repeated_df.groupBy("id").count().collect()) == {0: 1, 1: 805}
    assert (
        max(
            row_count
            for _, row_count in repeated_df.groupBy(spark_partition_id())
            .count()
            .collect()
        )
        <= 110
    )
