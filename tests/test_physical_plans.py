"""Tests for the physical plan properties that let jobs scale to much larger tables."""

import re

import pytest
from pyspark.sql.functions import expr

from staycast.jobs.inputs import load_booking_split
from staycast.jobs.loading import csv_header_check, csv_type_inference
from staycast.jobs.monitoring import confusion_matrices
from staycast.operators import keys
from staycast.operators.features import get_latest_bookings, prepare_bookings
from staycast.operators.keys import lookup
from staycast.session import session_settings
from staycast.sources.tables import read_table
from tests.comparison import assert_same_rows, run_sql
from tests.made_up_tables import make_booking, write_tables

LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.mark.parametrize(
    ("name", "comparison"),
    [("train", "LessThanOrEqual"), ("test", "GreaterThanOrEqual")],
)
def test_prepared_slice_uses_predicate_pushdown_without_shuffle(
    spark, sample_dir, plan_of, name, comparison
):
    plan = plan_of(
        prepare_bookings(load_booking_split(spark, sample_dir).rows(name)).select(
            "totalstaydays"
        )
    )

    assert "Exchange" not in plan and "Python" not in plan
    assert re.search(rf"PushedFilters: .*{comparison}\(arrivalmonth", plan)
    assert re.search(r"ReadSchema: (.*)", plan)[1].count(":") == 6


def test_ids_are_partially_deduplicated_before_shuffle(spark, sample_dir, plan_of):
    assert re.search(
        r"row_number\(\), 1, Partial",
        plan_of(get_latest_bookings(read_table(spark, sample_dir, "bookings"))),
    )


def test_evaluation_prunes_unused_columns(spark, sample_dir, plan_of):
    assert "score" not in " ".join(
        re.findall(r"ReadSchema: .*", plan_of(confusion_matrices(spark, sample_dir)))
    )


def test_lookup_uses_skew_join_for_hot_key(spark, plan_of):
    facts_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    lookup_df = spark.range(60_000).groupBy(expr("id div 2 AS key")).count()
    with session_settings(spark, LARGE_DATA_SETTINGS):
        joined_df = lookup(facts_df, lookup_df, ["key"], "left")
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize("job", [csv_header_check, csv_type_inference])
def test_job_uses_skew_join_above_broadcast_threshold(
    spark, tmp_path, monkeypatch, plan_of, job
):
    file_names = ["huge" if i % 2 else f"file{i % 100}" for i in range(4000)]
    lines = [(name, i, f"{i**3},{i**5}") for i, name in enumerate(file_names)]
    bookings = [
        make_booking(i % 2 * (i // 4), arrivalhour=i / 200, dailyrateusd=i / 7)
        for i in range(4000)
    ]
    source_dir = write_tables(
        tmp_path / "whole", booking_lines=lines, bookings=bookings
    )
    for table in ("booking_lines", "bookings"):
        read_table(spark, source_dir, table).repartition(8).write.parquet(
            str(tmp_path / f"{table}.parquet")
        )
    monkeypatch.setattr(keys, "MAX_BROADCAST_ROWS", 1)

    with session_settings(spark, LARGE_DATA_SETTINGS):
        result_df = job(spark, str(tmp_path))
        assert_same_rows(
            result_df.toArrow(), run_sql(source_dir, f"FROM @{job.__name__}")
        )
        assert "skew=true" in plan_of(result_df)
