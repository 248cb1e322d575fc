"""Tests for late duplicates and query restarts. Streaming results are compared with SQL in the general job tests."""

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from staycast.schemas import TABLE_SCHEMAS
from staycast.session import session_settings
from staycast.sources.storage import list_names, get_shared_folder
from staycast.sources.tables import create_small_df
from staycast.stores.keyed_table import KeyedTable
from staycast.streaming import queries
from staycast.streaming.feeds import STATE_PARTITIONS_SETTING, Feed, run_available_now
from tests.made_up_tables import day


@pytest.fixture(autouse=True)
def two_state_partitions(spark):
    with session_settings(spark, {STATE_PARTITIONS_SETTING: "2"}):
        yield


def deliver(feed: Feed, rows: list[tuple]) -> None:
    feed.deliver(create_small_df(feed.workspace.spark, rows, TABLE_SCHEMAS[feed.table]))


def test_deduplicates_metrics_regardless_of_lateness(spark, workspace):
    feed = Feed(workspace, "run_metrics")
    query = queries.track_best_trials(feed.read(), workspace)
    old, new, older = (
        ("run", "val_f1_score", 0.5, day(offset), 0) for offset in (1, 900, 0)
    )

    for rows in ([old, new], [old, older]):
        deliver(feed, rows)
        run_available_now(spark, query.writer)

    assert query.read().collect() == [("run", 3, 0.5, day(0), day(900))]
    assert list_names(spark, workspace.path("checkpoints/best_trials/state/0")) == [
        "0",
        "1",
        "_metadata",
    ]


def test_joins_outcome_that_arrives_before_its_prediction(spark, workspace):
    predictions = Feed(workspace, "prediction_log")
    outcomes = Feed(workspace, "booking_outcomes")
    query = queries.match_outcomes(
        predictions.read(), outcomes.read(), workspace, hot_bookings={7: 2}
    )
    outcome_rows = [(7, 1, day(offset)) for offset in (-1, 0, 45, 45.001)]

    deliver(outcomes, outcome_rows)
    run_available_now(spark, query.writer)
    deliver(outcomes, outcome_rows)
    deliver(
        predictions,
        [(prediction_id, 7, 3, day(0), 1, 0.9) for prediction_id in range(6)] * 2,
    )
    restarted_with_new_salts = queries.match_outcomes(
        predictions.read(), outcomes.read(), workspace, salts=50
    )
    run_available_now(spark, restarted_with_new_salts.writer)

    assert (
        sorted(row.reported_at for row in query.read().collect())
        == [day(0)] * 6 + [day(45)] * 6
    )


def test_deduplicates_outcomes_when_booking_becomes_hot_key(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(queries, "HOT_PREDICTIONS", 3)
    monkeypatch.setattr(queries, "MAX_BROADCAST_ROWS", 0)
    predictions = Feed(workspace, "prediction_log")
    outcomes = Feed(workspace, "booking_outcomes")
    query = queries.match_outcomes(predictions.read(), outcomes.read(), workspace)
    deliver(
        predictions,
        [(prediction_id, 7, 3, day(0), 1, 0.9) for prediction_id in range(3)],
    )
    deliver(outcomes, [(7, 1, day(1))])
    run_available_now(spark, query.writer)
    deliver(
        predictions,
        [(prediction_id, 7, 3, day(0), 1, 0.9) for prediction_id in range(9)],
    )
    deliver(outcomes, [(7, 1, day(1)), (7, 0, day(2))])

    with monkeypatch.context() as failure_patch, pytest.raises(StreamingQueryException):
        failure_patch.delattr(queries, "_matches")
        run_available_now(spark, query.writer)
    run_available_now(spark, query.writer)

    assert sorted(query.read().select("prediction_id", "canceled").collect()) == [
        divmod(i, 2) for i in range(18)
    ]
    assert spark.read.parquet(workspace.path("seen_outcomes")).count() == 2
