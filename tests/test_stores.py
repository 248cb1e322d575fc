from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from staycast.jobs import runs
from staycast.sources.tables import collect_bounded, read_table, create_small_df
from staycast.stores import keyed_table
from staycast.stores.feature_store import FeatureStore
from staycast.stores.keyed_table import KeyedTable
from staycast.stores.tracking import tracked_run
from tests.comparison import assert_same_rows
from tests.made_up_tables import make_booking, write_tables

ROW_SCHEMA = "id bigint, revision bigint, note string"


@pytest.fixture
def table(spark, workspace) -> KeyedTable:
    seeded_table = KeyedTable(
        spark,
        workspace.path("table"),
        StructType.fromDDL(ROW_SCHEMA),
        ["id"],
        ["revision"],
    )
    seeded_table.merge(
        create_small_df(
            spark, [(1, None, "first"), (2, 5, "first"), (2, 4, "older")], ROW_SCHEMA
        )
    )
    return seeded_table


def test_merge_upserts_entire_row_with_highest_precedence(spark, table):
    table.merge(
        create_small_df(
            spark, [(1, 0, None), (2, 3, "stale"), (3, 1, "new")], ROW_SCHEMA
        )
    )
    expected = [(1, 0, None), (2, 5, "first"), (3, 1, "new")]
    assert sorted(table.read().collect()) == expected

    table.compact()

    assert sorted(table.read().collect()) == expected
    assert all("-snapshot/" in file for file in table.read().inputFiles())


@pytest.mark.parametrize("key_limit", [0, 10])
def test_read_after_small_merge_shuffles_only_changed_keys(
    spark, table, monkeypatch, plan_of, key_limit
):
    monkeypatch.setattr(keyed_table, "MAX_BROADCAST_KEYS", key_limit)
    table.merge(create_small_df(spark, [(None, 0, "keyless")], ROW_SCHEMA))
    table.compact()
    table.merge(
        create_small_df(spark, [(None, 1, "later"), (2, 6, "later")], ROW_SCHEMA)
    )

    assert set(table.read().collect()) == {
        (1, None, "first"),
        (2, 6, "later"),
        (None, 1, "later"),
    }
    plan_above_exchange, _, plan_below_exchange = plan_of(table.read()).partition(
        "+- Exchange"
    )
    assert (
        "LeftAnti" in plan_above_exchange and "LeftSemi" in plan_below_exchange
    ) == bool(key_limit)


def test_failed_merge_preserves_previous_state(spark, table):
    failing_df = spark.range(0, 8, 1, 8).selectExpr(
        "id", "9L AS revision", "IF(id < 7, 'x', raise_error('lost')) AS note"
    )
    with pytest.raises(PySparkException, match="lost"):
        table.merge(failing_df, one_row_per_key=True)
    assert sorted(table.read().collect()) == [(1, None, "first"), (2, 5, "first")]

    table.merge(create_small_df(spark, [(3, 1, "after")], ROW_SCHEMA))
    assert table.read().count() == 3


def test_feature_group_schema_is_immutable_per_version(workspace):
    store = FeatureStore(workspace)
    store.get_or_create("guests", StructType.fromDDL("adults bigint"), version=1)
    store.get_or_create("guests", StructType.fromDDL("babies bigint"), version=2)

    assert store.get("guests", 1).columns == ["adults"]
    with pytest.raises(ValueError, match="new version"):
        store.get_or_create("guests", StructType.fromDDL("babies bigint"), version=1)


def write_guest_tables(data_dir: Path, ids: range) -> str:
    columns = [
        ("guests", position, name, None)
        for position, name in enumerate(["bookingid", "adults", "babies"])
    ]
    return write_tables(
        data_dir,
        bookings=[make_booking(i, adults=i, babies=-i) for i in ids],
        feature_columns=columns,
    )


@pytest.mark.parametrize(
    "job",
    [
        runs.append_run_log,
        runs.register_model_versions,
    ],
)
def test_job_is_idempotent(spark, hostile_dir, workspace, job):
    first_result = job(spark, hostile_dir, workspace.root).toArrow()
    assert_same_rows(job(spark, hostile_dir, workspace.root).toArrow(), first_result)


def test_failed_runs_are_recorded_with_logged_data(spark, workspace):
    with pytest.raises(ValueError, match="already logged"), tracked_run(
        workspace, "outer", "workflow"
    ) as outer:
        with outer.child("inner", "training") as inner:
            inner.log_metrics({"f1": 0.5, "undefined": None})
        outer.log_params({"depth": 3})
        outer.log_params({"depth": 4})

    runs_df = read_table(spark, workspace.root, "tracking_runs").select(
        "run_name", "run_status", "parent_run_id"
    )
    assert sorted(runs_df.collect()) == [
        ("inner", "FINISHED", outer.run_id),
        ("outer", "FAILED", None),
    ]
    assert read_table(spark, workspace.root, "run_metrics").select(
        "run_id", "metric_value"
    ).collect() == [(inner.run_id, 0.5)]


def test_collect_bounded_raises_above_row_limit(spark):
    with pytest.raises(ValueError, match="at most 10 rules"):
        collect_bounded(spark.range(11), "rules", 10)
