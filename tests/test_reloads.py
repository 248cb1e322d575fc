"""Tests for merges that skip unchanged rows."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from staycast.sources.tables import create_small_df
from staycast.stores import keyed_table
from tests.made_up_tables import make_booking, write_tables

SCHEMA = "id bigint, value string"
REVISION_SCHEMA = "id bigint, revision bigint, value string"
EDGE_CASE_REVISIONS = [
    (None, None, None),
    (1, None, "a"),
    (2, 5, None),
    (-(2**63), 2**63 - 1, ""),
]


def get_reload_changes(
    spark, path: str, existing: list[tuple], reloaded: list[tuple]
) -> list[tuple]:
    table = keyed_table.KeyedTable(spark, path, StructType.fromDDL(SCHEMA), ["id"])
    for rows in (existing, reloaded):
        table.merge(create_small_df(spark, rows, SCHEMA), skip_unchanged=True)
    return spark.read.parquet(f"{path}/*-changes").orderBy("id").collect()


@pytest.mark.parametrize("most_keys", [0, 10])
def test_only_new_and_changed_rows_are_written(
    spark, workspace, monkeypatch, most_keys
):
    monkeypatch.setattr(keyed_table, "MAX_BROADCAST_KEYS", most_keys)
    existing = [(None, "a"), (1, "a"), (2, "a"), (4, "a")]
    reloaded = [(None, "a"), (1, "a"), (2, None), (3, "a")]
    assert get_reload_changes(spark, workspace.root, existing, reloaded) == [
        (2, None),
        (3, "a"),
    ]


def test_rows_with_new_keys_are_not_hashed(spark, workspace, monkeypatch):
    monkeypatch.delattr(F, "sha2")
    assert get_reload_changes(spark, workspace.root, [(1, "a")], [(2, "a")]) == [
        (2, "a")
    ]


@pytest.mark.parametrize(
    ("reloaded", "written"),
    [
        ([], []),
        (EDGE_CASE_REVISIONS, []),
        ([(None, None, None)], []),
        ([(1, None, "a"), (2, 5, "b")], [(2, 5, "b")]),
        ([(2, 6, None), (2, 6, None)], [(2, 6, None)]),
    ],
)
def test_skips_unchanged_rows_with_boundary_values_and_nulls(
    spark, workspace, reloaded, written
):
    table = keyed_table.KeyedTable(
        spark, workspace.root, StructType.fromDDL(REVISION_SCHEMA), ["id"], ["revision"]
    )
    for rows in (EDGE_CASE_REVISIONS, reloaded):
        table.merge(create_small_df(spark, rows, REVISION_SCHEMA), skip_unchanged=True)
    assert spark.read.parquet(f"{workspace.root}/*-changes").collect() == written


def test_string_key_does_not_require_range_filter(spark, workspace):
    table = keyed_table.KeyedTable(
        spark, workspace.root, StructType.fromDDL(SCHEMA), ["value"]
    )
    for rows in ([(1, "a"), (2, None)], [(1, "a"), (2, None), (3, "")]):
        table.merge(create_small_df(spark, rows, SCHEMA), skip_unchanged=True)
    assert spark.read.parquet(f"{workspace.root}/*-changes").collect() == [(3, "")]
