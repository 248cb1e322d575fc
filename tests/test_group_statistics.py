"""Tests for the statistics stored with feature groups."""

import math

import pytest
from staycast.operators import profiles
from staycast.sources.tables import create_small_df
from tests.comparison import assert_same_rows
from tests.made_up_tables import make_booking, write_tables

EDGE_CASE_ROWS = [
    ("a", None, None, None),
    ("a", math.nan, None, ""),
    ("a", math.inf, None, "x"),
    ("a", -0.0, None, "x"),
    *[("a", 2.5, None, "y")] * 2,
    ("b", -7.0, 3, None),
    ("b", -7.0, 2**62, "x"),
    ("unlisted", 100.0, 1, "x"),
    (None, -100.0, 1, "x"),
]


@pytest.mark.parametrize(
    ("rows", "columns"),
    [
        (EDGE_CASE_ROWS, ["nights", "note", "rate"]),
        (EDGE_CASE_ROWS, ["note"]),
        ([], ["rate", "note"]),
    ],
)
def test_precomputed_summary_stats_do_not_change_histograms(spark, rows, columns):
    df = create_small_df(
        spark, rows, "part string, rate double, nights bigint, note string"
    )
    groups = {"part": ["a", "b"]}
    actual_df = profiles.compute_histograms(
        df,
        columns,
        groups,
        profiles.compute_summary_stats(df, ["rate", "nights"], ["part"]),
    )
    assert_same_rows(
        actual_df.toArrow(), profiles.compute_histograms(df, columns, groups).toArrow()
    )
