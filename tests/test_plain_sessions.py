"""Tests that jobs apply the wide-table settings when the session does not already have them."""

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrameWriter
from staycast.jobs.drift import monthly_dataset_drift
from staycast.session import WIDE_TABLE_SETTINGS, session_settings
from tests.comparison import assert_same_rows, run_sql
from tests.made_up_tables import make_booking, write_tables

SPARK_DEFAULTS = {
    "spark.sql.codegen.hugeMethodLimit": "65535",
    "spark.sql.maxConcurrentOutputFileWriters": "0",
}

LATER_BOOKINGS = [
    *[make_booking(1, arrivalmonth=2, dailyrateeuros=float("nan"), partofgroup=None)]
    * 2,
    make_booking(1, arrivalmonth=3, adults=None),
    make_booking(2, arrivalmonth=3, arrivalhour=None),
    make_booking(3, arrivalmonth=None),
]
EDGE_CASE_BOOKINGS = [
    *(make_booking(i, arrivalmonth=1, adults=i) for i in range(5)),
    *LATER_BOOKINGS,
]


def get_wide_table_settings(spark) -> dict[str, str]:
    return {key: spark.conf.get(key) for key in WIDE_TABLE_SETTINGS}


@pytest.fixture
def settings_by_column(spark, monkeypatch) -> Iterator[dict[str, dict[str, str]]]:
    """Apply Spark's defaults and record the settings in effect when each column is first written."""
    recorded_settings = {}
    write_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        for name in writer._df.columns:
            recorded_settings.setdefault(name, get_wide_table_settings(spark))
        write_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    with session_settings(spark, SPARK_DEFAULTS):
        yield recorded_settings


@pytest.mark.parametrize(
    "bookings",
    [EDGE_CASE_BOOKINGS, LATER_BOOKINGS, []],
    ids=["odd", "no baseline", "empty"],
)
def test_drift_job_applies_wide_table_settings_for_jit_compilation(
    spark, tmp_path, settings_by_column, bookings
):
    data_dir = write_tables(tmp_path, bookings=bookings)
    drift_df = monthly_dataset_drift(spark, data_dir)

    assert_same_rows(
        drift_df.toArrow(), run_sql(data_dir, "FROM @monthly_dataset_drift")
    )
    assert (
        settings_by_column["value"]
        == settings_by_column["drift_share"]
        == WIDE_TABLE_SETTINGS
    )
    assert get_wide_table_settings(spark) == SPARK_DEFAULTS
