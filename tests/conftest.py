import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from staycast.operators.ordering import MIN_RANGE_ROWS_SETTING
from staycast.session import build_session, session_settings
from staycast.sources.workspace import Workspace
from tests import made_up_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # On tiny tables the JVM's optimising JIT compiler costs more time than it saves.
    os.environ.setdefault(
        "SPARK_SUBMIT_OPTS", "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    )
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    # Use a time zone with daylight saving time to expose results that depend on the session time zone.
    with session_settings(session, {"spark.sql.session.timeZone": "America/New_York"}):
        yield session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def hostile_dir(spark, tmp_path_factory) -> str:
    return made_up_tables.write_edge_case_tables(tmp_path_factory.mktemp("hostile"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory, sample_dir) -> str:
    """Dataset with the sample config tables (rules, groups and models) but no bookings, predictions or runs."""
    return made_up_tables.write_tables(
        tmp_path_factory.mktemp("empty"),
        **made_up_tables.read_config_tables(sample_dir)
    )


@pytest.fixture(scope="session")
def learnable_dir(spark, tmp_path_factory, sample_dir) -> str:
    """Dataset of bookings with a learnable label, plus invalid rows that models must exclude."""
    edge_cases = [
        made_up_tables.make_booking(9001, canceled=2),
        made_up_tables.make_booking(9002, dailyrateeuros=float("nan")),
        made_up_tables.make_booking(
            9003, arrivalmonth=12, arrivaldayofmonth=31, dailyrateusd=None
        ),
        made_up_tables.make_booking(
            9004, arrivalmonth=12, arrivaldayofmonth=31, canceled=None
        ),
        made_up_tables.make_booking(9005, arrivalhour=24.0),
        *[made_up_tables.make_booking(9006)] * 3,
    ]
    bookings = made_up_tables.make_learnable_bookings(1500) + edge_cases
    config_tables = made_up_tables.read_config_tables(sample_dir)
    return made_up_tables.write_tables(
        tmp_path_factory.mktemp("learnable"), bookings=bookings, **config_tables
    )


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "output"))


@pytest.fixture
def many_ranges(spark) -> Iterator[None]:
    """Force small inputs through the range-partitioned code path used for tables too large for one task."""
    with session_settings(spark, {MIN_RANGE_ROWS_SETTING: "5"}):
        yield


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain
