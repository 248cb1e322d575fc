import pytest

from staycast.llm import decontamination, tables
from staycast.session import session_settings


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Disable broadcast joins so that small tables use the same shuffle joins as large ones."""
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_INDEX_ROWS", -1)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
