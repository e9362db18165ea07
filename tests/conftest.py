import pytest

from sunfleet.operators.lookup import BROADCAST_LIMIT_SETTING
from sunfleet.session import build_session, default_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving time to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable broadcast joins and treat every join key with more than 50 rows as skewed."""
    monkeypatch.setattr("sunfleet.operators.lookup.JOIN_ROWS_PER_CHUNK", 50)
    with default_settings(
        spark,
        {BROADCAST_LIMIT_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield
