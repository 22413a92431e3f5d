import os

import pytest

from holdfast.operators import skew
from holdfast.session import build_session
from holdfast.sources.warehouse import Warehouse


@pytest.fixture(scope="session", autouse=True)
def spark():
    session = build_session(
        "holdfast-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.buffer.pageSize": "1m",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m"
            ),
            # Use a time zone with daylight saving to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(params=["plain", "salted"])
def plain_and_salted_joins(request, monkeypatch):
    """Run a test twice: with the defaults, then treating every key with more than three rows as a hot key."""
    if request.param == "salted":
        monkeypatch.setattr(skew, "MIN_ROWS_PER_SALT", 3)
        monkeypatch.setattr(skew, "shuffle_tasks", lambda spark: 10**9)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
