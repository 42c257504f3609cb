from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from mapgrove.operators import scaling
from mapgrove.session import build_session, session_setting
from tests.builders import write_tables
from tests.odd_tables import build_edge_case_tables
from tests.support import get_data_dir, get_query_plan

# The tests are too short to benefit from the JVM's optimizing JIT compiler.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "mapgrove tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JAVA_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so use one far from UTC.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Write a small version of every table, covering the edge cases the jobs must handle."""
    return write_tables(tmp_path_factory.mktemp("odd"), **build_edge_case_tables())


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the edge-case and sample datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def no_broadcast(spark, monkeypatch) -> Iterator[None]:
    """Make every broadcast size check fail, as it would on very large data."""
    monkeypatch.setattr(scaling, "BROADCAST_BYTES", 0)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture
def stage_plans(monkeypatch) -> list[str]:
    """Capture the query plan of every staging table written during the test."""
    plans, write_stage = [], scaling.write_stage
    monkeypatch.setattr(
        scaling,
        "write_stage",
        lambda df: plans.append(get_query_plan(df)) or write_stage(df),
    )
    return plans


@pytest.fixture
def many_partitions(spark) -> Iterator[None]:
    """Disable AQE partition coalescing so that groups are actually split across tasks."""
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        yield
