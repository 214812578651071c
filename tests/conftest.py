import pytest

from lightyard.session import build_session
from tests.odd_fleet import write_edge_case_fleet


@pytest.fixture(scope="session")
def spark():
    """Create a SparkSession in a time zone with DST, to catch time-zone-dependent results."""
    session = build_session(
        "local[4]",
        **{
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
            # Test queries are too short to benefit from the optimizing (C2) JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def odd_fleet(tmp_path_factory):
    return write_edge_case_fleet(str(tmp_path_factory.mktemp("odd_fleet")), seed=1)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)
