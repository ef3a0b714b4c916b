from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from postkin.session import build_session
from postkin.sources.folders import Folder
from tests.awkward_data import make_edge_case_tables, write_data_folder


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "postkin-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Some tests read stage metrics, and Spark evicts skipped stages first.
            "spark.ui.retainedStages": "100000",
            "spark.ui.retainedJobs": "100000",
            # The recovery tests lose shuffle output far more often than a real cluster would.
            "spark.stage.maxConsecutiveAttempts": "50",
            # Results must not depend on the session time zone or on forced skew join optimization.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            # Test inputs are too small to benefit from detailed explain output, large memory pages or the C2 JIT.
            "spark.sql.ui.explainMode": "simple",
            "spark.buffer.pageSize": "1m",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Folder:
    return Folder(spark, str(tmp_path))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a data folder in which every table except `hyperplanes` is empty."""
    return write_data_folder(
        tmp_path_factory.mktemp("empty"),
        {"hyperplanes": make_edge_case_tables()["hyperplanes"]},
    )
