import os
from pathlib import Path

import pytest

from closecast.session import build_session
from closecast.sources.folders import Folder
from tests.made_up import write_edge_case_tables

SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    # A time zone with daylight saving time exposes expressions that depend on the session time zone.
    "spark.sql.session.timeZone": "America/New_York",
    # Listing small local directories is faster on the driver than in a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    # Enlarge the code cache, since a single session compiles the generated code for every job.
    "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        SETTINGS | {"spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))},
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(data_root, tmp_path_factory) -> str:
    """Return a directory containing the smallest sample tables plus synthetic edge-case rows."""
    return str(
        write_edge_case_tables(
            data_root / "sf0.001", tmp_path_factory.mktemp("awkward")
        )
    )


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path))
