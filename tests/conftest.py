import os
from datetime import date
from pathlib import Path

import pytest

from casewatch.session import build_session
from tests import builders
from tests.odd_tables import write_edge_case_tables

# Test jobs are too short to benefit from the optimizing JIT compiler or a concurrent garbage collector.
JVM_OPTIONS = [
    "-XX:+IgnoreUnrecognizedVMOptions",
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=1g",
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            # Allow two attempts per task so that recovery from worker failure can be tested.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a zone with midnight DST transitions to verify that results are time zone independent.
            "spark.sql.session.timeZone": "America/Santiago",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the folder containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> Path:
    """Write edge-case tables whose snapshot date falls in week 53."""
    return write_edge_case_tables(
        tmp_path_factory.mktemp("odd"), 3000, date(2025, 12, 31)
    )


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, sample_data, odd_data) -> str:
    return str(sample_data / "sf0.01" if request.param == "sample" else odd_data)


@pytest.fixture(scope="session")
def members(spark):
    return spark.createDataFrame(builders.MEMBERS)


@pytest.fixture(scope="session")
def population(spark):
    return spark.createDataFrame(builders.POPULATION)
