"""Shared fixtures for the local Spark session and the sample data directories."""

import os
from pathlib import Path

import pytest
from hypothesis import Phase, settings

from creditloom.session import get_session
from creditloom.sources.output import OutputFolder
from tests.distorted import write_fuzzed_tables
from tests.helpers import force_large_table_paths

# Every Hypothesis example runs Spark jobs, so use a few examples with many rows each and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    phases=(Phase.explicit, Phase.generate),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # The tables are small, so large buffers and the optimizing JIT compiler would cost more time than they save.
    jvm_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn512m"
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": jvm_options,
        "spark.buffer.pageSize": "2m",
        "spark.broadcast.blockSize": "256k",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    session = get_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(samples) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def data_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def distorted_dir(tiny_dir, tmp_path_factory) -> str:
    fuzzed_dir = tmp_path_factory.mktemp("distorted")
    write_fuzzed_tables(Path(tiny_dir), fuzzed_dir)
    return str(fuzzed_dir)


@pytest.fixture
def output(spark, tmp_path) -> OutputFolder:
    return OutputFolder(spark, str(tmp_path))


@pytest.fixture(params=["small", "large"])
def either_size(request, monkeypatch) -> None:
    """Run a test twice: once with the default thresholds and once forcing the large-table code paths."""
    if request.param == "large":
        force_large_table_paths(monkeypatch)
