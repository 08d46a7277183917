from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from reelgrid.sources.dataset import Dataset
from tests.made_up_tables import generate_edge_case_tables, write_tables
from tests.support import get_data_dir, large_table_paths


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("reelgrid tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # These three settings reduce overhead for the thousands of tiny query plans that the tests run.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.buffer.pageSize", "1m")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        )
        # A time zone with daylight saving exposes unintended time zone conversions of local timestamps.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def dataset(spark, tmp_path):
    return Dataset(spark, str(tmp_path / "dataset"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(params=["given", "odd"])
def data_dir(request, odd_dir):
    """Run a test against both the provided tables and the synthetic edge-case tables."""
    return get_data_dir("sf0.01") if request.param == "given" else odd_dir


@pytest.fixture
def as_if_large(spark):
    with large_table_paths(spark):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test against both the small-table and large-table code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
