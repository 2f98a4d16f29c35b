import os
from contextlib import ExitStack
from functools import cache

import pytest
from pyspark.sql import SparkSession

from tests.brute_force import BruteForce
from tests.made_up import SkewedTraffic, write_input_tables
from tests.running import override_limits

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark():
    # A session time zone far from UTC exposes any time-zone-dependent results.
    # The other settings reduce the overhead of running many small jobs.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.driver.memory", "6g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def set_limits(spark):
    """Lower size limits for one test so that small tables exercise the large-input code paths."""
    with ExitStack() as stack:
        yield lambda **limits: stack.enter_context(override_limits(spark, **limits))


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the smallest sample dataset."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def awkward():
    return SkewedTraffic().tables()


@pytest.fixture(scope="session")
def awkward_dir(awkward, tmp_path_factory):
    return write_input_tables(tmp_path_factory.mktemp("awkward"), **awkward)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_input_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def brute_force():
    """Return a factory for the brute-force reference results, cached per input directory."""
    return cache(BruteForce)
