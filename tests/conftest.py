"""Shared Spark session and directory fixtures."""

import os
from pathlib import Path

import pytest

from strongroom import Warehouse, build_session
from tests.support import create_slicing_session

# The tests run thousands of tiny jobs, which do not benefit from the optimizing JIT compiler.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a time zone with daylight saving time; results must not depend on it.
        "spark.sql.session.timeZone": "Europe/Berlin",
    }
    # Allow one retry per task to mimic a cluster.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def slicing(spark):
    """Return a session that treats every input as large and splits hot keys into slices of a few rows."""
    return create_slicing_session(spark)


@pytest.fixture(params=["plain", "slicing"])
def either(request, spark):
    """Parametrize a test over the default and slicing sessions."""
    return spark if request.param == "plain" else create_slicing_session(spark)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def data_dir():
    """Return the root directory of the sample landing tables, with one subdirectory per scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])
