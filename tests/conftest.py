"""Shared fixtures for the Spark session and the sample shop datasets."""

import os

import pytest

from tests.odd_shop import write_edge_case_tables
from tests.support import ledger, split_for_scale
from tillwise.queries.features import load_customer_vectors
from tillwise.session import build_local_session

# Tests run thousands of tiny jobs, which are faster with only the C1 JIT compiler.
JVM_OPTIONS = (
    "-Xms2g -XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Spark session in a time zone with daylight saving time, since results must not depend on the time zone."""
    session = build_local_session(
        4,
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.session.timeZone": "Europe/London",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_shop_dir():
    """Path to a dataset of about a thousand customers."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_shop_dir():
    """Path to a dataset of about a hundred customers."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_shop_dir(spark, tmp_path_factory):
    """Path to an edge-case dataset, skewed so that one customer has a third of the line items."""
    data_dir = str(tmp_path_factory.mktemp("odd_shop"))
    write_edge_case_tables(spark, data_dir)
    return data_dir


@pytest.fixture(scope="session", params=["sample", "odd"])
def shop_dir(request):
    """Dataset path, parametrized over the sample and edge-case datasets."""
    return request.getfixturevalue(f"{request.param}_shop_dir")


@pytest.fixture(scope="session")
def shop_points(spark, shop_dir):
    """Scaled customer feature vectors for the dataset in `shop_dir`."""
    return load_customer_vectors(spark, shop_dir)


@pytest.fixture
def tiny_limits():
    """Run the test inside the `split_for_scale` context."""
    with split_for_scale():
        yield


@pytest.fixture(scope="session")
def tiny_ledger(spark):
    """Ledger of fifteen line items, small enough to compute expected results by hand."""
    return ledger(
        spark,
        [
            ("1001", "10001", "MUG", 2, "2010-01-01 18:00:00", 5.0, 1, "UK"),
            ("1001", "10001", "MUG", 2, "2010-01-01 18:00:00", 5.0, 1, "UK"),
            ("1001", "10002", "PLATE", 4, "2010-01-01 18:00:00", 2.5, 1, "UK"),
            ("1002", "10001", "MUG", 1, "2010-01-03 06:00:00", 5.0, 1, "UK"),
            ("C1003", "10001", "MUG", -1, "2010-01-04 09:00:00", 5.0, 1, "UK"),
            ("1004", "10001", "CUP", 4, "2010-01-05 12:00:00", 5.0, 2, "FR"),
            ("1004", "10003A", None, 3, "2010-01-05 12:00:00", 10.0, 2, "FR"),
            ("1004", "POST", "POSTAGE", 1, "2010-01-05 12:00:00", 18.0, 2, "FR"),
            ("1005", "10002", "DISH", 3, "2010-01-11 10:00:00", 2.5, 3, "UK"),
            ("1005", "10004", '7" BOWL, RED', 6, "2010-01-11 10:00:00", 1.0, 3, "UK"),
            ("1006", "10004", "BOWL", -12, "2010-01-12 10:00:00", 1.0, 3, "UK"),
            ("1007", "10002", "PLATE", 5, "2010-01-06 10:00:00", 0.0, 3, "UK"),
            ("1008", "10001", "MUG", 0, "2010-01-07 10:00:00", 5.0, None, "UK"),
            ("C1009", "10002", "PLATE", 2, "2010-01-08 10:00:00", 2.5, 4, "DE"),
            ("A1010", "B", "ADJUST", 1, "not a date", -100.0, None, "UK"),
        ],
    )
