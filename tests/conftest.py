import os
from pathlib import Path

import pytest

from renewlens import Book, build_session
from tests import books
from tests.support import LOW_HOT_KEY_THRESHOLD, settings


@pytest.fixture(scope="session")
def spark():
    # Use a non-UTC session time zone to expose time-zone-dependent results.
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.driver.memory": "4g",
            # The tests run many tiny queries, for which the optimising JIT compiler never pays off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return books.write_dataset(
        tmp_path_factory.mktemp("awkward"), **books.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return books.write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make_book(spark, tmp_path_factory):
    return lambda **tables: Book(
        spark, books.write_dataset(tmp_path_factory.mktemp("book"), **tables)
    )


@pytest.fixture
def small_keys_are_hot(spark):
    """Lower the hot-key threshold so keys with 20 rows are spread over several partitions."""
    with settings(spark, LOW_HOT_KEY_THRESHOLD):
        yield
