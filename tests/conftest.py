import os
from pathlib import Path

import pytest

from stockwright.session import build_session
from stockwright.sinks.store import Store
from tests.odd_rows import build_edge_case_rows
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(samples, tmp_path_factory) -> str:
    """Write the sample tables with edge-case rows added and return their directory."""
    return write_tables(
        tmp_path_factory.mktemp("tables"),
        base=samples / "sf0.01",
        **build_edge_case_rows()
    )


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))
