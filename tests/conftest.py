from __future__ import annotations

import os
from pathlib import Path

import pytest

from keyrepair.session import build_session
from keyrepair.sources.results import Results
from keyrepair.sources.tables import Warehouse
from tests.odd_site import edge_case_tables, write_site
from tests.support import CLUSTER_LIKE_SETTINGS, configured


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_site() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_site() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd_site(tmp_path_factory) -> str:
    return write_site(tmp_path_factory.mktemp("odd"), edge_case_tables(seed=1))


@pytest.fixture(scope="session")
def empty_site(tmp_path_factory) -> str:
    return write_site(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def like_a_cluster(spark):
    """Force the code paths used for large tables: salted shuffles and multiple slices."""
    with configured(spark, CLUSTER_LIKE_SETTINGS):
        yield


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def results(spark, tmp_path) -> Results:
    return Results(spark, tmp_path / "results")
