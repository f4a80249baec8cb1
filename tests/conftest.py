from __future__ import annotations

import pytest

from modelyard.operators.bounded import SMALL_ROWS_SETTING
from modelyard.session import build_session, temporary_settings
from modelyard.sources.tables import SCHEMAS
from tests.awkward_tables import model_weights, write_edge_case_tables
from tests.support import require_data_dir, write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_data():
    return require_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return require_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    """Write a dataset in which every table except ``model_weights`` is empty."""
    tables = dict.fromkeys(SCHEMAS, ()) | {"model_weights": model_weights()}
    return write_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture
def nothing_is_small(spark):
    """Disable the small-table and auto-broadcast thresholds to force the code path for large lookup tables."""
    with temporary_settings(
        spark, {SMALL_ROWS_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield
