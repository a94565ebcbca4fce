import os
from pathlib import Path

import pytest

from skyquilt.operators.joins import BROADCAST_LIMIT_SETTING
from skyquilt.schemas import TABLE_SCHEMAS
from skyquilt.session import get_session
from tests.awkward import make_edge_case_tables
from tests.helpers import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Each plan runs once on a small input, so the JVM's optimizing JIT compiler would only add overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = get_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def supplied(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Write a dataset in which every table is empty except the static reference tables."""
    static_tables = {
        name: make_edge_case_tables()[name]
        for name in ("land_classes", "saved_models", "pretrained_backbones")
    }
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        **{**dict.fromkeys(TABLE_SCHEMAS, []), **static_tables}
    )


@pytest.fixture(params=["supplied", "awkward"])
def data(request) -> str:
    """Parametrize a test over the supplied dataset and the edge-case dataset."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def out(tmp_path) -> Path:
    return tmp_path / "out"


@pytest.fixture
def without_broadcasts(spark):
    """Disable broadcast joins so that every join runs as if both sides were large."""
    conf_keys = (BROADCAST_LIMIT_SETTING, "spark.sql.autoBroadcastJoinThreshold")
    for key in conf_keys:
        spark.conf.set(key, "-1")
    yield
    for key in conf_keys:
        spark.conf.unset(key)
