import os
from pathlib import Path

import pytest

from gapwright.session import BROADCAST_BYTES_SETTING, GROUP_ROWS_SETTING, build_session
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "gapwright-tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(params=["small plans", "large plans"])
def either_plan(request, spark):
    """Run a test with the default thresholds, then with thresholds low enough to force the large-table plans."""
    low_thresholds = {GROUP_ROWS_SETTING: 40, BROADCAST_BYTES_SETTING: 0}
    with settings(spark, low_thresholds if request.param == "large plans" else {}):
        yield
