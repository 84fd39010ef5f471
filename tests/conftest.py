import os
from pathlib import Path

import pytest

from ledgerloom.operators.scans import GROUP_LIMIT_SETTING
from ledgerloom.session import build_session
from ledgerloom.storage import Warehouse
from tests.helpers import settings


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_data():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return get_sample_dir("sf0.1")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "ware house [1]"))


@pytest.fixture(params=["whole groups", "cut groups"])
def any_group_size(request, spark):
    """Run a test twice: with default settings, and with groups of more than three rows split into many blocks."""
    split_conf = {
        GROUP_LIMIT_SETTING: "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, split_conf if request.param == "cut groups" else {}):
        yield
