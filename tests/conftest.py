import os
from pathlib import Path

import pytest

from gatewright import StoragePath, build_session
from gatewright.session import ROWS_PER_SLICE
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "gatewright-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={base_dir / 'derby.log'}",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def dataset_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables in {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir():
    return dataset_path("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return dataset_path("sf0.001")


@pytest.fixture
def folder(spark, tmp_path):
    return StoragePath(spark, tmp_path)


@pytest.fixture
def as_if_large(spark):
    """Force the large-input code paths: disable automatic broadcast joins and treat small groups as hot keys."""
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", ROWS_PER_SLICE: "5"}
    ):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")
