"""Shared fixtures: a local SparkSession and the test data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from tests import hostile
from trialmill.queries.models import train_and_save_model
from trialmill.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", f"-Dderby.system.home={tmp_dir}")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_dir / "warehouse"))
        # Results must not depend on the session time zone, so use one with an unusual UTC offset.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ.get("TEST_DATA_DIR") or pytest.fail(
        "Set TEST_DATA_DIR to the folder of sf0.001 and sf0.01."
    )


@pytest.fixture(scope="session")
def small_data(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def hostile_data(tmp_path_factory, small_data):
    data_dir = tmp_path_factory.mktemp("hostile")
    hostile.write_tables(small_data, data_dir)
    return str(data_dir)


@pytest.fixture(params=["medium_data", "hostile_data"])
def any_data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture(scope="session")
def model_folder(spark, small_data):
    return train_and_save_model(spark, small_data)
