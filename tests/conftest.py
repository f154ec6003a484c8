import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("clicktally-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None) and not session.conf.get(
        "spark.checkpoint.dir", None
    ):
        folder = tempfile.mkdtemp(prefix="clicktally-tests-")
        session.conf.set("spark.checkpoint.dir", folder)
    yield session


@pytest.fixture()
def scratch(spark) -> str:
    """A new folder for one test under the session's checkpoint dir."""
    from clicktally.session import run_folder

    return run_folder(spark, "test")
