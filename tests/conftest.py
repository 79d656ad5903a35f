import os
import tempfile

import pytest
from pyspark.sql import SparkSession

# Folder holding the sf0.001, sf0.01 and sf0.1 table folders.
DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_root(sf: str = "sf0.01") -> str:
    return os.path.join(DATA_DIR, sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = (SparkSession.builder.master("local[8]")
         .appName("starmart-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
         .config("spark.driver.memory", "8g")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
