import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from halfstar.session import recommended_conf


@pytest.fixture(scope="session")
def spark():
    b = SparkSession.builder.master("local[*]").appName("halfstar-tests")
    for k, v in recommended_conf(8).items():
        b = b.config(k, v)
    b = b.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    s = b.getOrCreate()
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_dir):
    return os.path.join(data_dir, "odd")
