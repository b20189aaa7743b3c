import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


def data_dir(name: str) -> str:
    """A folder of source tables under TEST_DATA_DIR (sf0.001, sf0.01, ...).

    The small copy with NULLs and repeats ("odd") falls back to sf0.01
    where it is not present.
    """
    path = os.path.join(os.environ["TEST_DATA_DIR"], name)
    if name == "odd" and not os.path.isdir(path):
        return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return path


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="nestforge-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("nestforge-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", scratch)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
