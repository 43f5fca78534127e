import os
from contextlib import chdir
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from bestiary.session import open_session
from tests.odd_data import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # Test jobs are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    # Start outside the repository so that Python workers cannot import the package, as on a cluster.
    with chdir(temp_dir):
        session = open_session("tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """A data folder of moderate size."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """A small data folder of edge cases: nulls, duplicates, ties and hot keys."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, odd_dir):
    """A data folder whose tables have no rows."""
    folder = tmp_path_factory.mktemp("empty")
    for path in Path(odd_dir).iterdir():
        pq.write_table(pq.read_schema(path).empty_table(), folder / path.name)
    return str(folder)
