import os
import tempfile

import pytest

from perfseries.session import build_session


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="perfseries-tests-")
    session = build_session("local[4]", "perfseries-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": checkpoints, "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """The folder holding sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


def lines_frame(spark, text: str, file: str = "/captures/a.nmon", first_id: int = 0):
    """A `lines` frame of one file from its text."""
    rows = [(first_id + i, file, line) for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, "line_id bigint, file string, line string")
