import os

import pytest
from pyspark.sql import SparkSession

from edgeflow.schemas import LOG_DDL


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("edgeflow-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


# The small graph: batch 0, an empty batch 1, and batch 2, as (user_id_1, user_id_2).
SMALL_EVENTS = {
    0: [(1, 2), (1, 2), (2, 1), (1, 3), (1, 1), (3, 4)],
    2: [(1, 2), (3, 1), (3, 1), (3, 1), (4, 5), (0, 6)],
}
SMALL_LOG = [
    (1, 2, 2, "s", 0), (2, 1, 1, "s", 0), (1, 3, 1, "s", 0), (1, 1, 1, "s", 0), (3, 4, 1, "s", 0),
    (1, 2, 1, "s", 2), (3, 1, 3, "s", 2), (4, 5, 1, "s", 2), (0, 6, 1, "s", 2),
]


@pytest.fixture
def small_log(spark):
    return spark.createDataFrame(SMALL_LOG, LOG_DDL)


def rows(df, *cols):
    """Sorted tuples of the given columns (all columns by default)."""
    cols = cols or tuple(df.columns)
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
