import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="gristmill-tests-")
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", ckpt)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(ckpt)
    yield session


@pytest.fixture
def tmp_dir():
    return tempfile.mkdtemp(prefix="gristmill-test-")


def data_dir(scale: str) -> str:
    """Folder of the Parquet tables at ``scale`` (sf0.001, sf0.01, odd...)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def lines_df(spark, rows, file="f.txt"):
    """A line table from plain strings, numbered from 1."""
    return spark.createDataFrame([(file, i + 1, r) for i, r in enumerate(rows)], "file string, line_no bigint, line string")
