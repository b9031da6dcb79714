"""Shared fixtures: one local Spark session and DuckDB views of the tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table sets comes
from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from lakewatch.schemas import LANDED_TABLES


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def lake(name: str) -> str:
    """A table set under the test data folder, e.g. ``sf0.01`` or ``odd``."""
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="lakewatch-tests-")
    session = (SparkSession.builder.master("local[*]")
               .appName("lakewatch-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    """A fresh local folder for files a test writes."""
    return tempfile.mkdtemp(prefix="lakewatch-case-")


def duckdb_over(lake_dir: str, tables=LANDED_TABLES):
    """A DuckDB connection with each table of ``lake_dir`` as a view."""
    import duckdb

    con = duckdb.connect()
    for name in tables:
        path = os.path.join(lake_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
