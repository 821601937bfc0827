"""Shared fixtures: one local Spark session and the sample data folders."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from portpulse.session import build_session

TABLES = ["probe_log", "probe_results", "inventory", "port_list", "nodes", "runs", "facts",
          "log_dump"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", shuffle_partitions=8,
                            extra={"spark.driver.memory": "4g"})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="portpulse-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (and odd)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


def duck_for(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck_small(small):
    return duck_for(small)


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="portpulse-test-")
