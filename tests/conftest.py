"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from starload.session import CHECKPOINT_CONF, build_session


def data_dir(scale: str) -> str:
    """A folder of test tables under $TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4, app_name="starload-tests")
    if not session.conf.get(CHECKPOINT_CONF, None):
        session.conf.set(CHECKPOINT_CONF, tempfile.mkdtemp(prefix="starload-tests-"))
    yield session


@pytest.fixture(scope="session")
def duck_views():
    """A function giving a DuckDB connection with every table of a folder as a view."""
    cache: dict[str, duckdb.DuckDBPyConnection] = {}

    def connect(folder: str) -> duckdb.DuckDBPyConnection:
        if folder not in cache:
            con = duckdb.connect()
            for name in os.listdir(folder):
                if name.endswith(".parquet"):
                    con.sql(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{folder}/{name}'")
            cache[folder] = con
        return cache[folder]

    return connect


def rows_of(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def sql_rows(con, query: str) -> list[tuple]:
    return sorted((tuple(r) for r in con.sql(query).fetchall()), key=repr)


@pytest.fixture()
def folder(tmp_path):
    """A folder for small source tables a test writes itself."""
    return str(tmp_path)
