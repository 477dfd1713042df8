"""Shared fixtures: one local Spark session and DuckDB views over the exported tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` exports comes from the environment
variable ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os
import sys
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLE_NAMES = ["businesses", "fact", "checkins", "tips", "members", "reviews"]


def data_dir(scale: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-")
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("venuemart-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", scratch)
        .config("spark.executorEnv.PYTHONPATH", os.pathsep.join(sys.path))
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(sf_small):
    con = duckdb.connect()
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_small}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df, columns=None) -> Counter:
    """The rows of a Spark DataFrame as a bag of normalised tuples."""
    columns = columns or df.columns
    return Counter(tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def sql_rows(con, sql: str, columns) -> Counter:
    """The rows of a DuckDB query as a bag of normalised tuples, in the given column order."""
    rel = con.sql(sql)
    names = rel.columns
    index = [names.index(c) for c in columns]
    return Counter(tuple(_norm(r[i]) for i in index) for r in rel.fetchall())


def assert_same_bag(actual: Counter, expected: Counter) -> None:
    if actual != expected:
        missing = list((expected - actual).items())[:5]
        extra = list((actual - expected).items())[:5]
        raise AssertionError(
            f"rows differ: {sum(actual.values())} vs {sum(expected.values())} expected; "
            f"missing {missing}; unexpected {extra}"
        )
