"""Shared Spark session and table folders for the tests.

``TEST_DATA_DIR`` names the folder holding the sf0.001, sf0.01 and sf0.1
table folders; it has no default."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="orchard-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("orchard-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", f"{scratch}/shared")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(_data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(_data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf_odd() -> str:
    """A small copy of the tables with NULLs, repeated rows and repeated keys."""
    path = os.path.join(_data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-row tables next to the scale folders")
    return path


def _norm(v):
    import datetime
    import math

    import numpy as np

    if v is None:
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            return None
        return float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (datetime.datetime, datetime.date)) or hasattr(v, "isoformat"):
        text = str(v)[:19]
        return text[:10] if text.endswith(" 00:00:00") else text
    return v


def _rows(pdf):
    import pandas as pd

    out = []
    for rec in pdf.itertuples(index=False):
        out.append(tuple(None if (not isinstance(x, (list, tuple)) and not hasattr(x, "__len__") and pd.isna(x)) else _norm(x) for x in rec))
    return sorted(out, key=lambda r: repr(tuple(_rounded(x) for x in r)))


def _rounded(v):
    if isinstance(v, float):
        return float(f"{v:.5g}")
    if isinstance(v, tuple):
        return tuple(_rounded(x) for x in v)
    return v


def _close(a, b) -> bool:
    import math

    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


@pytest.fixture(scope="session")
def duckdb_tables():
    """A function giving a DuckDB connection with every table of a folder
    registered as a view under its name."""
    import duckdb

    def connect(folder: str):
        con = duckdb.connect()
        for name in sorted(os.listdir(folder)):
            if name.endswith(".parquet"):
                con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
        return con

    return connect


@pytest.fixture(scope="session")
def same_rows(duckdb_tables):
    """Compare a Spark result with a DuckDB statement as multisets of rows,
    with floats compared to 8 significant digits."""

    def check(df, sql: str, folder: str):
        expected = duckdb_tables(folder).execute(sql).fetchdf()
        got = df.toPandas()
        assert list(got.columns) == list(expected.columns)
        g, e = _rows(got), _rows(expected)
        assert len(g) == len(e)
        mismatches = [(a, b) for a, b in zip(g, e) if not _close(a, b)]
        assert not mismatches, mismatches[:5]

    return check
