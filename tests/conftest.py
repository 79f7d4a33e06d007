"""Shared fixtures: a local Spark session, the test-data folders and a DuckDB checker."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from cohortlens.sources.tables import COHORT_TABLES


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The small scale factor used by most tests."""
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="cohortlens-test-")
    session = (SparkSession.builder.master("local[4]").appName("cohortlens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every Parquet table of ``data_dir`` registered as a view under its name."""
    con = duckdb.connect()
    for name in sorted(os.listdir(data_dir)):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, name)}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def rows_of(records) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_matches_sql(df, sql: str, data_dir: str) -> None:
    """The Spark result equals the DuckDB result as a multiset of rows with the same column names."""
    con = duck(data_dir)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    expected = rows_of(res.fetchall())
    assert df.columns == names, (df.columns, names)
    got = rows_of(df.collect())
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert g == e, (g, e)


@pytest.fixture(scope="session")
def cohort_tables():
    return COHORT_TABLES


def write_tables(spark, folder, **tables) -> str:
    """Writes small tables (lists of dicts; columns left out are NULL) with their declared schemas; returns the folder."""
    from cohortlens.sources.tables import schema_of

    for name in (*COHORT_TABLES, "demographics_changes"):
        schema = schema_of(name)
        rows = [tuple(row.get(f.name) for f in schema.fields) for row in tables.get(name, [])]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
