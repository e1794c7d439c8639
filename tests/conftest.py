import datetime
import math
import os
import sys
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    shared = tmp_path_factory.mktemp("shared")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tidewire-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(shared))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(shared))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_root(), "odd")


@pytest.fixture
def store(tmp_path):
    return str(tmp_path / "store")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every input table of ``data_dir`` as a view."""
    con = duckdb.connect()
    for p in sorted(Path(data_dir).glob("*.parquet")):
        con.sql(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True), digits)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def spark_rows(df, columns=None, digits=6):
    cols = columns or df.columns
    return sorted((tuple(_norm(r[c], digits) for c in cols) for r in df.select(*cols).collect()), key=repr)


def sql_rows(con, sql, columns, digits=6):
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for row in rel.fetchall():
        d = dict(zip(names, row))
        out.append(tuple(_norm(d[c], digits) for c in columns))
    return sorted(out, key=repr)


def assert_same_rows(got, expected):
    if got != expected:
        got_set, expected_set = set(got), set(expected)
        missing = [r for r in expected if r not in got_set]
        extra = [r for r in got if r not in expected_set]
        raise AssertionError(f"{len(got)} rows, expected {len(expected)}; missing {missing[:5]} extra {extra[:5]}")
