"""Test support: a local Spark session, the test table folders and a DuckDB
runner over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import time
from collections import Counter

os.environ["TZ"] = "UTC"
time.tzset()

LANDING_TABLES = ("lab_messages", "rx_documents", "result_labels")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def tables_dir(sf: str) -> str:
    return os.path.join(data_root(), f"sf{sf}")


def make_spark():
    from pyspark.sql import SparkSession

    builder = (SparkSession.builder.master("local[4]").appName("labtrail-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        import tempfile
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="labtrail-test-"))
    return session


def duck(sql: str, folder: str):
    """Run ``sql`` in DuckDB with the landing tables of ``folder`` as views."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDING_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df, columns=None):
    columns = columns or df.columns
    return Counter(tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def assert_same_multiset(df, sql: str, folder: str, columns=None):
    """The Spark result equals the DuckDB result as a multiset of rows."""
    cols, rows = duck(sql, folder)
    assert [c.lower() for c in (columns or df.columns)] == [c.lower() for c in cols], (df.columns, cols)
    expected = Counter(tuple(_norm(v) for v in r) for r in rows)
    got = rows_of(df, columns)
    if got != expected:
        missing = list((expected - got).items())[:5]
        extra = list((got - expected).items())[:5]
        raise AssertionError(f"rows differ: {sum((expected - got).values())} missing, "
                             f"{sum((got - expected).values())} extra\nmissing: {missing}\nextra: {extra}")
