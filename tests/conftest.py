"""Shared fixtures: one local Spark session, the test-data folders and a
DuckDB connection with every log registered as a view."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from rivulet.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]

LOGS = ["net_traffic", "heartbeats", "patient_changes", "room_changes", "purchase_log", "sales_log",
        "employee_changes", "shot_changes", "text_lines", "name_log", "address_log"]


def scale_dir(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    extra = {}
    # tests own their session: register a checkpoint folder only where none is configured
    probe = build_session(shuffle_partitions=8)
    if not probe.conf.get("spark.checkpoint.dir", None) and not probe.sparkContext.getCheckpointDir():
        probe.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rivulet-test-ckpt-"))
    probe.sparkContext.setLogLevel("ERROR")
    yield probe


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in LOGS:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.value // 1000
    if hasattr(v, "isoformat") and not isinstance(v, str):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.value // 1000
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns]
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm_value(x if not (isinstance(x, float) and math.isnan(x)) and x is not pd.NaT
                                     else None) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), round(x, 3) if isinstance(x, float)
                                             else (x if x is not None else 0)) for x in r))


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, columns: list[str] | None = None):
    got = spark_df.toPandas()
    columns = columns or list(got.columns)
    assert list(got.columns) == columns or set(columns) <= set(got.columns)
    g, e = rows_of(got, columns), rows_of(expected, columns)
    assert len(g) == len(e), f"row count {len(g)} != expected {len(e)}"
    for a, b in zip(g, e):
        assert len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b)), f"{a} != {b}"
