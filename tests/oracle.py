"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["topic_messages", "raw_records", "processed_records", "person_feed", "xml_files", "offset_commits",
          "rate_ticks", "promotion_loads", "erasure_requests"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(v):
    """A hashable, comparable form of one cell from either engine."""
    if v is None:
        return None
    if isinstance(v, float | np.floating):
        return None if math.isnan(v) else round(float(v), 9)
    if isinstance(v, np.integer | bool | np.bool_):
        return int(v)
    if isinstance(v, int):
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, bytes | bytearray | memoryview):
        return bytes(v)
    if isinstance(v, pd.Timestamp | dt.datetime):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(canon(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(canon(x) for x in v)
    if isinstance(v, list | tuple | np.ndarray):
        return tuple(canon(x) for x in v)
    if v is pd.NaT:
        return None
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(canon(None if (not isinstance(x, list | tuple | np.ndarray | dict | bytes | bytearray)
                                        and pd.isna(x)) else x) for x in rec))
    return sorted(out, key=repr)


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(canon(x) for x in r) for r in df.collect()), key=repr)


def sql_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    cur = duck(data_dir).execute(sql)
    names = [d[0] for d in cur.description]
    return names, sorted((tuple(canon(x) for x in r) for r in cur.fetchall()), key=repr)


def assert_same(df, sql: str, data_dir: str) -> None:
    names, want = sql_rows(sql, data_dir)
    assert list(df.columns) == names, (df.columns, names)
    got = spark_rows(df)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, f"{len(diff)} differing rows, first: {diff[0]}"
