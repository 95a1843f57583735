"""Result comparison for tests: Spark DataFrames against DuckDB SQL over the same Parquet
tables, as multisets of rows with doubles rounded."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["support_conversations", "holdout_conversations", "model_catalog", "head_params",
          "conversation_vectors", "predictions", "batch_timings", "training_runs", "run_history"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist(), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def spark_rows(df, digits: int = 6):
    cols = df.columns
    return cols, sorted((tuple(_norm(r[c], digits) for c in cols) for r in df.collect()), key=_key)


def duck_rows(con, sql: str, digits: int = 6):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, sorted((tuple(_norm(v, digits) for v in r) for r in cur.fetchall()), key=_key)


def diff(df, con, sql: str, digits: int = 6) -> str | None:
    """None when equal, else a short description of the first difference."""
    sc, sr = spark_rows(df, digits)
    dc, dr = duck_rows(con, sql, digits)
    if sc != dc:
        return f"columns differ: spark {sc} duckdb {dc}"
    if len(sr) != len(dr):
        return f"row counts differ: spark {len(sr)} duckdb {len(dr)}"
    for a, b in zip(sr, dr):
        if a != b:
            return f"first differing row:\n spark  {a}\n duckdb {b}"
    return None
