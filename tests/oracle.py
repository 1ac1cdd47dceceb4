"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

from harvestry.sources.tables import CRAWL_TABLES as TABLES

SQL_DIR = Path(__file__).resolve().parent.parent / "harvestry" / "plans"


def sql_for(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in TABLES:
        path = os.path.join(tables_dir, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, decimal.Decimal):
        return _norm(float(v))
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool) or isinstance(v, np.bool_):
        return bool(v)
    return v


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def compare(spark_df, tables_dir: str, sql: str) -> tuple[int, list]:
    """Return (row count, differences) between the Spark result and the SQL result."""
    cols, expected = duck_rows(tables_dir, sql)
    got = [tuple(r[c] for c in cols) for r in spark_df.select(*cols).collect()]
    a, b = normalized(got), normalized(expected)
    if a == b:
        return len(a), []
    only_spark = [r for r in a if r not in set(b)][:5]
    only_sql = [r for r in b if r not in set(a)][:5]
    return len(a), [("spark only", only_spark), ("sql only", only_sql), ("counts", len(a), len(b))]
