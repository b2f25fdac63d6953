"""Compare a Spark result with reference SQL run in DuckDB over the same
Parquet tables, as multisets of rows with doubles rounded."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("tag_month_usage", "extract_files", "usage_restatements", "toll_transactions", "tag_replacements")


def duckdb_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places=6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, places)
        return r + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), places) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def normalise(rows, places=6):
    return Counter(tuple(_norm(v, places) for v in r) for r in rows)


def compare(spark_df, sql: str, data_dir: str, places: int = 6):
    """Return (ok, message)."""
    cols, drows = duckdb_rows(sql, data_dir)
    srows = [tuple(r) for r in spark_df.select(*cols).collect()]
    a, b = normalise(srows, places), normalise(drows, places)
    if a == b:
        return True, f"{sum(a.values())} rows match"
    if _close(list((a - b).elements()), list((b - a).elements())):
        return True, f"{sum(a.values())} rows match within tolerance"
    only_s = list((a - b).items())[:5]
    only_d = list((b - a).items())[:5]
    return False, (
        f"spark {sum(a.values())} rows, duckdb {sum(b.values())} rows\n"
        f"only spark: {only_s}\nonly duckdb: {only_d}"
    )


def _key(row):
    return tuple(
        ("f", round(v, 3)) if isinstance(v, float) else ("v", repr(v)) for v in row
    )


def _close(xs, ys, tol=2e-6):
    """Whether two lists of normalised rows pair up with floats within tol
    (values sitting on a rounding edge round differently in two engines)."""
    if len(xs) != len(ys):
        return False
    for x, y in zip(sorted(xs, key=_key), sorted(ys, key=_key)):
        if len(x) != len(y):
            return False
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if abs(u - v) > tol * max(1.0, abs(u)):
                    return False
            elif u != v:
                return False
    return True
