"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(sf_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def compare(spark_df, con, sql: str):
    """Return (spark_rows, duck_rows) normalised and sorted, same column order."""
    cols = spark_df.columns
    got = normalized(tuple(r[c] for c in cols) for r in spark_df.collect())
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    rows = res.fetchall()
    idx = [names.index(c) for c in cols]
    want = normalized(tuple(r[i] for i in idx) for r in rows)
    return got, want


def diff(got, want, limit=5):
    gs, ws = set(got), set(want)
    return {"spark_only": sorted(gs - ws, key=_key)[:limit],
            "duck_only": sorted(ws - gs, key=_key)[:limit],
            "spark_rows": len(got), "duck_rows": len(want)}
