"""Results as multisets of plain values, so that Spark and DuckDB rows compare equal."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "item"):
        return _norm(value.item())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def rows_of(df, columns=None) -> Counter:
    """Multiset of normalised rows of a Spark DataFrame."""
    columns = columns or df.columns
    return Counter(tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def duck_rows(sql: str, folder: str, columns) -> Counter:
    """Multiset of normalised rows of a DuckDB query over the folder's tables."""
    import duckdb

    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    out = Counter()
    for rec in rel.fetchall():
        row = dict(zip(names, rec))
        out[tuple(_norm(row[c]) for c in columns)] += 1
    con.close()
    return out
