"""Run a Spark result and a DuckDB expected-result query and compare them as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in Path(source_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.01"))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    picked = [names.index(c) if c in names else [n.lower() for n in names].index(c.lower())
              for c in columns]
    return [tuple(_norm(r[i]) for i in picked) for r in rel.fetchall()]


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal as multisets; otherwise a short description."""
    cols = spark_df.columns
    a, b = Counter(spark_rows(spark_df)), Counter(duck_rows(con, sql, cols))
    if a == b:
        return None
    only_a, only_b = list((a - b).elements()), list((b - a).elements())
    return (f"spark rows {sum(a.values())}, expected rows {sum(b.values())}; "
            f"only in spark {len(only_a)}: {only_a[:limit]}; only in expected {len(only_b)}: {only_b[:limit]}")
