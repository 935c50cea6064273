"""Comparing a Spark result with the same report computed by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from orderlake.plans import sql as reference_sql

TABLES = ["order_docs", "api_responses", "order_manifest", "lake_files", "product_catalog"]


def duckdb_rows(tables_dir: str, name: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(reference_sql.statement(name))
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("num", round(float(v), 6))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 6))
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, tables_dir: str, name: str) -> tuple[bool, str]:
    cols, expected = duckdb_rows(tables_dir, name)
    got_df = spark_df
    if [c.lower() for c in got_df.columns] != [c.lower() for c in cols]:
        return False, f"columns differ: spark {got_df.columns} duckdb {cols}"
    got = multiset(tuple(r) for r in got_df.collect())
    want = multiset(expected)
    if got == want:
        return True, f"{sum(want.values())} rows match"
    extra = list((got - want).items())[:3]
    missing = list((want - got).items())[:3]
    return False, f"spark-only {sum((got - want).values())}: {extra}\n duckdb-only {sum((want - got).values())}: {missing}"
