"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal

import duckdb

TABLES = [
    "bronze_customers", "bronze_orders", "bronze_orders_prior", "bronze_order_items", "bronze_products",
    "bronze_payments", "bronze_shipments", "landing_lines", "metric_bindings", "metric_history", "tag_assignments",
]


def duckdb_for(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the input tables of ``folder`` as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, v)
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (2, float(f"{v:.9g}"))
    if isinstance(v, (int, Decimal)):
        return (2, float(f"{float(v):.12g}") if isinstance(v, Decimal) else v)
    if isinstance(v, (datetime, date)):
        return (3, v.isoformat())
    return (4, str(v))


def normalise(rows: list[tuple]) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df, columns: list[str]) -> list[tuple]:
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def reference_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(row[i] for i in idx) for row in rel.fetchall()]


def diff(spark_df, con, sql: str, limit: int = 5) -> list[str]:
    """Differences between a Spark result and the reference SQL (empty when equal)."""
    columns = spark_df.columns
    ref_cols = con.sql(sql).columns
    problems = []
    if sorted(columns) != sorted(ref_cols):
        return [f"columns differ: spark={columns} ref={ref_cols}"]
    a = normalise(spark_rows(spark_df, columns))
    b = normalise(reference_rows(con, sql, columns))
    if len(a) != len(b):
        problems.append(f"row counts differ: spark={len(a)} ref={len(b)}")
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    if a != b:
        for r in only_a:
            problems.append(f"spark only: {r}")
        for r in only_b:
            problems.append(f"ref only:   {r}")
        if not only_a and not only_b:
            problems.append("same distinct rows, different multiplicities")
    return problems
