"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal

import duckdb

TABLES = ("shop_orders", "shop_customers", "shop_products", "order_changes")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return ("ts", v.astimezone(timezone.utc).replace(tzinfo=None))
    if isinstance(v, Decimal):
        return ("num", float(v))
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        return ("num", float(v))
    return v


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple) and a[0] == b[0] == "num":
        x, y = a[1], b[1]
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return abs(x - y) <= 1e-9 * max(1.0, abs(x), abs(y))
    return a == b


def _rounded(row):
    return tuple((v[0], round(v[1], 6)) if isinstance(v, tuple) and v[0] == "num" else v for v in row)


def rows_match(spark_rows, duck_rows) -> tuple[bool, str]:
    """Multiset comparison with a relative tolerance on numbers."""
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in duck_rows]
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    ca, cb = Counter(map(_rounded, a)), Counter(map(_rounded, b))
    if ca == cb:
        return True, ""
    # tolerant pairwise matching of the rows whose rounded forms differ
    rest_a = [r for r in a if (ca - cb)[_rounded(r)] > 0]
    rest_b = [r for r in b if (cb - ca)[_rounded(r)] > 0]
    if len(rest_a) > 2000:
        return False, f"{len(rest_a)} rows differ; spark-only rows {rest_a[:5]}; duckdb-only rows {rest_b[:5]}"
    pending = list(rest_b)
    for ra in rest_a:
        hit = next((i for i, rb in enumerate(pending) if all(_close(x, y) for x, y in zip(ra, rb))), None)
        if hit is None:
            return False, f"spark-only rows {rest_a[:5]}; duckdb-only rows {rest_b[:5]}"
        pending.pop(hit)
    if len(rest_a) != len(rest_b):
        return False, f"spark-only rows {rest_a[:5]}; duckdb-only rows {rest_b[:5]}"
    return True, ""


def assert_matches(df, data_dir: str, sql: str, columns: list[str] | None = None):
    """Assert a Spark DataFrame equals a DuckDB query's rows (same column order)."""
    con = duck(data_dir)
    got = df.collect()
    cols = columns or df.columns
    rel = con.sql(sql)
    assert [c.lower() for c in rel.columns] == [c.lower() for c in cols], (rel.columns, cols)
    exp = rel.fetchall()
    ok, why = rows_match([tuple(r[c] for c in cols) for r in got], exp)
    assert ok, why
