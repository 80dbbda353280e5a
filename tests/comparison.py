"""Helpers for comparing a Spark result with an SQL statement run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "transfers", "price_ticks", "liquidity_events", "quote_responses", "router_status",
    "other_bridge_transfers", "bridge_ledger", "assets", "token_symbols", "chain_registry",
    "pools", "balance_snapshots", "swaps", "aggregator_quotes", "mapping_contracts", "chain_list",
]


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; from TEST_DATA_DIR (no default)."""
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _same(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if isinstance(a, int) and isinstance(b, int):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _sort_key(row, float_cols):
    out = []
    for i, v in enumerate(row):
        if i in float_cols:
            continue
        out.append((v is None, str(v)))
    return out


def compare(spark_cols, spark_rows, sql_cols, sql_rows, columns=None):
    """Return a list of differences (empty when equal as bags of rows)."""
    cols = columns or spark_cols
    si = [spark_cols.index(c) for c in cols]
    qi = [sql_cols.index(c) for c in cols]
    s = [tuple(_norm(r[i]) for i in si) for r in spark_rows]
    q = [tuple(_norm(r[i]) for i in qi) for r in sql_rows]
    if len(s) != len(q):
        return [f"row count {len(s)} != {len(q)}"]
    float_cols = {
        j for j in range(len(cols))
        if any(isinstance(r[j], float) for r in s + q)
    }
    s.sort(key=lambda r: _sort_key(r, float_cols))
    q.sort(key=lambda r: _sort_key(r, float_cols))
    diffs = []
    for a, b in zip(s, q):
        for j, c in enumerate(cols):
            if not _same(a[j], b[j]):
                diffs.append(f"{c}: {a[j]!r} != {b[j]!r} in {a}")
                break
        if len(diffs) > 5:
            break
    return diffs
