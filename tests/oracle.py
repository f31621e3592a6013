"""Compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = (
    "ledger", "statements", "sheet_cells", "mapping_rules", "company_aliases",
    "category_rules", "landing_files", "invoices", "cashflows", "sheet_info",
)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v != 0 else decimal.Decimal(0)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    rows = sorted((tuple(_norm(v) for v in r) for r in res.fetchall()), key=_key)
    return names, rows


def assert_matches(df, base: str, sql: str, float_tol: float = 1e-6) -> int:
    """Assert the Spark DataFrame equals the SQL result as a multiset of rows."""
    con = duck(base)
    names, expected = rows_of_sql(con, sql)
    assert list(df.columns) == names, (list(df.columns), names)
    actual = rows_of_spark(df)
    assert len(actual) == len(expected), (len(actual), len(expected))
    for a, e in zip(actual, expected):
        if a != e:
            for x, y in zip(a, e):
                if isinstance(x, float) and isinstance(y, float):
                    assert abs(x - y) <= float_tol * max(1.0, abs(y)), (a, e)
                else:
                    assert x == y, (a, e)
    return len(actual)
