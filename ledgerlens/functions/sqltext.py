"""Snippets shared by the reference SQL texts (DuckDB dialect).

The reference SQL next to each operator restates its result in plain SQL so
tests can compare the Spark plan against an independent engine.
"""


def trim_sql(expr: str) -> str:
    """Strip Unicode white space from both ends of ``expr``."""
    return (f"regexp_replace({expr}, "
            r"'^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g')")


def blank_null_sql(expr: str) -> str:
    """The trimmed text of ``expr``, NULL when empty."""
    return f"nullif({trim_sql(expr)}, '')"


# One row per ledger position (statement_id, row_no).
DISTINCT_LEDGER = "(SELECT DISTINCT ON (statement_id, row_no) * FROM ledger)"

# Payments by direction over the distinct ledger.
PAYMENTS = f"""(
  SELECT *, 'in' AS direction, inflow AS amount FROM {DISTINCT_LEDGER} WHERE inflow > 0
  UNION ALL
  SELECT *, 'out' AS direction, outflow AS amount FROM {DISTINCT_LEDGER} WHERE outflow > 0
)"""

# Statements whose period is usable: both bounds and not reversed.
VALID_STATEMENTS = """(
  SELECT * FROM statements
  WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date
)"""
