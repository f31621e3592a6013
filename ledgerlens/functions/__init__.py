"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so they run inside
whole-stage code generation; none calls back into Python.
"""

from ledgerlens.functions.text import blank_to_null, is_blank, trim_ws
from ledgerlens.functions.ledger import (
    distinct_ledger, payments, year_of, month_start)

__all__ = [
    "blank_to_null", "is_blank", "trim_ws", "distinct_ledger", "payments",
    "year_of", "month_start",
]
