"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: ASCII controls and space, NEL, and every separator
# (no-break space, ideographic space U+3000, the U+2000 block, ...).
WS_CLASS = r"[\s\p{Z}\x{85}]"
_EDGE_WS = rf"^{WS_CLASS}+|{WS_CLASS}+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Strip Unicode white space from both ends; NULL stays NULL."""
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def is_blank(c) -> Column:
    """True when NULL or empty after trimming white space."""
    col = _col(c)
    return col.isNull() | (trim_ws(col) == "")


def blank_to_null(c) -> Column:
    """The trimmed text, or NULL when it is empty."""
    t = trim_ws(c)
    return F.when(t != "", t)
