"""Ledger-shaped building blocks used by several reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A ledger position: a statement and its 1-based row number. The store may
# hold a position more than once; the copies are identical.
POSITION = ["statement_id", "row_no"]
# Marks the row number of a ledger without repeated positions; Parquet files keep the mark.
ONCE = "one_row_per_position"
# Whole rows that one task compares: some 200 MB in memory.
ROWS_PER_TASK = 250_000


def without_repeats(ledger: DataFrame) -> DataFrame:
    """Mark a ledger that holds each position once, so that reports needn't move its rows to remove repeats."""
    return ledger.withMetadata("row_no", {ONCE: True})


def distinct_ledger(ledger: DataFrame, *columns: str, by_statement: bool = False,
                    together: Sequence[str] = POSITION) -> DataFrame:
    """One row per ledger position, keeping ``columns`` (all columns when none are named).

    The stored ledger repeats a position only as exact copies, so dropping
    repeated rows of the chosen columns is the same as keeping one row per
    position. Projecting first keeps the Parquet scan to those columns, and
    a plain ``distinct`` runs as a hash aggregate (a key-only de-duplication
    would need a sort-based one).

    Rows are first hash-partitioned by the columns in ``together``: few rows
    repeat, so a task that combined them before would hold most of its file in
    memory for nothing. A following window or aggregate by these columns needs
    no second shuffle. ``by_statement`` stands for ``statement_id`` alone. A
    ledger marked by ``without_repeats`` stays as it is.

    Whole rows are counted first, which for a stored table reads its file
    footers only, and a large ledger is dealt to more tasks than a shuffle has by
    default, so that a task's memory doesn't grow with the ledger.
    """
    if columns:
        ledger = ledger.select(*dict.fromkeys([*POSITION, *columns]))
    once = ledger.schema["row_no"].metadata.get(ONCE)
    if by_statement or not once:
        tasks = 0 if columns or once else -(-ledger.count() // ROWS_PER_TASK)
        more = [tasks] if tasks > int(ledger.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []
        ledger = ledger.repartition(*more, *(["statement_id"] if by_statement else together))
    return ledger if once else ledger.distinct()


def year_of(c) -> Column:
    return F.year(F.col(c) if isinstance(c, str) else c).cast("int")


def month_start(c) -> Column:
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def payments(ledger: DataFrame, *keep: str) -> DataFrame:
    """Split ledger rows into payments by direction.

    A row with inflow > 0 is an 'in' payment of its inflow and a row with
    outflow > 0 an 'out' payment of its outflow; a row can be both. One pass
    over the input: each row is exploded into at most two payments.
    """
    sides = F.array(
        F.struct(F.lit("in").alias("direction"), F.col("inflow").alias("amount")),
        F.struct(F.lit("out").alias("direction"), F.col("outflow").alias("amount")),
    )
    return (ledger
            .select(*keep, F.explode(sides).alias("p"))
            .select(*keep, "p.direction", "p.amount")
            .where(F.col("amount") > 0))
