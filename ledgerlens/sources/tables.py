"""Reading the stored tables.

Tables are Parquet, one folder or file per table under a base path. Reads
go through ``spark.read.parquet`` so column choice and filters reach the
scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "ledger", "statements", "sheet_cells", "mapping_rules", "company_aliases",
    "category_rules", "landing_files", "invoices", "cashflows", "sheet_info",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def table_pattern(base: str, name: str) -> str:
    """A pattern that only the stored table matches, for streams: they take a single file only by a pattern."""
    return f"{base.rstrip('/')}/{name}.parque[t]"


def load(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored table from ``base``."""
    return spark.read.parquet(table_path(base, name))
