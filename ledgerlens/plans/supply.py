"""Supplier report jobs over the stored invoices under ``base``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import suppliers as s
from ledgerlens.session import scratch_path
from ledgerlens.sources.tables import load

YEAR = 2020


def _lines(spark: SparkSession, base: str, year: int = YEAR) -> DataFrame:
    return s.clean_lines(load(spark, base, "invoices"), year)


def _activity(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    months = s.supplier_months(_lines(spark, base))
    return months, s.supplier_activity(months)


def annual_spend(spark: SparkSession, base: str) -> DataFrame:
    return s.annual_spend(_lines(spark, base))


def monthly_category_spend(spark: SparkSession, base: str) -> DataFrame:
    return s.monthly_category_spend(_lines(spark, base))


def category_supplier_matrix(spark: SparkSession, base: str) -> DataFrame:
    return s.category_supplier_matrix(_lines(spark, base))


def supplier_category_matrix(spark: SparkSession, base: str) -> DataFrame:
    return s.supplier_category_matrix(_lines(spark, base))


def supplier_active_months(spark: SparkSession, base: str) -> DataFrame:
    return s.supplier_active_months(_activity(spark, base)[1])


def active_month_histogram(spark: SparkSession, base: str) -> DataFrame:
    return s.active_month_histogram(_activity(spark, base)[1])


def supplier_first_last_month(spark: SparkSession, base: str) -> DataFrame:
    return s.supplier_first_last_month(_activity(spark, base)[1])


def supplier_turnover_counts(spark: SparkSession, base: str) -> DataFrame:
    return s.supplier_turnover_counts(_activity(spark, base)[1])


def turnover_month_share(spark: SparkSession, base: str) -> DataFrame:
    months, activity = _activity(spark, base)
    return s.turnover_month_share(months, activity)


def turnover_lifetime_share(spark: SparkSession, base: str) -> DataFrame:
    months, activity = _activity(spark, base)
    return s.turnover_lifetime_share(months, activity)


def supplier_year_report(spark: SparkSession, base: str, out_dir: str | None = None,
                         year: int = YEAR) -> DataFrame:
    """Write every supplier report of ``year`` into one folder; return a row count per part.

    The cleaned lines and the supplier-month aggregate are written once and
    every report reads those copies, so the invoices are scanned a single
    time and each report's lineage starts at a stored table.
    """
    out = out_dir or scratch_path(spark, f"supplier-year-{year}")
    s.clean_lines(load(spark, base, "invoices"), year).write.mode("overwrite").parquet(f"{out}/_lines")
    lines = spark.read.parquet(f"{out}/_lines")
    s.supplier_months(lines).write.mode("overwrite").parquet(f"{out}/_supplier_months")
    months = spark.read.parquet(f"{out}/_supplier_months")
    activity = s.supplier_activity(months)
    parts = {
        "annual_spend": s.annual_spend(lines),
        "monthly_category_spend": s.monthly_category_spend(lines),
        "category_supplier_matrix": s.category_supplier_matrix(lines),
        "supplier_category_matrix": s.supplier_category_matrix(lines),
        "supplier_active_months": s.supplier_active_months(activity),
        "active_month_histogram": s.active_month_histogram(activity),
        "supplier_first_last_month": s.supplier_first_last_month(activity),
        "supplier_turnover_counts": s.supplier_turnover_counts(activity),
        "turnover_month_share": s.turnover_month_share(months, activity),
        "turnover_lifetime_share": s.turnover_lifetime_share(months, activity),
    }
    for name, df in parts.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
    counts = [spark.read.parquet(f"{out}/{name}").groupBy().count()
              .select(F.lit(name).alias("report"), F.lit(f"{out}/{name}").alias("path"),
                      F.col("count").alias("n_rows"))
              for name in parts]
    return reduce(DataFrame.unionByName, counts)
