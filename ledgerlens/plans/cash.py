"""Cash-flow jobs: read the stored tables under ``base`` and run one report.

Each function takes a session and the folder holding the tables and returns
the report as a DataFrame (lazy unless it writes outputs on the way).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import cashflow as cf
from ledgerlens.session import scratch_path
from ledgerlens.sources.tables import load


def ledger_with_periods(spark: SparkSession, base: str) -> DataFrame:
    return cf.ledger_with_periods(load(spark, base, "ledger"))


def daily_positions(spark: SparkSession, base: str) -> DataFrame:
    return cf.daily_positions(load(spark, base, "ledger"), load(spark, base, "statements"))


def consolidated_positions(spark: SparkSession, base: str) -> DataFrame:
    return cf.consolidated_positions(daily_positions(spark, base))


def monthly_flows(spark: SparkSession, base: str) -> DataFrame:
    return cf.monthly_flows(load(spark, base, "ledger"), load(spark, base, "statements"))


def category_breakdown(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the breakdown and the payment rows behind each group; return the breakdown."""
    out = out_dir or scratch_path(spark, "category-breakdown")
    summary, detail = cf.category_breakdown(load(spark, base, "ledger"))
    detail.write.mode("overwrite").parquet(f"{out}/payments")
    summary.write.mode("overwrite").parquet(f"{out}/summary")
    return spark.read.parquet(f"{out}/summary")


def top_counterparties(spark: SparkSession, base: str) -> DataFrame:
    return cf.top_counterparties(load(spark, base, "ledger"))


def recurring_counterparties(spark: SparkSession, base: str) -> DataFrame:
    return cf.recurring_counterparties(load(spark, base, "ledger"))


def counterparty_report(spark: SparkSession, base: str) -> DataFrame:
    return cf.counterparty_report(load(spark, base, "ledger"))


def large_payment_rows(spark: SparkSession, base: str) -> DataFrame:
    return cf.large_payment_rows(load(spark, base, "ledger"))


def large_payment_summary(spark: SparkSession, base: str) -> DataFrame:
    return cf.large_payment_summary(large_payment_rows(spark, base))


def trailing_twelve_months(spark: SparkSession, base: str) -> DataFrame:
    return cf.trailing_twelve_months(load(spark, base, "ledger"))


def company_cash_report(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the consolidated daily series and the monthly report; return the monthly table.

    The daily series is written once and the monthly report is computed
    from the written copy, so the ledger is scanned a single time and the
    lineage is cut at the daily table.
    """
    out = out_dir or scratch_path(spark, "company-cash-report")
    daily = cf.consolidated_positions(
        cf.daily_positions(load(spark, base, "ledger"), load(spark, base, "statements")))
    daily.write.mode("overwrite").partitionBy("company").parquet(f"{out}/daily")
    monthly = cf.monthly_cash_report(spark.read.schema(daily.schema).parquet(f"{out}/daily"))
    monthly.write.mode("overwrite").parquet(f"{out}/monthly")
    return spark.read.parquet(f"{out}/monthly")
