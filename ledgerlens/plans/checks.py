"""Verification jobs over the stored ledger and statements under ``base``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import verify as v
from ledgerlens.session import scratch_path
from ledgerlens.sources.tables import load


def balance_breaks(spark: SparkSession, base: str) -> DataFrame:
    return v.balance_breaks(load(spark, base, "ledger"))


def benford_digits(spark: SparkSession, base: str) -> DataFrame:
    return v.benford_digits(load(spark, base, "ledger"))


def benford_score(spark: SparkSession, base: str) -> DataFrame:
    return v.benford_score(load(spark, base, "ledger"))


def missing_fields(spark: SparkSession, base: str) -> DataFrame:
    return v.missing_fields(load(spark, base, "ledger"))


def coverage_intervals(spark: SparkSession, base: str) -> DataFrame:
    return v.coverage_intervals(load(spark, base, "statements"))


def coverage_gaps(spark: SparkSession, base: str) -> DataFrame:
    return v.coverage_gaps(v.coverage_intervals(load(spark, base, "statements")))


def out_of_period_rows(spark: SparkSession, base: str) -> DataFrame:
    return v.out_of_period_rows(load(spark, base, "ledger"), load(spark, base, "statements"))


def duplicate_ledger_rows(spark: SparkSession, base: str) -> DataFrame:
    return v.duplicate_ledger_rows(load(spark, base, "ledger"))


def undeclared_accounts(spark: SparkSession, base: str) -> DataFrame:
    return v.undeclared_accounts(load(spark, base, "ledger"), load(spark, base, "statements"),
                                 load(spark, base, "company_aliases"))


def unmatched_transfers(spark: SparkSession, base: str) -> DataFrame:
    return v.unmatched_transfers(load(spark, base, "ledger"), load(spark, base, "statements"),
                                 load(spark, base, "company_aliases"))


def verification_report(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the verification report partitioned by company and batch; read it back."""
    out = out_dir or scratch_path(spark, "verification-report")
    report = v.verification_report(load(spark, base, "ledger"), load(spark, base, "statements"),
                                   load(spark, base, "company_aliases"))
    # one row per statement: small enough to gather each company and batch
    # into one task, so every folder gets a single file
    (report.repartition("company", "batch_id")
     .write.mode("overwrite").partitionBy("company", "batch_id").parquet(out))
    return spark.read.schema(report.schema).parquet(out).select(*report.columns)
