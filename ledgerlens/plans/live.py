"""Streaming jobs over the stored tables under ``base``, read as arriving files.

Each run uses a fresh checkpoint and output folder under the shared
checkpoint root, processes everything available and stops; the returned
DataFrame is the output table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import scratch_path
from ledgerlens.sources.tables import load, table_pattern
from ledgerlens.streaming import streams as st


def stream_monthly_flows(spark: SparkSession, base: str) -> DataFrame:
    table = scratch_path(spark, "monthly-flows-table")
    st.stream_monthly_flows(spark, table_pattern(base, "ledger"), table, scratch_path(spark, "monthly-flows-ckpt"))
    return st.read_current(spark, table)


def stream_supplier_months(spark: SparkSession, base: str) -> DataFrame:
    table = scratch_path(spark, "supplier-months-table")
    st.stream_supplier_months(spark, table_pattern(base, "invoices"), table, scratch_path(spark, "supplier-months-ckpt"))
    return st.read_current(spark, table)


def stream_keyword_labels(spark: SparkSession, base: str) -> DataFrame:
    sink = scratch_path(spark, "keyword-labels")
    st.stream_keyword_labels(spark, table_pattern(base, "ledger"), load(spark, base, "category_rules"), sink,
                             scratch_path(spark, "keyword-labels-ckpt"))
    return spark.read.parquet(sink)
