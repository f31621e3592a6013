"""Laws the reports must keep on any input, checked on the odd-rows tables."""

from __future__ import annotations
from pyspark.sql import functions as F

from ledgerlens.operators import cashflow as cf
from ledgerlens.operators import suppliers as s
from ledgerlens.sources.tables import load


def test_monthly_flows_equal_daily_flows(spark, odd_dir):
    ledger, statements = load(spark, odd_dir, "ledger"), load(spark, odd_dir, "statements")
    daily = (cf.daily_positions(ledger, statements)
             .groupBy("company", "batch_id", F.trunc("day", "month").alias("month"))
             .agg(F.sum("inflow").alias("i"), F.sum("outflow").alias("o")))
    monthly = cf.monthly_flows(ledger, statements)
    joined = monthly.join(daily, ["company", "batch_id", "month"], "left").fillna(0, ["i", "o"])
    assert joined.where((F.col("inflow") != F.col("i")) | (F.col("outflow") != F.col("o"))).count() == 0


def test_category_shares_sum_to_one(spark, odd_dir):
    summary, detail = cf.category_breakdown(load(spark, odd_dir, "ledger"))
    sums = summary.groupBy("company", "batch_id", "direction", "year").agg(
        F.sum("share").alias("s"))
    assert sums.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0
    assert detail.count() == summary.agg(F.sum("n_payments")).collect()[0][0]


def test_supplier_months_add_up_to_the_year(spark, odd_dir):
    lines = s.clean_lines(load(spark, odd_dir, "invoices"))
    monthly = s.monthly_category_spend(lines).groupBy("company", "category").agg(
        F.sum("amount").alias("m"), F.count(F.lit(1)).alias("k"))
    yearly = s.annual_spend(lines).where(F.col("supplier").isNull())
    joined = monthly.join(yearly, ["company", "category"])
    assert joined.where((F.col("m") != F.col("amount")) | (F.col("k") != 12)).count() == 0
    hist = s.active_month_histogram(s.supplier_activity(s.supplier_months(lines)))
    assert hist.agg(F.sum("n_suppliers")).collect()[0][0] == \
        lines.select("company", "supplier").distinct().count()
