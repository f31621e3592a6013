"""Supplier reports against reference SQL and a small hand-built invoice set."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlens.operators import suppliers as s
from ledgerlens.plans import supply
from oracle import assert_matches

CASES = [
    (supply.annual_spend, s.ANNUAL_SPEND_SQL),
    (supply.monthly_category_spend, s.MONTHLY_CATEGORY_SPEND_SQL),
    (supply.category_supplier_matrix, s.CATEGORY_SUPPLIER_MATRIX_SQL),
    (supply.supplier_category_matrix, s.SUPPLIER_CATEGORY_MATRIX_SQL),
    (supply.supplier_active_months, s.SUPPLIER_ACTIVE_MONTHS_SQL),
    (supply.active_month_histogram, s.ACTIVE_MONTH_HISTOGRAM_SQL),
    (supply.supplier_first_last_month, s.SUPPLIER_FIRST_LAST_MONTH_SQL),
    (supply.supplier_turnover_counts, s.SUPPLIER_TURNOVER_COUNTS_SQL),
    (supply.turnover_month_share, s.TURNOVER_MONTH_SHARE_SQL),
    (supply.turnover_lifetime_share, s.TURNOVER_LIFETIME_SHARE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_mid, job, sql):
    assert_matches(job(spark, sf_mid), sf_mid, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches(job(spark, odd_dir), odd_dir, sql)


def small_invoices(spark):
    rows = [
        ("2020-01-10", "Oak", "meat", "100"), ("2020-03-10", "Oak", "meat", "50"),
        ("2020-03-11", "Oak", "veg", "30"), ("2020-02-10", "Pine", "veg", "40"),
        ("2020-03-12", "Pine", "veg", "20"), ("2020-01-15", "Hen-Co", "meat", "60"),
        ("2020-02-15", "Hen-Co", "meat", "25"), ("2020-02-16", "Hen-Co ", "meat", "-25"),
        ("2020-02-16", "Hen-Co ", "meat", "-25"),
    ]
    data = [(f"i{i}", 1 if i < 8 else 1, "acme", dt.date.fromisoformat(d), sup, cat, "g",
             Decimal(a)) for i, (d, sup, cat, a) in enumerate(rows)]
    # the last line repeats invoice i7 line 1 exactly and must count once
    data[-1] = ("i7",) + data[-1][1:]
    return spark.createDataFrame(
        data, "invoice_no string, line_no int, company string, invoice_date date, "
              "supplier string, category string, goods string, amount decimal(20,2)")


def test_small_invoice_reports(spark):
    lines = s.clean_lines(small_invoices(spark))
    spend = {(r.category, r.supplier): (r.amount, r.supplier_total)
             for r in s.annual_spend(lines).collect()}
    assert spend[("meat", None)][0] == Decimal("210")
    assert spend[("veg", None)][0] == Decimal("90")
    assert spend[("meat", "Oak")] == (Decimal("150"), Decimal("180"))
    months = s.supplier_months(lines)
    act = s.supplier_activity(months)
    got = {r.supplier: (r.active_months, r.first_month, r.last_month) for r in act.collect()}
    assert got == {"Oak": (2, 1, 3), "Pine": (2, 2, 3), "Hen-Co": (1, 1, 1)}
    share = {(r.kind, r.month): round(r.share, 6)
             for r in s.turnover_month_share(months, act).collect()}
    assert share == {("new", 1): 1.0, ("new", 2): 1.0, ("lost", 1): 0.375, ("lost", 3): 1.0}
    life = {(r.kind, r.month): round(r.share, 6)
            for r in s.turnover_lifetime_share(months, act).collect()}
    assert life == {("new", 1): 0.8, ("new", 2): 0.428571, ("lost", 1): 0.375, ("lost", 3): 0.8}


def test_matrix_subtotals_add_up(spark, sf_small):
    lines = supply._lines(spark, sf_small)
    m = s.category_supplier_matrix(lines)
    sub = m.where("is_subtotal").groupBy().sum("total").collect()[0][0]
    det = m.where("not is_subtotal").groupBy().sum("total").collect()[0][0]
    assert sub == det


def test_year_report_writes_every_part(spark, sf_small):
    counts = {r.report: r.n_rows for r in supply.supplier_year_report(spark, sf_small).collect()}
    assert len(counts) == 10
    assert counts["annual_spend"] == supply.annual_spend(spark, sf_small).count()
