"""Cash-flow reports against their reference SQL and hand-built ledgers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlens.operators import cashflow as cf
from ledgerlens.plans import cash
from oracle import assert_matches

D = dt.date

CASES = [
    (cash.ledger_with_periods, cf.LEDGER_WITH_PERIODS_SQL),
    (cash.daily_positions, cf.DAILY_POSITIONS_SQL),
    (cash.consolidated_positions, cf.CONSOLIDATED_POSITIONS_SQL),
    (cash.monthly_flows, cf.MONTHLY_FLOWS_SQL),
    (cash.category_breakdown, cf.CATEGORY_BREAKDOWN_SQL),
    (cash.top_counterparties, cf.TOP_COUNTERPARTIES_SQL),
    (cash.recurring_counterparties, cf.RECURRING_COUNTERPARTIES_SQL),
    (cash.counterparty_report, cf.COUNTERPARTY_REPORT_SQL),
    (cash.large_payment_rows, cf.LARGE_PAYMENT_ROWS_SQL),
    (cash.large_payment_summary, cf.LARGE_PAYMENT_SUMMARY_SQL),
    (cash.trailing_twelve_months, cf.TRAILING_TWELVE_MONTHS_SQL),
    (cash.company_cash_report, cf.COMPANY_CASH_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_mid, job, sql):
    assert_matches(job(spark, sf_mid), sf_mid, sql)


@pytest.mark.parametrize("job,sql", CASES[:6], ids=[c[0].__name__ for c in CASES[:6]])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches(job(spark, odd_dir), odd_dir, sql)


LEDGER_COLS = ("company string, batch_id string, statement_id string, row_no bigint, "
               "txn_date date, txn_time string, own_name string, own_account string, "
               "own_bank string, counterparty string, counterparty_account string, "
               "txn_type string, memo string, inflow decimal(20,2), outflow decimal(20,2), "
               "balance decimal(20,2), category string")


def planted_ledger(spark):
    """Two accounts of one holder with planted faults, as small test rows."""
    rows = [
        ("A", 1, D(2020, 1, 31), "Bolt", "X1", "goods payment", "500", "0", "1500"),
        ("A", 2, D(2020, 1, 31), "Acme", "B", "transfer", "0", "200", "1300"),
        ("A", 3, D(2020, 2, 2), None, None, "bank fee", "0", "10.50", "1280"),
        ("A", 4, D(2020, 2, 2), "Acme", "C", None, "300", "0", "1600"),
        ("A", 5, D(2020, 2, 2), "Acme", "B", "transfer", "0", "70", "1530"),
        ("B", 1, D(2020, 1, 31), "Acme", "A", "transfer", "200", "0", "300"),
        ("B", 2, D(2020, 2, 2), "Acme", "A", "transfer", "75", "0", "375"),
        ("B", 3, D(2020, 2, 3), "Core", "X2", "salary fee", "0", "125", "250"),
    ]
    data = [("acme", "b1", acct, n, d, None, "Acme", acct, None, cp, cpa, None, memo,
             Decimal(i), Decimal(o), Decimal(b), None)
            for acct, n, d, cp, cpa, memo, i, o, b in rows]
    ledger = spark.createDataFrame(data, LEDGER_COLS)
    statements = spark.createDataFrame(
        [("A", "acme", "b1", "f", "s", "Acme", "A", None, "CNY", D(2020, 1, 30), D(2020, 2, 2),
          None, None, 5),
         ("B", "acme", "b1", "f", "s", "Acme", "B", None, "CNY", D(2020, 1, 31), D(2020, 2, 3),
          None, None, 3)],
        "statement_id string, company string, batch_id string, file string, sheet string, "
        "own_name string, own_account string, own_bank string, currency string, "
        "start_date date, end_date date, generated_on date, opening_balance decimal(20,2), "
        "n_rows bigint")
    return ledger, statements


def test_consolidated_balances_on_planted_ledger(spark):
    ledger, statements = planted_ledger(spark)
    daily = cf.daily_positions(ledger, statements)
    a = {r.day: r.closing_balance for r in daily.where("statement_id = 'A'").collect()}
    assert a[D(2020, 1, 30)] == Decimal("1000.00")
    cons = cf.consolidated_positions(daily).orderBy("day").collect()
    assert [r.balance for r in cons] == [Decimal(x) for x in
                                         ("1000", "1600", "1600", "1905", "250")]


def test_monthly_flows_on_planted_ledger(spark):
    ledger, statements = planted_ledger(spark)
    got = {r.month: (r.inflow, r.outflow)
           for r in cf.monthly_flows(ledger, statements).collect()}
    assert got[D(2020, 1, 1)] == (Decimal("700"), Decimal("200"))
    assert got[D(2020, 2, 1)] == (Decimal("375"), Decimal("205.50"))


def test_top_counterparty_shares_keep_unnamed_in_total(spark):
    ledger, _ = planted_ledger(spark)
    out = cf.top_counterparties(ledger).where("direction = 'out'").orderBy("rank").collect()
    assert [(r.counterparty, round(r.share, 6)) for r in out] == [
        ("Acme", 0.665845), ("Core", 0.308261)]


def test_large_payments_take_smallest_first(spark):
    ledger, _ = planted_ledger(spark)
    rows = cf.large_payment_rows(ledger, "2019-12-31", "2021-01-01", "month", 1, 100)
    got = sorted((r.statement_id, r.row_no) for r in rows.where("direction = 'in'").collect())
    assert got == [("A", 1), ("B", 1)]


def test_results_survive_repartitioning(spark, sf_small):
    from ledgerlens.sources.tables import load
    ledger = load(spark, sf_small, "ledger")
    a = cf.top_counterparties(ledger).collect()
    b = cf.top_counterparties(ledger.repartition(13)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
