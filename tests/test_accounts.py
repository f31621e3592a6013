"""Views of whole companies and accounts against reference SQL and hand-built statements."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlens.operators import  normalize as n, passed_money
from test_normalize import sheet

D = dt.date


def test_money_passes_through_a_shared_counterparty(spark):
    # made-up payments: acme pays X and Y, which pay bolt; Bolt Ltd is a name of bolt itself
    rows = [("acme", "X ", 1, None, "10"), ("acme", "X", 2, "1", "5"), ("bolt", "X", 3, "12", None), ("acme", "Y", 4, None, "12"),
            ("bolt", "Y", 5, "90", None), ("acme", "Bolt Ltd", 6, None, "7"), ("bolt", "Bolt Ltd", 7, "7", None), ("bolt", " ", 8, "7", "7")]
    ledger = spark.createDataFrame(
        [("s", i, c, D(2020, 1, i), None, name, a and Decimal(a), b and Decimal(b)) for c, name, i, a, b in rows],
        "statement_id string, row_no long, company string, txn_date date, own_name string, counterparty string, "
        "inflow decimal(20,2), outflow decimal(20,2)")
    statements = spark.createDataFrame([("bolt", "Bolt Ltd")], "company string, own_name string")
    aliases = spark.createDataFrame([], "company string, alias string")
    got = passed_money.shared_counterparty_flows(ledger.unionByName(ledger), statements, aliases).collect()
    assert [tuple(r) for r in got] == [(2020, "acme", "bolt", 2, 27, 102, 24, "X")]


def test_header_clash_counts_rows_that_lose_a_value(spark):
    # a made-up sheet with two memo columns, of which the right one is used
    cells = sheet(spark, "T", "f.xlsx", "Sheet1", [
        ["摘要", "余额", "备注"], ["fee", "5", "x"], ["--", "5", "x"], [None, "5"], ["rent"]])
    rules = "company string, rule_name string, target_column string, source_header string, version long"
    plain = n.header_clashes(cells, spark.createDataFrame([], rules)).collect()
    assert [tuple(r) for r in plain] == [("T", "memo", ["摘要", "备注"], [1, 3], 3, 2)]
    blanked = spark.createDataFrame([("acme", "f.xlsx-Sheet1", "memo", "none", 1)], rules)
    assert [(r.used_position, r.n_lost) for r in n.header_clashes(cells, blanked).collect()] == [(None, 3)]
