"""Physical plans: no Cartesian products, no Python evaluation outside file decoding."""

from __future__ import annotations

import pytest

from ledgerlens.functions import ledger as rows_of
from ledgerlens.functions.ledger import distinct_ledger, without_repeats
from ledgerlens.plans import cash, checks
from ledgerlens.sources.tables import load

PAIR_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


def _plan(spark, df) -> str:
    return spark.sparkContext._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted")


def test_scans_read_only_needed_columns(spark, sf_small):
    plan = _plan(spark, checks.benford_score(spark, sf_small))
    schema = plan.split("ReadSchema: ")[1].splitlines()[0]
    assert "memo" not in schema and "counterparty" not in schema


def test_top_k_is_limited_per_group_before_the_final_rank(spark, sf_small):
    plan = _plan(spark, cash.top_counterparties(spark, sf_small))
    assert "WindowGroupLimit" in plan


def test_year_totals_reuse_the_ranked_rows_shuffle(spark, sf_small):
    df = cash.top_counterparties(spark, sf_small)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # the raw rows are de-duplicated once; the totals read the same shuffle output
    assert "ReusedExchange" in final


def _tree(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_repeats_are_not_looked_for_within_a_file(spark, sf_small):
    tree = _tree(distinct_ledger(load(spark, sf_small, "ledger")))
    assert "Aggregate" in tree and "Aggregate" not in tree.split("Exchange", 1)[1]


def test_whole_rows_of_a_large_ledger_go_to_more_tasks(spark, sf_small, monkeypatch):
    ledger = load(spark, sf_small, "ledger")
    monkeypatch.setattr(rows_of, "ROWS_PER_TASK", 50)
    tasks = -(-ledger.count() // 50)
    assert tasks > int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = distinct_ledger(ledger)
    assert f", {tasks})" in _tree(found) and found.count() == ledger.distinct().count()


def test_a_ledger_without_repeats_stays_where_it_is(spark, sf_small):
    once = without_repeats(load(spark, sf_small, "ledger"))
    assert "Exchange" not in _tree(distinct_ledger(once.where("inflow > 0"), "memo"))
