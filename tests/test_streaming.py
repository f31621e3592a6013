"""Streams end in the batch result, across batching, repeats and a restart."""

from __future__ import annotations

from pyspark.sql import functions as F
from ledgerlens.plans import live
from ledgerlens.sources.tables import load
from ledgerlens.streaming import landing
from ledgerlens.streaming import streams as st
from oracle import assert_matches


def _deliver(df, folder, parts: int, seed: int) -> None:
    """Write ``df`` into ``folder`` as ``parts`` files of rows in random order."""
    shuffled = df.withColumn("_r", F.rand(seed)).orderBy("_r").drop("_r")
    shuffled.repartition(parts).write.mode("append").parquet(folder)


def test_monthly_flows_stream_with_repeats_and_restart(spark, odd_dir, tmp_path):
    ledger = load(spark, odd_dir, "ledger")
    src, table, ckpt = str(tmp_path / "src"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    first, second = ledger.randomSplit([0.5, 0.5], seed=7)
    _deliver(first, src, 3, 1)
    st.stream_monthly_flows(spark, src, table, ckpt)
    # the second delivery re-sends part of the first: repeats must count once
    _deliver(second.unionByName(first.limit(500)), src, 4, 2)
    st.stream_monthly_flows(spark, src, table, ckpt)
    assert_matches(st.read_current(spark, table).select(
        "company", "batch_id", "month", "inflow", "outflow", "n_rows"),
        odd_dir, st.STREAM_MONTHLY_FLOWS_SQL)


def test_supplier_months_stream_with_restart(spark, odd_dir, tmp_path):
    inv = load(spark, odd_dir, "invoices")
    src, table, ckpt = str(tmp_path / "src"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    early, late = inv.randomSplit([0.7, 0.3], seed=3)
    _deliver(early, src, 2, 5)
    st.stream_supplier_months(spark, src, table, ckpt)
    _deliver(late.unionByName(early.limit(200)), src, 2, 6)
    st.stream_supplier_months(spark, src, table, ckpt)
    assert_matches(st.read_current(spark, table).select(
        "company", "supplier", "month", "net_amount", "n_lines", "active"),
        odd_dir, st.STREAM_SUPPLIER_MONTHS_SQL)


def test_stream_jobs_over_stored_tables(spark, sf_small):
    assert_matches(live.stream_monthly_flows(spark, sf_small).select(
        "company", "batch_id", "month", "inflow", "outflow", "n_rows"),
        sf_small, st.STREAM_MONTHLY_FLOWS_SQL)


def _as_folders(spark, base, folder, *names) -> str:
    """The same tables, each stored as a folder of several files."""
    for name in names:
        load(spark, base, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_monthly_flows_of_a_table_stored_as_a_folder(spark, odd_dir, tmp_path):
    base = _as_folders(spark, odd_dir, tmp_path, "ledger")
    assert_matches(live.stream_monthly_flows(spark, base), odd_dir, st.STREAM_MONTHLY_FLOWS_SQL)


def test_supplier_months_of_a_table_stored_as_a_folder(spark, odd_dir, tmp_path):
    base = _as_folders(spark, odd_dir, tmp_path, "invoices")
    assert_matches(live.stream_supplier_months(spark, base), odd_dir, st.STREAM_SUPPLIER_MONTHS_SQL)


def _land(root, rel, text, encoding="utf-8"):
    target = root / rel
    target.parent.mkdir(parents=True, exist_ok=True)
    target.write_bytes(text.encode(encoding))


def test_landed_files_take_what_users_entered(spark):
    """Known by company and base name; a row with a sheet belongs to another delivery. Names are made up."""
    sheets = spark.createDataFrame([("k1", "acme", "62220000_2020.csv"), ("k2", "bolt", "62220000_2020.csv")],
                                   "statement_id string, company string, file string")
    info = spark.createDataFrame([("x", "acme", "62220000_2020.csv", None, "Acme"), ("y", "bolt", "62220000_2020.csv", "S", "Bolt")],
                                 "statement_id string, company string, file string, sheet string, own_name string")
    assert [(r.statement_id, r.own_name) for r in landing.entered_for_files(sheets, info).collect()] == [("k1", "Acme")]
