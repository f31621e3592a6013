"""Result tables that grow by changes: latest rows, replays, and what a batch writes."""

from __future__ import annotations

import os
import random

from ledgerlens.sources.changes import merge_updates, read_current

COLUMNS = "company string, month int, total long"


def folders(table) -> set[str]:
    return {os.path.join(at, name) for at, _, names in os.walk(f"{table}/rows") for name in names if name.endswith(".parquet")}


def test_the_latest_row_of_each_key_counts(spark, tmp_path):
    table, expected, draw = str(tmp_path / "totals"), {}, random.Random(3)
    assert read_current(spark, table) is None
    for batch in range(5):
        changed = {(draw.choice(["a", "b", None]), draw.randrange(6)): draw.randrange(100) for _ in range(batch * 2)}
        expected |= changed
        merge_updates(spark, spark.createDataFrame([(*k, v) for k, v in changed.items()], COLUMNS),
                      table, ["company", "month"], batch, buckets=3, turns=2)
        got = read_current(spark, table)
        assert got.columns == ["company", "month", "total"]
        assert {(r.company, r.month): r.total for r in got.collect()} == expected
        assert got.count() == len(expected)


def test_a_batch_writes_its_own_rows_and_counts_once(spark, tmp_path):
    table = str(tmp_path / "totals")
    rows = lambda *of: spark.createDataFrame(list(of), COLUMNS)
    merge_updates(spark, rows(*[("a", m, 1) for m in range(200)]), table, ["company", "month"], 0, turns=1000)
    before = folders(table)
    merge_updates(spark, rows(("a", 7, 2)), table, ["company", "month"], 1, turns=1000)
    assert len(folders(table) - before) == 1
    # a replayed batch changes nothing, whatever it brings
    merge_updates(spark, rows(("a", 7, 3)), table, ["company", "month"], 1, turns=1000)
    assert {r.month: r.total for r in read_current(spark, table).collect()} == {m: 2 if m == 7 else 1 for m in range(200)}


def test_another_number_of_buckets_keeps_the_latest_rows(spark, tmp_path):
    table = str(tmp_path / "totals")
    for batch, buckets in enumerate([2, 5, 5, 2, 3, 3]):
        merge_updates(spark, spark.createDataFrame([("a", m, batch) for m in range(batch, 12)], COLUMNS),
                      table, ["company", "month"], batch, buckets=buckets, turns=2)
    assert {r.month: r.total for r in read_current(spark, table).collect()} == {m: min(m, 5) for m in range(12)}
