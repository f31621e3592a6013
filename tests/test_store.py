"""Landing listing and decoding, keyed replace, exports, JDBC append and pruned reads."""

from __future__ import annotations

import datetime as dt
import os
import re
import uuid

import pytest

from ledgerlens.operators import normalize
from ledgerlens.sources import files as fl
from ledgerlens.sources.tables import load
from ledgerlens.sources.versions import read_current


def test_split_csv_line():
    assert fl.split_csv_line('a,"b,c",,"d""e"') == ["a", "b,c", "", 'd"e']
    assert fl.split_csv_line("") == [""]
    assert fl.split_csv_line("x,") == ["x", ""]
    assert fl.split_csv_line('" 1,234.50 "') == [" 1,234.50 "]


def test_decode_falls_back_to_gbk():
    assert fl.decode_text("交易日期".encode("gbk")) == "交易日期"
    assert fl.decode_text(b"\xff\xfe\xfa\x00\x81") is None


def _files(spark, rows):
    return spark.createDataFrame(
        [(p, dt.datetime(2022, 1, 1), len(c), c) for p, c in rows],
        "path string, modification_time timestamp, length bigint, content binary")


def test_scan_and_decode_small_tree(spark):
    # made-up landing files for the test, including a GBK file and junk bytes
    rows = [
        ("landing/acme/20220101_u1/6222_2020.csv", "交易日期,摘要\r\n20200105,\"a,b\"\n".encode()),
        ("landing/acme/20220101_u1/6223_2020.CSV", "交易日期,摘要\n2020/1/5,费\n".encode("gbk")),
        ("landing/acme/20220101_u1/~$6222_2020.xlsx", b"lock"),
        ("landing/acme/20220101_u1/.DS_Store", b"x"),
        ("landing/acme/20220101_u1/__MACOSX/._6222_2020.csv", b"x"),
        ("landing/acme/20220101_u1/old.xls", b"\xd0\xcf\x11\xe0"),
        ("landing/acme/20220101_u1/bad.csv", b"\xff\xfe\xfa\x00\x81\n"),
        ("landing/acme/20220101_u1/notrail.csv", b"a,b\nc,d"),
    ]
    files = _files(spark, rows)
    listed = {r.path: r for r in fl.scan_statement_files(files).collect()}
    assert len(listed) == 5
    r = listed["landing/acme/20220101_u1/6223_2020.CSV"]
    assert (r.company, r.delivery, r.extension) == ("acme", "20220101_u1", "csv")
    assert listed["landing/acme/20220101_u1/old.xls"].extension == "xls"
    cells = {(r.path.rsplit("/", 1)[-1], r.row_no): (r.cells, r.error)
             for r in fl.read_statement_cells(files).collect()}
    assert cells[("6222_2020.csv", 2)] == (["20200105", "a,b"], None)
    assert cells[("6223_2020.CSV", 2)] == (["2020/1/5", "费"], None)
    assert cells[("old.xls", None)] == (None, "unreadable")
    assert cells[("bad.csv", None)] == (None, "unreadable")
    assert ("notrail.csv", 2) not in cells and cells[("notrail.csv", 1)][0] == ["a", "b"]


def test_folder_listing_equals_table_listing(spark, sf_small, tmp_path):
    files = load(spark, sf_small, "landing_files").collect()
    root = tmp_path / "landing"
    for f in files:
        target = tmp_path / f.path
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(bytes(f.content))
    listed = fl.scan_statement_files(fl.read_landing_folder(spark, str(root)))
    want = fl.scan_statement_files(load(spark, sf_small, "landing_files"))
    assert sorted(r.path for r in listed.collect()) == sorted(r.path for r in want.collect())


FIRST = [("甲/公司 =1", "s1", 1, "old"), ("甲/公司 =1", "s2", 1, "old"), ("b", "s3", 1, "old"), ("b", "s3", 1, "old"), ("c", "s4", 1, "old")]
