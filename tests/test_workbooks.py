"""Workbooks made here by hand, part by part, come back as the texts that their cells show."""

from __future__ import annotations

import io
import zipfile

import pytest

from ledgerlens.sources import workbooks as wb
from ledgerlens.sources.files import read_statement_cells
from ledgerlens.streaming.landing import landing_sheets

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
KIND = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
RELS = '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">%s</Relationships>'


def relation(name: str, kind: str, target: str) -> str:
    return f'<Relationship Id="{name}" Type="{KIND}/{kind}" Target="{target}"/>'


def workbook(sheets: dict[str, str], texts: str = "") -> bytes:
    """A workbook of the given rows (XML) per sheet and shared texts (XML)."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as book:
        book.writestr("_rels/.rels", RELS % relation("a", "officeDocument", "xl/workbook.xml"))
        names = "".join(f'<sheet name="{name}" sheetId="{i}" r:id="s{i}"/>' for i, name in enumerate(sheets, 1))
        book.writestr("xl/workbook.xml", f'<workbook {MAIN} xmlns:r="{KIND}"><sheets>{names}</sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels", RELS % (
            relation("t", "sharedStrings", "/xl/sharedStrings.xml")
            + "".join(relation(f"s{i}", "worksheet", f"worksheets/sheet{i}.xml") for i in range(1, len(sheets) + 1))))
        book.writestr("xl/sharedStrings.xml", f"<sst {MAIN}>{texts}</sst>")
        for i, rows in enumerate(sheets.values(), 1):
            book.writestr(f"xl/worksheets/sheet{i}.xml",
                          f"<worksheet {MAIN}><cols/><sheetData>{rows}</sheetData></worksheet>")
    return out.getvalue()


def rows_of(content: bytes) -> list[tuple]:
    return list(wb.workbook_rows(io.BytesIO(content)))


def test_kinds_of_cells():
    texts = ("<si><t> a &amp; b\n</t></si>"
             "<si><r><t>two </t></r><r><rPr><b/></rPr><t>runs</t></r><rPh sb='0' eb='1'><t>hint</t></rPh></si>"
             "<si><t>_x005F_x000D_|_x000D_|_xD83D__xDE00_</t></si><si/>")
    row = ('<row r="2"><c r="B2" t="s"><v>0</v></c><c r="C2" t="s"><v>1</v></c><c t="s"><v>2</v></c>'
           '<c r="F2" t="inlineStr"><is><t>in</t></is></c><c r="G2" t="b"><v>1</v></c><c r="H2" t="str"><f>A1</f><v>f</v></c>'
           '<c r="I2" t="e"><v>#N/A</v></c><c r="J2" t="s"><v>3</v></c><c r="AA2"><v>12</v></c><c r="AB2" s="4"/></row>')
    got = rows_of(workbook({"one": '<row r="1"><c r="A1" s="1"/></row>' + row + '<row r="9"/>', "empty": ""}, texts))
    assert got == [("one", 1, []), ("one", 2, [
        "", " a & b\n", "two runs", "_x000D_|\r|\U0001F600", "", "in", "TRUE", "f", "#N/A", "", *[""] * 16, "12"])]


@pytest.mark.parametrize("raw,shown", [
    ("0", "0"), ("-0", "0"), ("123456789012345", "123456789012345"), ("0.30000000000000004", "0.3"), ("1500.50", "1500.5"),
    ("6.2220212345678E+18", "6222021234567800000"), ("-1.5E-3", "-0.0015"), ("100", "100")])
def test_numbers_come_without_a_format(raw, shown):
    assert wb.number_text(raw) == shown


def cells(*rows: str) -> str:
    return "".join(f'<row r="{i}">{r}</row>' for i, r in enumerate(rows, 1))


def test_damaged_files_do_not_stop_the_others(spark):
    good = workbook({"s": cells("<c><v>1</v></c>")})
    # files damaged on purpose: cut off, no archive, broken XML after good rows, a text that isn't there
    bad = [good[:-30], b"plain", workbook({"s": cells("<c><v>1</v></c>") + "<row"}), b"", None,
           workbook({"s": cells("<c><v>1</v></c>", '<c t="s"><v>7</v></c>')}),
           workbook({"s": '<row r="2"><c><v>1</v></c></row><row r="1"><c><v>1</v></c></row>'})]
    files = spark.createDataFrame(
        [("in/good.XLSX", good), ("in/~$lock.xlsx", good), ("in/other.csv", b"a\n")]
        + [(f"in/bad{i}.xlsx", b) for i, b in enumerate(bad)], "path string, content binary")
    got = sorted(tuple(r) for r in wb.read_workbook_cells(files).collect())
    assert got == sorted([("in/good.XLSX", "s", 1, ["1"], None)]
                         + [(f"in/bad{i}.xlsx", None, None, None, "unreadable") for i in range(len(bad))])


def test_long_worksheets_come_whole(spark, monkeypatch):
    n = 3 * wb.HELD_ROWS // 2
    rows = "".join(f'<row r="{2 * i}"><c><v>{i}</v></c></row>' for i in range(1, n // 2 + 1))
    files = spark.createDataFrame([("a.xlsx", workbook({"s": rows, "t": rows}))], "path string, content binary")
    got = wb.read_workbook_cells(files).groupBy("sheet").agg({"row_no": "max", "*": "count", "cells": "max"}).collect()
    assert {r.sheet for r in got} == {"s", "t"} and all(r["count(1)"] == r["max(row_no)"] == n for r in got)


def landed(name: str, content: bytes) -> tuple:
    return f"landing/acme/20200101_u1/{name}", None, len(content), content


def test_a_workbook_and_its_csv_export_give_equal_cells(spark):
    # made-up statement rows
    table = [["日期", "摘要", "金额"], ["2020-01-05", "fee, \"late\"", "12.5"], ["", "", "7"]]
    quote = lambda t: '"' + t.replace('"', '""') + '"' if "," in t else t
    text = "".join(",".join(map(quote, row)) + "\n" for row in table)
    xml = cells(*["".join(
        f'<c r="{"ABC"[i]}{no}"><v>{t}</v></c>' if t.replace(".", "").isdigit() else
        f'<c r="{"ABC"[i]}{no}" t="inlineStr"><is><t>{t}</t></is></c>' for i, t in enumerate(row) if t)
        for no, row in enumerate(table, 1)])
    files = spark.createDataFrame(
        [landed("62280000_2020.csv", text.encode()), landed("62280000_2020.xlsx", workbook({"p1": xml, "p2": xml}))],
        "path string, modification_time timestamp, length long, content binary")
    csv = [(r.row_no, r.cells) for r in read_statement_cells(files).where("error IS NULL").orderBy("row_no").collect()]
    assert [c for _, c in csv] == table
    sheets = landing_sheets(files)
    got = {}
    for r in sheets.orderBy("row_no").collect():
        got.setdefault((r.file, r.sheet), []).append((r.row_no, r.cells))
    assert got == {("62280000_2020.csv", "csv"): csv, ("62280000_2020.xlsx", "p1"): csv, ("62280000_2020.xlsx", "p2"): csv}
    assert sheets.select("statement_id").distinct().count() == 3
