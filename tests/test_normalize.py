"""Raw-sheet normalisation against reference SQL and hand-built sheets."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import ingest as ig
from ledgerlens.operators import normalize as n
from ledgerlens.plans import intake
from oracle import assert_matches

CASES = [
    (intake.detect_headers, n.DETECT_HEADERS_SQL),
    (intake.extract_body, n.EXTRACT_BODY_SQL),
    (intake.extract_preamble, n.EXTRACT_PREAMBLE_SQL),
    (intake.infer_identity, n.INFER_IDENTITY_SQL),
    (intake.resolve_company, n.RESOLVE_COMPANY_SQL),
    (intake.map_columns, n.MAP_COLUMNS_SQL),
    (intake.split_signed_amount, n.SPLIT_SIGNED_AMOUNT_SQL),
    (intake.upsert_mapping_rules, n.UPSERT_MAPPING_RULES_SQL),
    (intake.infer_period, n.INFER_PERIOD_SQL),
    (intake.standardize_values, n.STANDARDIZE_VALUES_SQL),
    (intake.complete_sheet_info, ig.COMPLETE_SHEET_INFO_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_mid, job, sql):
    assert_matches(job(spark, sf_mid), sf_mid, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches(job(spark, odd_dir), odd_dir, sql)


CELLS = ("company string, batch_id string, file string, sheet string, statement_id string, "
         "row_no bigint, cells array<string>, error string")


def sheet(spark, sid, file, sheet_name, rows, company="acme"):
    return spark.createDataFrame(
        [(company, "b1", file, sheet_name, sid, i, r, None) for i, r in enumerate(rows, start=1)],
        CELLS)


def test_layouts(spark):
    # made-up statement sheets for the test
    pre = sheet(spark, "P", "d1/acme2019.xlsx", "Sheet1", [
        ["对账单"], ["公司名称", "Acme"], ["银行账号", "0012"],
        ["交易日", "摘要", "贷方金额", "借方金额", "余额"], ["2019-01-02", "x", "5", "0", "5"]])
    first = sheet(spark, "H", "d1/h.xlsx", "Sheet1", [
        ["交易日期", "", "对方户名", "备注"], ["20200105", "z", "Bolt", "m"]])
    signed = sheet(spark, "S", "d1/202001-3.xlsx", "示例银行", [
        ["账号 6222000000000001"], ["日期", "摘要", "收入/支出"],
        ["2020-01-05", "a", "5"], ["2020/1/6", "b", "-3"], ["20200107", "c", "n/a"]])
    none = sheet(spark, "N", "d1/n.xlsx", "Sheet1", [["notes"], ["nothing here"]])
    cells = pre.unionByName(first).unionByName(signed).unionByName(none)
    hdr = {r.statement_id: r.header_row for r in n.detect_headers(cells).collect()}
    assert hdr == {"P": 4, "H": 1, "S": 2}
    body = n.extract_body(cells).where("statement_id = 'H'").collect()[0]
    assert body.headers == ["交易日期", "对方户名", "备注"]
    aliases = spark.createDataFrame([("Acme", "acme", 1)], "alias string, company string, priority int")
    ident = {r.statement_id: r for r in n.infer_identity(cells, aliases).collect()}
    assert ident["P"].own_name == "Acme" and ident["P"].own_account == "0012"
    assert ident["S"].own_bank == "示例银行" and ident["S"].own_account == "6222000000000001"
    period = {r.statement_id: (r.start_date, r.end_date) for r in n.infer_period(cells).collect()}
    assert period["P"] == (dt.date(2019, 1, 1), dt.date(2019, 12, 31))
    assert period["S"] == (dt.date(2020, 1, 1), dt.date(2020, 3, 31))
    rules = spark.createDataFrame(
        [("acme", "d1/202001-3.xlsx-示例银行", c, h, 1) for c, h in
         [("txn_date", "日期"), ("memo", "摘要"), ("inflow", "收入/支出"), ("outflow", "收入/支出")]],
        "company string, rule_name string, target_column string, source_header string, version bigint")
    split = sorted((r.row_no, r.inflow, r.outflow) for r in n.split_signed_amount(cells, rules).collect())
    assert split == [(3, Decimal("5.00"), Decimal("0.00")), (4, Decimal("0.00"), Decimal("3.00")),
                     (5, Decimal("0.00"), Decimal("0.00"))]
    parts = ig.ingest(cells, rules, aliases)
    status = {r.statement_id: r.status for r in parts["status"].collect()}
    assert status["N"] == "no_header" and status["S"] == "needs_input"
    full = rules.unionByName(spark.createDataFrame(
        [("acme", "d1/202001-3.xlsx-示例银行", c, "none", 1) for c in
         ["txn_time", "counterparty", "counterparty_account", "txn_type", "balance"]],
        rules.schema))
    patched = spark.createDataFrame(
        [("S", "acme", "b1", "d1/202001-3.xlsx", "示例银行", "Acme", None, None, "CNY", None, None,
          None, None, 3)],
        "statement_id string, company string, batch_id string, file string, sheet string, "
        "own_name string, own_account string, own_bank string, currency string, start_date date, "
        "end_date date, generated_on date, opening_balance decimal(20,2), n_rows bigint")
    parts = ig.ingest(cells, full, aliases, patched)
    status = {r.statement_id: r.status for r in parts["status"].collect()}
    assert status["S"] == "ready"
    rows = sorted((r.row_no, r.inflow, r.outflow)
                  for r in parts["ledger"].where("statement_id = 'S'").collect())
    assert rows == [(1, Decimal("5.00"), Decimal("0.00")), (2, Decimal("0.00"), Decimal("3.00")),
                    (3, Decimal("0.00"), Decimal("0.00"))]


INFO = ("statement_id string, company string, file string, sheet string, own_name string, own_account string, "
        "own_bank string, currency string, start_date date, end_date date")


def test_which_holder_account_and_bank_win(spark):
    """The sheet's own value, then what users entered, then stored metadata, then a column of the sheet. All made up."""
    top = [["公司名称", "Own"]]
    body = [["交易日期", "摘要", "户名", "本方账号", "开户行"], ["2020-01-02", "a", "Col", "0111", "X"], ["2020-01-03", "b", "Col", "0222", "X"]]
    cells = sheet(spark, "A", "d1/a2020.csv", "Sheet1", top + body).unionByName(sheet(spark, "B", "d1/b2020.csv", "Sheet1", body))
    named = {"own_name": "户名", "own_account": "本方账号", "own_bank": "开户行"} | dict.fromkeys(
        set(n.REQUIRED_COLUMNS) - {"txn_date", "memo"}, "none")
    rules = spark.createDataFrame([("acme", f"d1/{f}2020.csv-Sheet1", c, h, 1) for f in "ab" for c, h in named.items()],
                                  "company string, rule_name string, target_column string, source_header string, version bigint")
    aliases = spark.createDataFrame([], "alias string, company string, priority int")
    info = spark.createDataFrame([("A", "acme", "d1/a2020.csv", "Sheet1", "Entered", " 0999 ", "", None, None, None),
                                  ("other", "acme", "x", "y", "Z", "1", "Z", "Z", None, None)], INFO)
    stored = spark.createDataFrame([("A", "Stored", "1", "Bank", "CNY")], "statement_id string, own_name string, own_account string, "
                                   "own_bank string, currency string").select("*", *[F.lit(None).cast(t).alias(c) for c, t in (
                                       ("start_date", "date"), ("end_date", "date"), ("generated_on", "date"), ("opening_balance", "decimal(20,2)"))])
    parts = ig.ingest(cells, rules, aliases, stored, sheet_info=info)
    status = {r.statement_id: (r.status, r.missing_metadata) for r in parts["status"].collect()}
    assert status == {"A": ("ready", []), "B": ("ready", ["currency"])}
    rows = {(r.statement_id, r.row_no): (r.own_name, r.own_account, r.own_bank) for r in parts["ledger"].collect()}
    assert rows == {("A", 1): ("Own", "0999", "Bank"), ("A", 2): ("Own", "0999", "Bank"),
                    ("B", 1): ("Col", "0111", "X"), ("B", 2): ("Col", "0222", "X")}
    statements = {r.statement_id: (r.own_name, r.own_account, r.own_bank, r.currency) for r in parts["statements"].collect()}
    assert statements == {"A": ("Own", "0999", "Bank", "CNY"), "B": ("Col", None, "X", None)}


@pytest.mark.parametrize("name,start,end", [
    ("acme2019.xlsx", dt.date(2019, 1, 1), dt.date(2019, 12, 31)),
    ("202002acme.xlsx", dt.date(2020, 2, 1), dt.date(2020, 2, 29)),
    ("202001-202003.xlsx", dt.date(2020, 1, 1), dt.date(2020, 3, 31)),
    ("202001-03.xlsx", dt.date(2020, 1, 1), dt.date(2020, 3, 31)),
    ("202001-3.xlsx", dt.date(2020, 1, 1), dt.date(2020, 3, 31)),
    ("2020-01.xlsx", None, None), ("20200115.xlsx", None, None), ("acme.xlsx", None, None),
    ("202013.xlsx", None, None), ("202003-01.xlsx", None, None),
])
def test_period_from_file_name(spark, name, start, end):
    s, e = n.period_from_file_name(F.lit(name))
    got = spark.range(1).select(s.alias("s"), e.alias("e")).collect()[0]
    assert (got.s, got.e) == (start, end)


def test_standard_values(spark):
    # made-up cell texts for the test
    texts = ["2020-01-05", "2020/1/5", "20200105", "43832", "2020-01-05 12:30:00", " 1,234.505 ",
             "-2.345", "1e3", "--", "N/A", "　none", "0012", "2020-02-30", "abc"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    text = n.standard_text(F.col("t"))
    got = df.select(text.alias("x"), n.standard_date(text).alias("d"),
                    n.standard_amount(text).alias("a")).collect()
    d = dt.date(2020, 1, 5)
    assert [r.d for r in got[:5]] == [d, d, d, dt.date(2020, 1, 2), d]
    assert got[5].a == Decimal("1234.51") and got[6].a == Decimal("-2.35")
    assert got[7].a == Decimal("1000.00")
    assert [r.x for r in got[8:11]] == [None, None, None]
    assert got[11].x == "0012" and got[11].a == Decimal("12.00")
    assert got[12].d is None and got[13].a is None


def test_bucketed_row_numbers_match_one_window(spark):
    # rows with NULL dates are rejects between accepted rows; bucket 2 of
    # statement A holds only rejects and statement C only one row
    data = [("A", p, None if p in (2, 7, 8, 9) else dt.date(2020, 1, p % 28 + 1)) for p in range(1, 15)]
    data += [("B", p, dt.date(2020, 2, 1)) for p in (3, 4, 11, 12, 30)]
    data += [("C", 5, dt.date(2020, 3, 1))]
    schema = "statement_id string, sheet_row bigint, txn_date date"
    typed = (spark.createDataFrame(data, schema)
             .withColumn("company", F.lit("acme")).withColumn("batch_id", F.lit("b1")))
    for c in ["own_name", "own_account", "own_bank", "counterparty", "counterparty_account",
              "txn_type", "memo", "category", "txn_time"]:
        typed = typed.withColumn(c, F.lit(None).cast("string"))
    for c in ["outflow", "balance"]:
        typed = typed.withColumn(c, F.lit(None).cast("decimal(20,2)"))
    typed = typed.withColumn("inflow", F.col("sheet_row").cast("decimal(20,2)"))
    got = sorted((r.statement_id, int(r.inflow), r.row_no)
                 for r in ig.number_accepted(typed, bucket_rows=3).collect())
    expected = []
    for sid in ["A", "B", "C"]:
        kept = sorted(p for s, p, d in data if s == sid and d is not None)
        expected += [(sid, p, i + 1) for i, p in enumerate(kept)]
    assert got == sorted(expected)
    assert ig.rejected_rows(typed.withColumn("first_cell", F.lit("x"))).count() == 4


def test_aliases_in_file_names_equal_a_search_for_each(spark):
    """Aliases of one letter, repeated, overlapping, padded and longer than the name."""
    names = ["", "a", "ab", "acme_bank.csv", "Acme 北京分行.xlsx", "北京", "京北", "xxacmexx", "aaaa"]
    aliases = [("a", 1), (" acme ", 1), ("acme", None), ("acme_bank.csv.old", 9), ("北京", 3), ("北京分行", 3), ("京", None),
               ("b", 1), ("", 8), (None, 8), ("xx", -5), ("xa", -5), ("aaa", 0), ("aaa", 1)]
    best = {}
    for name in names:
        found = [(p is None, -(p or 0), -len(a.strip()), a.strip()) for a, p in aliases if a and a.strip() in name]
        if found:
            best[name] = min(found)[3]
    got = n.alias_in_name(spark.createDataFrame([(x,) for x in [*names, "ab", None]], "file_name string"),
                          spark.createDataFrame(aliases, "alias string, priority int"))
    assert sorted(map(tuple, got.collect())) == sorted(best.items())


def test_only_cells_that_are_headers_leave_their_rows(spark, capsys):
    """A rule's header is looked for in whole rows; other cells aren't moved or sorted one by one."""
    rules = spark.createDataFrame(
        [("c", "f-s", "memo", "Note", 1), ("c", "f-s", "memo", "Text", 2), ("c", "f-s", "balance", "Rest", 1),
         ("c", "f-s", "inflow", "none", 1), ("d", "f-s", "memo", "Text", 1)],
        "company string, rule_name string, target_column string, source_header string, version long")
    cells = spark.createDataFrame(
        [("c", "x", "f", "s", 1, ["Text", None, "Text", "text"], None), ("c", "x", "f", "s", 2, ["Text", "Note"], None),
         ("c", "x", "f", "other", 1, ["Rest"], None)],
        "company string, statement_id string, file string, sheet string, row_no long, cells array<string>, error string")
    current = n.upsert_mapping_rules(rules, cells)
    assert {(r.company, r.target_column, r.source_header, r.header_found) for r in current.collect()} == {
        ("c", "memo", "Text", True), ("c", "balance", "Rest", False), ("c", "inflow", "none", True),
        ("d", "memo", "Text", False)}
    assert current.count() == 4
    current.explain(True)
    optimised = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert "Join" in optimised.split("Generate", 1)[1]
