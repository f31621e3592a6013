"""Normalisation of raw statement sheets into the typed ledger.

Input is ``sheet_cells``: one row per sheet row with its cells as an array
of texts. Every sheet of every layout runs through one plan: the header
row is found per sheet, the preamble above it is read by label, columns
are mapped by synonyms and the company's templates, and body rows are
projected and typed through each sheet's own column positions.

Vocabularies (header keywords, preamble labels, column synonyms) are small
constant tables embedded as literal maps; mapping rules and aliases are
data and are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.sqltext import trim_sql
from ledgerlens.functions.text import blank_to_null, trim_ws
from ledgerlens.schemas import STATEMENT_COLUMNS

# A row is a sheet's header when a cell equals one of these words exactly:
# memo, transaction type, transaction time, date, remarks, transaction date,
# counterparty account.
HEADER_KEYWORDS = ["摘要", "交易类型", "交易时间", "日期", "备注", "交易日期", "对方账号"]

# Preamble labels (compared after trimming) and the metadata field each fills.
PREAMBLE_LABELS = {
    "公司名称": "own_name",
    "银行帐号": "own_account",
    "银行账号": "own_account",
    "本方账号": "own_account",
    "本方银行": "own_bank",
    "帐户币种": "currency",
    "账户币种": "currency",
    "查询开始日期": "start_date",
    "查询结束日期": "end_date",
    "对帐单期初余额": "opening_balance",
    "生成日期": "generated_on",
}
PREAMBLE_FIELDS = ["own_name", "own_account", "own_bank", "currency", "start_date", "end_date",
                   "opening_balance", "generated_on"]
# Metadata a statement should carry; the status table reports each missing one.
EXPECTED_METADATA = ["own_name", "own_account", "own_bank", "currency", "start_date", "end_date"]
# Metadata without which a sheet is held back: the account identifies the
# statement and the period bounds every check on it.
REQUIRED_METADATA = ["own_account", "start_date", "end_date"]

# Source headers that map to each ledger column by exact equality.
COLUMN_SYNONYMS = {
    "txn_date": ["交易日", "交易日期"],
    "txn_time": ["交易时间"],
    "counterparty": ["收/付方名称", "对方名称", "对方户名", "对方单位名称"],
    "counterparty_account": ["收/付方帐号", "对方账号"],
    "txn_type": ["交易类型"],
    "memo": ["摘要", "备注"],
    "inflow": ["贷方金额", "贷方发生额", "流入金额", "收取金额", "汇入金额"],
    "outflow": ["借方金额", "借方发生额", "流出金额", "汇出金额", "支出金额"],
    "balance": ["余额", "交易后余额", "账户余额"],
}
MAPPED_COLUMNS = ["txn_date", "txn_time", "counterparty", "counterparty_account", "txn_type",
                  "memo", "inflow", "outflow", "balance", "category"]
# Columns a sheet must map (or blank with 'none') before it can be ingested;
# holder, account and bank come from metadata and the category is optional.
REQUIRED_COLUMNS = ["txn_date", "txn_time", "counterparty", "counterparty_account", "txn_type",
                    "memo", "inflow", "outflow", "balance"]

# Cell texts that mean "no value", compared case-insensitively after trimming.
BLANK_MARKERS = ["none", "nan", "null", "--", "—", "n/a"]

# The word "bank": a sheet named with it names the statement's bank.
BANK_WORD = "银行"

SHEET_KEYS = ["statement_id", "company", "batch_id", "file", "sheet"]


def _literal_map(pairs: dict) -> Column:
    return F.create_map(*[F.lit(x) for kv in pairs.items() for x in kv])


def _rows(sheet_cells: DataFrame) -> DataFrame:
    return sheet_cells.where(F.col("error").isNull() & F.col("cells").isNotNull())


# ---------------------------------------------------------------- header, body, preamble

def detect_headers(sheet_cells: DataFrame) -> DataFrame:
    """Each sheet's first row holding a header keyword, with its cells."""
    kw = F.array(*[F.lit(k) for k in HEADER_KEYWORDS])
    hits = _rows(sheet_cells).where(F.exists("cells", lambda c: F.array_contains(kw, c)))
    return hits.groupBy(*SHEET_KEYS).agg(
        F.min("row_no").alias("header_row"), F.min_by("cells", "row_no").alias("header"))


_KW_SQL = ", ".join(f"'{k}'" for k in HEADER_KEYWORDS)
_HEADER_CTE = f"""
hdr AS (
  SELECT statement_id, company, batch_id, file, sheet, min(row_no) AS header_row,
         arg_min(cells, row_no) AS header
  FROM sheet_cells
  WHERE error IS NULL AND cells IS NOT NULL AND len(list_intersect(cells, [{_KW_SQL}])) > 0
  GROUP BY ALL)
"""

DETECT_HEADERS_SQL = f"WITH {_HEADER_CTE} SELECT * FROM hdr"


def _named_positions(header: Column) -> Column:
    """0-based positions of header cells that are not blank."""
    idx = F.sequence(F.lit(0), F.size(header) - 1)
    return F.filter(idx, lambda i: trim_ws(F.get(header, i)) != "")


def extract_body(sheet_cells: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Rows below each header, restricted to named columns, with the sheet's body size."""
    headers = headers if headers is not None else detect_headers(sheet_cells)
    h = headers.select("statement_id", "header_row", "header",
                       _named_positions(F.col("header")).alias("named"))
    body = (_rows(sheet_cells).select("statement_id", "row_no", "cells")
            .join(h, "statement_id")
            .where(F.col("row_no") > F.col("header_row")))
    # the body size is a partial aggregate joined back on the sheet key, so
    # a very large sheet is not gathered into one window partition
    sizes = body.groupBy("statement_id").agg(F.count(F.lit(1)).alias("n_body_rows"))
    return body.join(sizes, "statement_id").select(
        "statement_id", "row_no",
        F.transform("named", lambda i: F.get(F.col("header"), i)).alias("headers"),
        F.transform("named", lambda i: F.get(F.col("cells"), i)).alias("cell_values"),
        "n_body_rows")


EXTRACT_BODY_SQL = f"""WITH {_HEADER_CTE},
h AS (SELECT statement_id, header_row, header,
             list_filter(range(1, len(header) + 1), lambda i: {trim_sql('header[i]')} <> '') AS named
      FROM hdr),
b AS (
  SELECT s.statement_id, s.row_no, s.cells, h.header, h.named
  FROM sheet_cells s JOIN h USING (statement_id)
  WHERE s.error IS NULL AND s.cells IS NOT NULL AND s.row_no > h.header_row)
SELECT statement_id, row_no,
       list_transform(named, lambda i: header[i]) AS headers,
       list_transform(named, lambda i: CASE WHEN i <= len(cells) THEN cells[i] END) AS cell_values,
       count(*) OVER (PARTITION BY statement_id) AS n_body_rows
FROM b
"""


def extract_preamble(sheet_cells: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Metadata fields read from labelled cells above the header; the last occurrence wins.

    The value is the trimmed cell right of the label, NULL when empty or
    missing. One aggregation computes all eight fields per sheet.
    """
    headers = headers if headers is not None else detect_headers(sheet_cells)
    labels = _literal_map(PREAMBLE_LABELS)
    above = (_rows(sheet_cells).select("statement_id", "row_no", "cells")
             .join(headers.select("statement_id", "header_row"), "statement_id")
             .where(F.col("row_no") < F.col("header_row")))
    cells = (above.select("statement_id", "row_no", "cells",
                          F.posexplode("cells").alias("pos", "cell"))
             .withColumn("field", F.try_element_at(labels, trim_ws("cell")))
             .where(F.col("field").isNotNull())
             .withColumn("value", blank_to_null(F.get(F.col("cells"), F.col("pos") + 1))))
    order = F.struct("row_no", "pos")
    fields = cells.groupBy("statement_id").agg(*[
        F.max_by("value", F.when(F.col("field") == f, order)).alias(f) for f in PREAMBLE_FIELDS])
    return headers.select("statement_id").join(fields, "statement_id", "left").select(
        "statement_id", *PREAMBLE_FIELDS)


_LABELS_SQL = " UNION ALL ".join(f"SELECT '{k}' AS label, '{v}' AS field"
                                 for k, v in PREAMBLE_LABELS.items())
_PREAMBLE_CTE = f"""{_HEADER_CTE},
lab AS ({_LABELS_SQL}),
above AS (
  SELECT s.statement_id, s.row_no, s.cells, unnest(range(1, len(s.cells) + 1)) AS pos
  FROM sheet_cells s JOIN hdr h USING (statement_id)
  WHERE s.error IS NULL AND s.cells IS NOT NULL AND s.row_no < h.header_row),
found AS (
  SELECT a.statement_id, a.row_no, a.pos, lab.field,
         nullif({trim_sql('CASE WHEN a.pos + 1 <= len(a.cells) THEN a.cells[a.pos + 1] END')}, '') AS value
  FROM above a JOIN lab ON lab.label = {trim_sql('a.cells[a.pos]')}),
lastv AS (
  SELECT statement_id, field, arg_max(value, row_no * 100000 + pos, 1)[1] AS value
  FROM found GROUP BY ALL),
pre AS (
  SELECT h.statement_id,
    {", ".join(f"(SELECT value FROM lastv v WHERE v.statement_id = h.statement_id AND v.field = '{f}') AS {f}" for f in PREAMBLE_FIELDS)}
  FROM hdr h)
"""

EXTRACT_PREAMBLE_SQL = f"WITH {_PREAMBLE_CTE} SELECT * FROM pre"


# ---------------------------------------------------------------- identity and period

def _alias_winners(aliases: DataFrame) -> DataFrame:
    """One row per trimmed alias: the company with the highest priority, then smallest id."""
    a = aliases.select(trim_ws("alias").alias("alias"), "company", "priority").where(
        F.col("alias") != "")
    w = Window.partitionBy("alias").orderBy(F.col("priority").desc_nulls_last(), F.col("company"))
    return a.withColumn("rn", F.row_number().over(w)).where("rn = 1").drop("rn")


def file_name_of(c: str = "file") -> Column:
    return F.element_at(F.split(F.col(c), "/"), -1)


def alias_in_name(names: DataFrame, aliases: DataFrame) -> DataFrame:
    """The alias (trimmed) found in each ``file_name``: highest priority, then longest, then smallest text.

    Of a name's substrings only those are looked up that begin as an alias does
    and are as long as one that begins so. Names without any alias are left out.
    """
    known = aliases.select(trim_ws("alias").alias("alias"), F.col("priority").cast("long")).where("alias <> ''")
    lengths = known.select(F.substring("alias", 1, 2).alias("start"), F.length("alias").alias("n")).distinct()
    places = (names.select("file_name").where("file_name <> ''").distinct()
              .select("file_name", F.explode(F.expr("sequence(1, length(file_name))")).alias("at"))
              .select("file_name", "at", F.explode(F.expr(
                  "array_distinct(array(substring(file_name, at, 1), substring(file_name, at, 2)))")).alias("start")))
    found = (places.join(lengths, "start").where("at + n - 1 <= length(file_name)")
             .select("file_name", F.expr("substring(file_name, at, n)").alias("alias")).distinct().join(known, "alias"))
    order = F.struct(F.col("priority").isNull(), -F.col("priority"), -F.length("alias"), "alias")
    return found.groupBy("file_name").agg(F.min(order)["alias"].alias("file_alias"))


def infer_identity(sheet_cells: DataFrame, aliases: DataFrame,
                   preamble: DataFrame | None = None, headers: DataFrame | None = None
                   ) -> DataFrame:
    """Holder, bank and account of each sheet with a header.

    Holder: the preamble's, else the alias found in the file name with the
    highest priority, then longest, then smallest text. Bank: the sheet
    name when it contains the word for bank, else the preamble's. Account:
    the leftmost 16 to 19 digit run in the first cell of row 1, else the
    preamble's.
    """
    headers = headers if headers is not None else detect_headers(sheet_cells)
    preamble = preamble if preamble is not None else extract_preamble(sheet_cells, headers)
    sheets = headers.select("statement_id", "file", "sheet", file_name_of().alias("file_name"))
    first_cell = (_rows(sheet_cells).where(F.col("row_no") == 1)
                  .select("statement_id", F.get(F.col("cells"), 0).alias("a1")))
    digits = F.regexp_extract(F.coalesce(F.col("a1"), F.lit("")), "([0-9]{16,19})", 1)
    return (sheets.join(preamble, "statement_id", "left")
            .join(alias_in_name(sheets, aliases), "file_name", "left")
            .join(first_cell, "statement_id", "left")
            .select("statement_id",
                    F.coalesce("own_name", "file_alias").alias("own_name"),
                    F.when(F.col("sheet").contains(BANK_WORD), F.col("sheet"))
                    .otherwise(F.col("own_bank")).alias("own_bank"),
                    F.coalesce(F.when(digits != "", digits), F.col("own_account")).alias("own_account")))


INFER_IDENTITY_SQL = f"""WITH {_PREAMBLE_CTE},
sh AS (SELECT statement_id, file, sheet, string_split(file, '/')[-1] AS file_name FROM hdr),
al AS (SELECT {trim_sql('alias')} AS alias, priority FROM company_aliases WHERE {trim_sql('alias')} <> ''),
cand AS (
  SELECT sh.statement_id, al.alias, al.priority FROM sh JOIN al ON contains(sh.file_name, al.alias)),
best AS (
  SELECT statement_id, alias AS file_alias FROM (
    SELECT *, row_number() OVER (PARTITION BY statement_id
                                 ORDER BY priority DESC NULLS LAST, length(alias) DESC, alias) AS rn
    FROM cand) WHERE rn = 1),
a1 AS (SELECT statement_id, cells[1] AS a1 FROM sheet_cells WHERE row_no = 1 AND error IS NULL AND cells IS NOT NULL),
d AS (SELECT statement_id, nullif(regexp_extract(coalesce(a1, ''), '([0-9]{{16,19}})', 1), '') AS digits FROM a1)
SELECT sh.statement_id, coalesce(pre.own_name, best.file_alias) AS own_name,
       CASE WHEN contains(sh.sheet, '{BANK_WORD}') THEN sh.sheet ELSE pre.own_bank END AS own_bank,
       coalesce(d.digits, pre.own_account) AS own_account
FROM sh LEFT JOIN pre USING (statement_id) LEFT JOIN best USING (statement_id)
LEFT JOIN d USING (statement_id)
"""


def parse_date_text(c: Column) -> Column:
    """A date from yyyy-MM-dd, yyyy/M/d or yyyyMMdd text, NULL otherwise."""
    dash = F.regexp_extract(c, r"^(\d{4}-\d{2}-\d{2})$", 1)
    slash = F.regexp_extract(c, r"^(\d{4}/\d{1,2}/\d{1,2})$", 1)
    compact = F.regexp_extract(c, r"^(\d{8})$", 1)
    return F.coalesce(
        F.when(dash != "", F.try_to_date(dash, "yyyy-MM-dd")),
        F.when(slash != "", F.try_to_date(slash, "yyyy/M/d")),
        F.when(compact != "", F.try_to_date(compact, "yyyyMMdd")))


_PERIOD_RE = r"(199[0-9]|20[0-9]{2})([0-9]*)(-?)([0-9]*)"


def _month_start(y: Column, m: Column) -> Column:
    valid = m.between(1, 12)
    text = F.concat(y.cast("string"), F.lit("-"), F.lpad(m.cast("string"), 2, "0"), F.lit("-01"))
    return F.when(valid, F.try_to_date(text, "yyyy-MM-dd"))


def _period_parts(name: Column) -> tuple[Column, Column, Column]:
    """Year, first digit group and second digit group of a file name's period."""
    return (F.regexp_extract(name, _PERIOD_RE, 1), F.regexp_extract(name, _PERIOD_RE, 2),
            F.regexp_extract(name, _PERIOD_RE, 4))


def _period_months(y: Column, a: Column, b: Column) -> tuple[Column, Column]:
    """First day of the first month and of the last month a name spells, or NULL."""
    yi = y.cast("int")
    ai = F.when(F.length(a) == 2, a.cast("int"))
    start = (F.when(y == "", None)
             .when((a == "") & (b == ""), _month_start(yi, F.lit(1)))
             .when(F.length(a) == 2, _month_start(yi, ai)))
    last = (F.when(y == "", None)
            .when((a == "") & (b == ""), _month_start(yi, F.lit(12)))
            .when((F.length(a) == 2) & (b == ""), _month_start(yi, ai))
            .when((F.length(a) == 2) & (F.length(b) == 6)
                  & F.substring(b, 1, 4).rlike("^(199[0-9]|20[0-9]{2})$"),
                  _month_start(F.substring(b, 1, 4).cast("int"), F.substring(b, 5, 2).cast("int")))
            .when((F.length(a) == 2) & F.length(b).between(1, 2), _month_start(yi, b.cast("int"))))
    return start, last


def _period_bounds(start: Column, last_month: Column) -> tuple[Column, Column]:
    end = F.last_day(last_month)
    ok = start.isNotNull() & end.isNotNull() & (start <= end)
    return F.when(ok, start), F.when(ok, end)


def period_from_file_name(name: Column) -> tuple[Column, Column]:
    """(start, end) of the period a file name spells, or NULLs.

    Shapes: YYYY; YYYYMM; YYYYMM-YYYYMM; YYYYMM-MM or YYYYMM-M.
    """
    return _period_bounds(*_period_months(*_period_parts(name)))


def infer_period(sheet_cells: DataFrame, preamble: DataFrame | None = None,
                 headers: DataFrame | None = None) -> DataFrame:
    """Statement period from the preamble when both bounds parse, else from the file name.

    Written as successive projections (parts, months, bounds) so each
    parsed piece is computed once.
    """
    headers = headers if headers is not None else detect_headers(sheet_cells)
    preamble = preamble if preamble is not None else extract_preamble(sheet_cells, headers)
    y, a, b = _period_parts(file_name_of())
    p = (headers.select("statement_id", y.alias("y"), a.alias("a"), b.alias("b"))
         .join(preamble.select("statement_id", "start_date", "end_date"), "statement_id", "left")
         .select("statement_id", "y", "a", "b",
                 parse_date_text(F.col("start_date")).alias("ps"),
                 parse_date_text(F.col("end_date")).alias("pe")))
    first, last = _period_months(F.col("y"), F.col("a"), F.col("b"))
    p = p.select("statement_id", "ps", "pe", first.alias("first_month"), last.alias("last_month"))
    fs, fe = _period_bounds(F.col("first_month"), F.col("last_month"))
    p = p.select("statement_id", "ps", "pe", fs.alias("fs"), fe.alias("fe"))
    from_pre = F.col("ps").isNotNull() & F.col("pe").isNotNull()
    return p.select(
        "statement_id",
        F.when(from_pre, F.col("ps")).otherwise(F.col("fs")).alias("start_date"),
        F.when(from_pre, F.col("pe")).otherwise(F.col("fe")).alias("end_date"),
        F.when(from_pre, F.lit("preamble")).when(F.col("fs").isNotNull(), F.lit("file_name"))
        .alias("period_source"))


_DATE_TEXT_SQL = """coalesce(
  CASE WHEN regexp_matches({x}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN try_strptime({x}, '%Y-%m-%d')::DATE END,
  CASE WHEN regexp_matches({x}, '^[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}$') THEN try_strptime({x}, '%Y/%m/%d')::DATE END,
  CASE WHEN regexp_matches({x}, '^[0-9]{{8}}$') THEN try_strptime({x}, '%Y%m%d')::DATE END)"""


def _month_sql(y: str, m: str) -> str:
    return (f"CASE WHEN TRY_CAST({m} AS INTEGER) BETWEEN 1 AND 12 "
            f"THEN make_date(TRY_CAST({y} AS INTEGER), TRY_CAST({m} AS INTEGER), 1) END")


INFER_PERIOD_SQL = f"""WITH {_PREAMBLE_CTE},
parts AS (
  SELECT h.statement_id,
         regexp_extract(string_split(h.file, '/')[-1], '{_PERIOD_RE}', 1) AS y,
         regexp_extract(string_split(h.file, '/')[-1], '{_PERIOD_RE}', 2) AS a,
         regexp_extract(string_split(h.file, '/')[-1], '{_PERIOD_RE}', 4) AS b,
         {_DATE_TEXT_SQL.format(x='pre.start_date')} AS ps,
         {_DATE_TEXT_SQL.format(x='pre.end_date')} AS pe
  FROM hdr h LEFT JOIN pre USING (statement_id)),
months AS (
  SELECT *,
    CASE WHEN y = '' THEN NULL
         WHEN a = '' AND b = '' THEN {_month_sql('y', '1')}
         WHEN length(a) = 2 THEN {_month_sql('y', 'a')} END AS first_month,
    CASE WHEN y = '' THEN NULL
         WHEN a = '' AND b = '' THEN {_month_sql('y', '12')}
         WHEN length(a) = 2 AND b = '' THEN {_month_sql('y', 'a')}
         WHEN length(a) = 2 AND length(b) = 6
              AND regexp_matches(substr(b, 1, 4), '^(199[0-9]|20[0-9]{{2}})$')
           THEN {_month_sql('substr(b, 1, 4)', 'substr(b, 5, 2)')}
         WHEN length(a) = 2 AND length(b) BETWEEN 1 AND 2 THEN {_month_sql('y', 'b')} END AS last_month
  FROM parts),
bounds AS (
  SELECT *,
    CASE WHEN first_month <= last_day(last_month) THEN first_month END AS fs,
    CASE WHEN first_month <= last_day(last_month) THEN last_day(last_month) END AS fe
  FROM months)
SELECT statement_id,
       CASE WHEN ps IS NOT NULL AND pe IS NOT NULL THEN ps ELSE fs END AS start_date,
       CASE WHEN ps IS NOT NULL AND pe IS NOT NULL THEN pe ELSE fe END AS end_date,
       CASE WHEN ps IS NOT NULL AND pe IS NOT NULL THEN 'preamble'
            WHEN fs IS NOT NULL THEN 'file_name' END AS period_source
FROM bounds
"""


# ---------------------------------------------------------------- company, mapping

def resolve_company(statements: DataFrame, aliases: DataFrame) -> DataFrame:
    """Company id per statement holder: alias match, 'temp' when blank, else the name itself."""
    winners = _alias_winners(aliases).select(F.col("alias").alias("name"),
                                             F.col("company").alias("alias_company"))
    s = statements.select("statement_id", "own_name", trim_ws("own_name").alias("name"))
    return (s.join(winners, "name", "left")
            .select("statement_id", "own_name",
                    F.when(F.coalesce(F.col("name"), F.lit("")) == "", F.lit("temp"))
                    .otherwise(F.coalesce("alias_company", "name")).alias("resolved_company"),
                    (F.col("alias_company").isNotNull()
                     & (F.coalesce(F.col("name"), F.lit("")) != "")).alias("matched")))


RESOLVE_COMPANY_SQL = f"""
WITH al AS (
  SELECT alias, company FROM (
    SELECT {trim_sql('alias')} AS alias, company,
           row_number() OVER (PARTITION BY {trim_sql('alias')} ORDER BY priority DESC NULLS LAST, company) AS rn
    FROM company_aliases) WHERE rn = 1 AND alias <> ''),
s AS (SELECT statement_id, own_name, {trim_sql('own_name')} AS name FROM statements)
SELECT s.statement_id, s.own_name,
       CASE WHEN coalesce(s.name, '') = '' THEN 'temp' ELSE coalesce(al.company, s.name) END AS resolved_company,
       (al.company IS NOT NULL AND coalesce(s.name, '') <> '') AS matched
FROM s LEFT JOIN al ON al.alias = s.name
"""


def current_rules(mapping_rules: DataFrame) -> DataFrame:
    """One rule per company, template and column: the highest version's header.

    When that version holds several headers the greatest text wins.
    """
    w = Window.partitionBy("company", "rule_name", "target_column").orderBy(
        F.col("version").desc(), F.col("source_header").desc())
    return (mapping_rules.withColumn("rn", F.row_number().over(w)).where("rn = 1").drop("rn"))


def _rightmost(header: Column, value: Column) -> Column:
    """1-based position of the rightmost header cell equal to ``value``, NULL if none."""
    idx = F.sequence(F.lit(1), F.greatest(F.size(header), F.lit(1)))
    hits = F.filter(idx, lambda i: F.get(header, i - 1) == value)
    return F.array_max(hits)


def map_columns(sheet_cells: DataFrame, mapping_rules: DataFrame,
                headers: DataFrame | None = None) -> DataFrame:
    """Header positions per sheet and ledger column: synonyms, then the template's override."""
    headers = headers if headers is not None else detect_headers(sheet_cells)
    syn = _literal_map({s: col for col, ss in COLUMN_SYNONYMS.items() for s in ss})
    by_syn = (headers.select("statement_id", F.posexplode("header").alias("pos", "cell"))
              .withColumn("target_column", F.try_element_at(syn, F.col("cell")))
              .where(F.col("target_column").isNotNull())
              .groupBy("statement_id", "target_column")
              .agg((F.max("pos") + 1).cast("int").alias("position"))
              .withColumn("source", F.lit("synonym")))
    rules = current_rules(mapping_rules).select("company", "rule_name", "target_column",
                                                "source_header")
    tmpl = (headers.select("statement_id", "company", "header",
                           F.concat_ws("-", "file", "sheet").alias("rule_name"))
            .join(rules, ["company", "rule_name"])
            .select("statement_id", "target_column",
                    F.when(F.col("source_header") == "none", None)
                    .otherwise(_rightmost(F.col("header"), F.col("source_header")))
                    .cast("int").alias("position"),
                    F.when(F.col("source_header") == "none", F.lit("none"))
                    .otherwise(F.lit("template")).alias("source")))
    kept_syn = by_syn.join(tmpl.select("statement_id", "target_column"),
                           ["statement_id", "target_column"], "left_anti")
    tmpl_out = tmpl.where((F.col("source") == "none") | F.col("position").isNotNull())
    return kept_syn.unionByName(tmpl_out)


_SYN_SQL = " UNION ALL ".join(f"SELECT '{s}' AS cell, '{c}' AS target_column"
                              for c, ss in COLUMN_SYNONYMS.items() for s in ss)
_MAP_CTE = f"""{_HEADER_CTE},
syn AS ({_SYN_SQL}),
hp AS (SELECT statement_id, company, file, sheet, header,
              unnest(range(1, len(header) + 1)) AS pos FROM hdr),
bysyn AS (
  SELECT hp.statement_id, syn.target_column, CAST(max(hp.pos) AS INTEGER) AS position, 'synonym' AS source
  FROM hp JOIN syn ON syn.cell = hp.header[hp.pos] GROUP BY ALL),
cur AS (
  SELECT company, rule_name, target_column, source_header FROM (
    SELECT *, row_number() OVER (PARTITION BY company, rule_name, target_column
                                 ORDER BY version DESC, source_header DESC) AS rn
    FROM mapping_rules) WHERE rn = 1),
tm AS (
  SELECT h.statement_id, c.target_column,
         CASE WHEN c.source_header = 'none' THEN NULL ELSE
           CAST(list_max(list_filter(range(1, len(h.header) + 1), lambda i: h.header[i] = c.source_header)) AS INTEGER)
         END AS position,
         CASE WHEN c.source_header = 'none' THEN 'none' ELSE 'template' END AS source
  FROM hdr h JOIN cur c ON c.company = h.company AND c.rule_name = h.file || '-' || h.sheet),
mapped AS (
  SELECT * FROM bysyn b WHERE NOT EXISTS (
    SELECT 1 FROM tm WHERE tm.statement_id = b.statement_id AND tm.target_column = b.target_column)
  UNION ALL
  SELECT * FROM tm WHERE source = 'none' OR position IS NOT NULL)
"""

MAP_COLUMNS_SQL = f"WITH {_MAP_CTE} SELECT * FROM mapped"


def header_clashes(sheet_cells: DataFrame, mapping_rules: DataFrame) -> DataFrame:
    """Sheets in which several headers map to one ledger column, and the rows that lose a value.

    Only one of the clashing headers is used: the rightmost, or the one that
    the company's template names. ``n_lost`` counts the rows in which another
    of them holds a value.
    """
    headers = detect_headers(sheet_cells)
    syn = _literal_map({s: col for col, ss in COLUMN_SYNONYMS.items() for s in ss})
    found = (headers.select("statement_id", "header_row", F.posexplode("header").alias("pos", "cell"))
             .withColumn("target_column", F.try_element_at(syn, F.col("cell")))
             .where(F.col("target_column").isNotNull())
             .groupBy("statement_id", "header_row", "target_column")
             .agg(F.array_sort(F.collect_list(F.struct((F.col("pos") + 1).alias("position"), "cell"))).alias("hits"))
             .where(F.size("hits") > 1))
    used = map_columns(sheet_cells, mapping_rules, headers).select(
        "statement_id", "target_column", F.col("position").alias("used_position"))
    clashes = (found.join(used, ["statement_id", "target_column"], "left")
               .select("statement_id", "header_row", "target_column", F.col("hits.cell").alias("headers"),
                       F.col("hits.position").alias("positions"), "used_position"))
    unused = F.filter("positions", lambda p: ~p.eqNullSafe(F.col("used_position")))
    lost = (_rows(sheet_cells).select("statement_id", "row_no", "cells")
            .join(clashes.select("statement_id", "header_row", "target_column", unused.alias("unused")),
                  "statement_id")
            .where((F.col("row_no") > F.col("header_row"))
                   & F.exists("unused", lambda p: standard_text(F.get(F.col("cells"), p - 1)).isNotNull()))
            .groupBy("statement_id", "target_column").agg(F.count(F.lit(1)).alias("n_lost")))
    return clashes.join(lost, ["statement_id", "target_column"], "left").select(
        "statement_id", "target_column", "headers", "positions", "used_position",
        F.coalesce("n_lost", F.lit(0)).alias("n_lost"))


_MARKERS_SQL = ", ".join(f"'{m}'" for m in BLANK_MARKERS)
HEADER_CLASHES_SQL = f"""WITH {_MAP_CTE},
hit AS (
  SELECT hp.statement_id, syn.target_column, CAST(hp.pos AS INTEGER) AS pos, hp.header[hp.pos] AS cell
  FROM hp JOIN syn ON syn.cell = hp.header[hp.pos]),
clash AS (
  SELECT statement_id, target_column, list(cell ORDER BY pos) AS headers, list(pos ORDER BY pos) AS positions
  FROM hit GROUP BY ALL HAVING count(*) > 1),
c AS (
  SELECT clash.*, m.position AS used_position
  FROM clash LEFT JOIN mapped m USING (statement_id, target_column)),
body AS (
  SELECT s.statement_id, s.row_no, s.cells FROM sheet_cells s JOIN hdr h USING (statement_id)
  WHERE s.error IS NULL AND s.cells IS NOT NULL AND s.row_no > h.header_row),
cell AS (
  SELECT c.statement_id, c.target_column, b.row_no, {trim_sql('b.cells[hit.pos]')} AS value
  FROM c JOIN hit USING (statement_id, target_column) JOIN body b USING (statement_id)
  WHERE hit.pos IS DISTINCT FROM c.used_position),
lost AS (
  SELECT statement_id, target_column, count(DISTINCT row_no) AS n_lost FROM cell
  WHERE value <> '' AND lower(value) NOT IN ({_MARKERS_SQL}) GROUP BY ALL)
SELECT c.*, coalesce(n_lost, 0) AS n_lost FROM c LEFT JOIN lost USING (statement_id, target_column)
"""


def upsert_mapping_rules(mapping_rules: DataFrame, sheet_cells: DataFrame) -> DataFrame:
    """Current rule per company, template and column, flagged when its header exists.

    A header exists when some cell of some row of a sheet of the same
    company, whose file and sheet joined by '-' name the template, equals it.
    Rows meet the headers of their template as a whole, and only the cells that
    are among those go on, so no task sorts all cells of its sheets.
    """
    rules = current_rules(mapping_rules).select("company", "rule_name", "target_column",
                                                "source_header", "version")
    wanted = rules.groupBy("company", "rule_name").agg(F.collect_set("source_header").alias("headers"))
    cells = (_rows(sheet_cells)
             .select("company", F.concat_ws("-", "file", "sheet").alias("rule_name"), "cells")
             .join(wanted, ["company", "rule_name"])
             .select("company", "rule_name", F.explode(F.array_intersect("cells", "headers")).alias("source_header"))
             .distinct()
             .withColumn("found", F.lit(True)))
    return (rules.join(cells, ["company", "rule_name", "source_header"], "left")
            .select("company", "rule_name", "target_column", "source_header", "version",
                    ((F.col("source_header") == "none") | F.col("found").isNotNull())
                    .alias("header_found")))


UPSERT_MAPPING_RULES_SQL = """
WITH cur AS (
  SELECT company, rule_name, target_column, source_header, version FROM (
    SELECT *, row_number() OVER (PARTITION BY company, rule_name, target_column
                                 ORDER BY version DESC, source_header DESC) AS rn
    FROM mapping_rules) WHERE rn = 1),
cells AS (
  SELECT DISTINCT company, file || '-' || sheet AS rule_name, unnest(cells) AS cell
  FROM sheet_cells WHERE error IS NULL AND cells IS NOT NULL)
SELECT c.*, (c.source_header = 'none' OR EXISTS (
    SELECT 1 FROM cells x WHERE x.company = c.company AND x.rule_name = c.rule_name
      AND x.cell = c.source_header)) AS header_found
FROM cur c
"""


# ---------------------------------------------------------------- values

def standard_text(c: Column) -> Column:
    """Trimmed text, NULL when empty or a blank marker."""
    t = trim_ws(c)
    return F.when((t != "") & ~F.lower(t).isin(BLANK_MARKERS), t)


_DATE_TIME_TAIL = r"( \d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?$"


def standard_date(text: Column) -> Column:
    """A date from a date-like text (optionally with a time) or a spreadsheet serial."""
    dash = F.regexp_extract(text, r"^(\d{4}-\d{2}-\d{2})" + _DATE_TIME_TAIL, 1)
    slash = F.regexp_extract(text, r"^(\d{4}/\d{1,2}/\d{1,2})" + _DATE_TIME_TAIL, 1)
    compact = F.regexp_extract(text, r"^(\d{8})" + _DATE_TIME_TAIL, 1)
    serial = F.when(text.rlike(r"^\d{5}$"), text.cast("int"))
    return F.coalesce(
        F.when(dash != "", F.try_to_date(dash, "yyyy-MM-dd")),
        F.when(slash != "", F.try_to_date(slash, "yyyy/M/d")),
        F.when(compact != "", F.try_to_date(compact, "yyyyMMdd")),
        F.when(serial.between(20000, 80000),
               F.date_add(F.lit("1899-12-30").cast("date"), serial)))


_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def standard_amount(text: Column) -> Column:
    """A decimal amount from text with thousands separators, rounded half away from zero."""
    plain = F.regexp_replace(text, ",", "")
    # digits far behind the point can't change a rounding to two places, but a cast would round them first
    short = F.regexp_replace(plain, r"(\.\d{18})\d+", "$1")
    value = F.when(plain.rlike(_NUMBER), short.try_cast("decimal(38,18)"))
    return F.round(value, 2).try_cast("decimal(20,2)")


def standardize_values(sheet_cells: DataFrame) -> DataFrame:
    """One typed row per raw cell: cleaned text, date and amount readings."""
    cells = _rows(sheet_cells).select("statement_id", "row_no",
                                      F.posexplode("cells").alias("pos", "cell"))
    text = standard_text(F.col("cell"))
    return cells.select("statement_id", "row_no", (F.col("pos") + 1).cast("int").alias("position"),
                        text.alias("cell_text")).select(
        "statement_id", "row_no", "position", "cell_text",
        standard_date(F.col("cell_text")).alias("as_date"),
        standard_amount(F.col("cell_text")).alias("as_amount"))


_TIME_TAIL_SQL = "( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?$"

STANDARDIZE_VALUES_SQL = f"""
WITH c AS (
  SELECT statement_id, row_no, cells, unnest(range(1, len(cells) + 1)) AS position
  FROM sheet_cells WHERE error IS NULL AND cells IS NOT NULL),
t AS (
  SELECT statement_id, row_no, CAST(position AS INTEGER) AS position,
         {trim_sql('cells[position]')} AS x FROM c),
v AS (
  SELECT statement_id, row_no, position,
         CASE WHEN x <> '' AND lower(x) NOT IN (MARKERS) THEN x END AS cell_text FROM t)
SELECT statement_id, row_no, position, cell_text,
  coalesce(
    CASE WHEN regexp_matches(cell_text, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}{_TIME_TAIL_SQL}')
         THEN try_strptime(substr(cell_text, 1, 10), '%Y-%m-%d')::DATE END,
    CASE WHEN regexp_matches(cell_text, '^[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}{_TIME_TAIL_SQL}')
         THEN try_strptime(regexp_extract(cell_text, '^([0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}})', 1), '%Y/%m/%d')::DATE END,
    CASE WHEN regexp_matches(cell_text, '^[0-9]{{8}}{_TIME_TAIL_SQL}')
         THEN try_strptime(substr(cell_text, 1, 8), '%Y%m%d')::DATE END,
    CASE WHEN regexp_matches(cell_text, '^[0-9]{{5}}$') AND TRY_CAST(cell_text AS INTEGER) BETWEEN 20000 AND 80000
         THEN CAST(DATE '1899-12-30' + TRY_CAST(cell_text AS INTEGER) AS DATE) END) AS as_date,
  CASE WHEN regexp_matches(replace(cell_text, ',', ''), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
       THEN TRY_CAST(round(TRY_CAST(replace(cell_text, ',', '') AS DECIMAL(38,18)), 2) AS DECIMAL(20,2)) END AS as_amount
FROM v
""".replace("MARKERS", "'none', 'nan', 'null', '--', '—', 'n/a'")


def split_signed_amount(sheet_cells: DataFrame, mapping_rules: DataFrame,
                        headers: DataFrame | None = None) -> DataFrame:
    """Split one signed amount column into inflow and outflow for the sheets that use one."""
    headers = headers if headers is not None else detect_headers(sheet_cells)
    rules = current_rules(mapping_rules)
    pairs = (rules.where(F.col("target_column").isin("inflow", "outflow"))
             .groupBy("company", "rule_name")
             .agg(F.max(F.when(F.col("target_column") == "inflow", F.col("source_header"))).alias("i"),
                  F.max(F.when(F.col("target_column") == "outflow", F.col("source_header"))).alias("o"))
             .where(F.col("i") == F.col("o")))
    sheets = (headers.select("statement_id", "company", "header_row", "header",
                             F.concat_ws("-", "file", "sheet").alias("rule_name"))
              .join(pairs, ["company", "rule_name"])
              .withColumn("position", _rightmost(F.col("header"), F.col("i")))
              .where(F.col("position").isNotNull())
              .select("statement_id", "header_row", "position"))
    body = (_rows(sheet_cells).select("statement_id", "row_no", "cells")
            .join(sheets, "statement_id")
            .where(F.col("row_no") > F.col("header_row")))
    signed = F.get(F.col("cells"), F.col("position") - 1)
    amount = F.regexp_replace(trim_ws("signed_text"), ",", "").try_cast("decimal(20,2)")
    return (body.select("statement_id", "row_no", signed.alias("signed_text"))
            .withColumn("amount", amount)
            .select("statement_id", "row_no", "signed_text",
                    F.when(F.col("amount") > 0, F.col("amount")).otherwise(F.lit(0))
                    .cast("decimal(20,2)").alias("inflow"),
                    F.when(F.col("amount") < 0, -F.col("amount")).otherwise(F.lit(0))
                    .cast("decimal(20,2)").alias("outflow")))


SPLIT_SIGNED_AMOUNT_SQL = f"""WITH {_HEADER_CTE},
cur AS (
  SELECT company, rule_name, target_column, source_header FROM (
    SELECT *, row_number() OVER (PARTITION BY company, rule_name, target_column
                                 ORDER BY version DESC, source_header DESC) AS rn
    FROM mapping_rules) WHERE rn = 1),
pairs AS (
  SELECT company, rule_name FROM cur
  GROUP BY ALL
  HAVING max(CASE WHEN target_column = 'inflow' THEN source_header END)
       = max(CASE WHEN target_column = 'outflow' THEN source_header END)),
hdrs AS (
  SELECT h.statement_id, h.header_row,
         list_max(list_filter(range(1, len(h.header) + 1),
                  lambda i: h.header[i] = c.source_header)) AS position
  FROM hdr h JOIN pairs p ON p.company = h.company AND p.rule_name = h.file || '-' || h.sheet
  JOIN cur c ON c.company = h.company AND c.rule_name = h.file || '-' || h.sheet
            AND c.target_column = 'inflow'),
b AS (
  SELECT s.statement_id, s.row_no,
         CASE WHEN hd.position <= len(s.cells) THEN s.cells[hd.position] END AS signed_text
  FROM sheet_cells s JOIN hdrs hd USING (statement_id)
  WHERE hd.position IS NOT NULL AND s.error IS NULL AND s.cells IS NOT NULL AND s.row_no > hd.header_row),
a AS (SELECT *, TRY_CAST(replace({trim_sql('signed_text')}, ',', '') AS DECIMAL(20,2)) AS amount FROM b)
SELECT statement_id, row_no, signed_text,
       CAST(CASE WHEN amount > 0 THEN amount ELSE 0 END AS DECIMAL(20,2)) AS inflow,
       CAST(CASE WHEN amount < 0 THEN -amount ELSE 0 END AS DECIMAL(20,2)) AS outflow
FROM a
"""


# ---------------------------------------------------------------- metadata merge

def merge_statement_info(stored: DataFrame, patch: DataFrame,
                         key: str = "statement_id") -> DataFrame:
    """Statement metadata with a patch applied: a patched value wins, NULL keeps the stored one.

    Statements only in the patch are added.
    """
    fields = [c for c in STATEMENT_COLUMNS if c != key]
    s = stored.select(key, *[F.col(c).alias(f"s_{c}") for c in fields])
    p = patch.select(key, *[F.col(c).alias(f"p_{c}") for c in fields])
    return s.join(p, key, "full").select(
        key, *[F.coalesce(f"p_{c}", f"s_{c}").alias(c) for c in fields])
