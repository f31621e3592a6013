"""Ingesting raw sheets: metadata, status gate, ledger projection and rejects.

One plan handles every sheet of a batch, whatever its layout: the column
mapping is data (one row per sheet and ledger column), pivoted to a struct
of positions per sheet and joined to the body rows, so each row picks its
own cells with ``get(cells, position)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.sqltext import trim_sql
from ledgerlens.functions.text import trim_ws
from ledgerlens.operators import normalize as n
from ledgerlens.schemas import LEDGER_COLUMNS, STATEMENT_COLUMNS

STATUS_READY = "ready"
STATUS_NEEDS_INPUT = "needs_input"
STATUS_NO_HEADER = "no_header"
STATUS_UNREADABLE = "unreadable"


# Whose account a row belongs to: the same for a whole sheet, or a column of it that a template names.
HOLDER_COLUMNS = ["own_name", "own_account", "own_bank"]


def entered_values(sheet_info: DataFrame) -> DataFrame:
    """What users entered per statement: trimmed texts, NULL where nothing is left."""
    def value(field: str) -> Column:
        text = trim_ws(field)
        return (F.when(text != "", text) if dict(sheet_info.dtypes)[field] == "string" else F.col(field)).alias(field)

    return sheet_info.select("statement_id", *map(value, n.EXPECTED_METADATA))


def sheet_metadata(sheet_cells: DataFrame, aliases: DataFrame, statements: DataFrame | None,
                   headers: DataFrame, stored_wins: bool = False,
                   sheet_info: DataFrame | None = None) -> DataFrame:
    """Statement metadata per sheet with a header.

    Values read from the sheet win. What users entered for it (``sheet_info``)
    fills what the sheet lacks, then stored metadata of the same statement;
    with ``stored_wins`` the latter is a patch that wins over all others.
    """
    preamble = n.extract_preamble(sheet_cells, headers)
    identity = n.infer_identity(sheet_cells, aliases, preamble, headers)
    period = n.infer_period(sheet_cells, preamble, headers)
    m = (headers.select(*n.SHEET_KEYS)
         .join(identity, "statement_id", "left")
         .join(period.select("statement_id", "start_date", "end_date", "period_source"),
               "statement_id", "left")
         .join(preamble.select("statement_id", "currency",
                               F.col("opening_balance").alias("opening_text"),
                               F.col("generated_on").alias("generated_text")),
               "statement_id", "left")
         .withColumn("opening_balance", n.standard_amount(n.standard_text(F.col("opening_text"))))
         .withColumn("generated_on", n.standard_date(n.standard_text(F.col("generated_text"))))
         .drop("opening_text", "generated_text"))
    if sheet_info is not None:
        entered = entered_values(sheet_info)
        m = m.join(entered.select("statement_id", *[F.col(c).alias(f"entered_{c}") for c in n.EXPECTED_METADATA]),
                   "statement_id", "left")
        m = m.withColumns({c: F.coalesce(c, f"entered_{c}") for c in n.EXPECTED_METADATA}).drop(
            *[f"entered_{c}" for c in n.EXPECTED_METADATA])
    if statements is None:
        return m
    stored = statements.select("statement_id", *[
        F.col(c).alias(f"stored_{c}") for c in
        ["own_name", "own_account", "own_bank", "currency", "start_date", "end_date",
         "generated_on", "opening_balance"]])
    m = m.join(stored, "statement_id", "left")
    for c in ["own_name", "own_account", "own_bank", "currency", "start_date", "end_date",
              "generated_on", "opening_balance"]:
        first, second = (F.col(f"stored_{c}"), F.col(c)) if stored_wins else (
            F.col(c), F.col(f"stored_{c}"))
        m = m.withColumn(c, F.coalesce(first, second)).drop(f"stored_{c}")
    return m


def mapping_struct(mapping: DataFrame) -> DataFrame:
    """One row per sheet: a position and source per mapped ledger column."""
    return mapping.groupBy("statement_id").agg(
        *[F.max(F.when(F.col("target_column") == c, F.col("position"))).alias(f"pos_{c}")
          for c in [*n.MAPPED_COLUMNS, *HOLDER_COLUMNS]],
        F.collect_list(F.struct("target_column", "position", "source")).alias("mapping"),
        F.array_sort(F.collect_set("target_column")).alias("decided"))


def ingest_status(sheet_cells: DataFrame, metadata: DataFrame, mapping: DataFrame,
                  headers: DataFrame,
                  required_columns: Sequence[str] = n.REQUIRED_COLUMNS,
                  required_metadata: Sequence[str] = n.REQUIRED_METADATA) -> DataFrame:
    """Per raw sheet: status, unmapped required columns, headers, mapping and missing metadata.

    A sheet is held back (needs_input) when a required column is neither
    mapped nor blanked on purpose, or when required metadata is missing;
    other missing metadata is reported without holding the sheet back. A
    holder, account or bank that a column of the sheet gives isn't missing.
    """
    sheets = sheet_cells.groupBy("statement_id", "company", "batch_id", "file", "sheet").agg(
        F.max(F.col("error")).alias("error"))
    maps = mapping_struct(mapping)
    req = F.array(*[F.lit(c) for c in required_columns])
    reported = list(dict.fromkeys([*n.EXPECTED_METADATA, *required_metadata]))
    missing_meta = F.filter(
        F.array(*[F.when(F.col(c).isNull() & (F.col(f"pos_{c}").isNull() if c in HOLDER_COLUMNS else F.lit(True)),
                         F.lit(c)) for c in reported]),
        lambda x: x.isNotNull())
    blocking = F.array(*[F.lit(c) for c in required_metadata])
    out = (sheets.join(headers.select("statement_id", "header_row", "header"), "statement_id", "left")
           .join(maps, "statement_id", "left")
           .join(metadata.select("statement_id", *reported), "statement_id", "left")
           .withColumn("unmapped_columns",
                       F.array_except(req, F.coalesce("decided", F.array().cast("array<string>"))))
           .withColumn("missing_metadata", missing_meta))
    status = (F.when(F.col("error").isNotNull(), F.lit(STATUS_UNREADABLE))
              .when(F.col("header_row").isNull(), F.lit(STATUS_NO_HEADER))
              .when((F.size("unmapped_columns") > 0)
                    | F.arrays_overlap("missing_metadata", blocking),
                    F.lit(STATUS_NEEDS_INPUT))
              .otherwise(F.lit(STATUS_READY)))
    return out.select(
        "statement_id", "company", "batch_id", "file", "sheet", status.alias("status"),
        F.when(F.col("header_row").isNotNull(), F.col("unmapped_columns")).alias("unmapped_columns"),
        F.filter("header", lambda h: trim_ws(h) != "").alias("available_headers"),
        "mapping", F.when(F.col("header_row").isNotNull(), F.col("missing_metadata"))
        .alias("missing_metadata"), "header_row", "error")


# Sheet rows per bucket when accepted rows are numbered, so no task holds a
# whole large statement.
ROW_BUCKET = 1 << 16


def typed_rows(sheet_cells: DataFrame, mapping: DataFrame, metadata: DataFrame,
               headers: DataFrame) -> DataFrame:
    """Every body row of every sheet with a header, typed through its sheet's mapping.

    When inflow and outflow come from the same column it is a signed
    amount: positives are inflow, negatives a positive outflow. Holder,
    account and bank come from the sheet's metadata, or where it has none from
    the column that the sheet's template names for them. Rows keep their sheet
    position (``sheet_row``); a NULL ``txn_date`` marks a row to reject.
    """
    maps = mapping_struct(mapping).drop("mapping", "decided")
    meta = metadata.select("statement_id", F.col("own_name").alias("meta_name"),
                           F.col("own_account").alias("meta_account"),
                           F.col("own_bank").alias("meta_bank"))
    body = (n._rows(sheet_cells)
            .select("statement_id", "company", "batch_id", F.col("row_no").alias("sheet_row"), "cells")
            .join(headers.select("statement_id", "header_row"), "statement_id")
            .where(F.col("sheet_row") > F.col("header_row"))
            .join(maps, "statement_id")
            .join(meta, "statement_id", "left"))

    def cell(c):
        return n.standard_text(F.get(F.col("cells"), F.col(f"pos_{c}") - 1))

    # Three projections, so each parsed value is computed once and the
    # generated code of one stage stays small.
    texts = body.select(
        "statement_id", "company", "batch_id", "sheet_row", "meta_name", "meta_account",
        "meta_bank", F.get(F.col("cells"), 0).alias("first_cell"),
        (F.col("pos_inflow").isNotNull() & (F.col("pos_inflow") == F.col("pos_outflow")))
        .alias("signed"),
        *[cell(c).alias(f"t_{c}") for c in [*n.MAPPED_COLUMNS, *HOLDER_COLUMNS]])
    parsed = texts.select(
        "*", n.standard_date(F.col("t_txn_date")).alias("txn_date"),
        n.standard_amount(F.col("t_inflow")).alias("in_amt"),
        n.standard_amount(F.col("t_outflow")).alias("out_amt"),
        n.standard_amount(F.col("t_balance")).alias("balance"))
    signed = F.col("signed")
    return parsed.select(
        "statement_id", "company", "batch_id", "sheet_row", "txn_date",
        F.col("t_txn_time").alias("txn_time"),
        F.coalesce("meta_name", "t_own_name").alias("own_name"),
        F.coalesce("meta_account", "t_own_account").alias("own_account"),
        F.coalesce("meta_bank", "t_own_bank").alias("own_bank"),
        F.col("t_counterparty").alias("counterparty"),
        F.col("t_counterparty_account").alias("counterparty_account"),
        F.col("t_txn_type").alias("txn_type"),
        F.col("t_memo").alias("memo"),
        F.when(signed, F.when(F.col("in_amt") > 0, F.col("in_amt")).otherwise(F.lit(0)))
        .otherwise(F.col("in_amt")).cast("decimal(20,2)").alias("inflow"),
        F.when(signed, F.when(F.col("in_amt") < 0, -F.col("in_amt")).otherwise(F.lit(0)))
        .otherwise(F.col("out_amt")).cast("decimal(20,2)").alias("outflow"),
        "balance", F.col("t_category").alias("category"), "first_cell")


def rejected_rows(typed: DataFrame) -> DataFrame:
    """Typed rows without a valid transaction date (footers, blank rows)."""
    return (typed.where(F.col("txn_date").isNull())
            .select("statement_id", "company", "batch_id", "sheet_row", "first_cell",
                    F.lit("no valid transaction date").alias("reason")))


def number_accepted(typed: DataFrame, bucket_rows: int = ROW_BUCKET) -> DataFrame:
    """Ledger rows: the accepted typed rows, numbered 1.. per statement in sheet order.

    Rows are numbered inside buckets of ``bucket_rows`` sheet positions;
    each bucket's offset is the number of accepted rows in the statement's
    earlier buckets, taken from a small table with one row per bucket.
    """
    accepted = (typed.where(F.col("txn_date").isNotNull())
                .withColumn("bucket", F.floor(F.col("sheet_row") / F.lit(bucket_rows))))
    earlier = Window.partitionBy("statement_id").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (accepted.groupBy("statement_id", "bucket").agg(F.count(F.lit(1)).alias("n"))
               .select("statement_id", "bucket",
                       F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset")))
    in_bucket = Window.partitionBy("statement_id", "bucket").orderBy("sheet_row")
    return (accepted.withColumn("rn", F.row_number().over(in_bucket))
            .join(offsets, ["statement_id", "bucket"])
            .withColumn("row_no", (F.col("offset") + F.col("rn")).cast("bigint"))
            .select(*LEDGER_COLUMNS))


def project_ledger(sheet_cells: DataFrame, mapping: DataFrame, metadata: DataFrame,
                   headers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed ledger rows of every body row, and the rejected rows.

    A row without a valid transaction date (footers, blank rows) is
    rejected. Ledger row numbers count accepted rows in sheet order.
    """
    typed = typed_rows(sheet_cells, mapping, metadata, headers)
    return number_accepted(typed), rejected_rows(typed)


def statement_rows(metadata: DataFrame, ledger: DataFrame) -> DataFrame:
    """The statements table for ingested sheets, with their row counts in ``ledger``.

    A holder, account or bank that the metadata lacks is taken from the rows
    if all that have one agree.
    """
    one = [F.when(F.min(c) == F.max(c), F.min(c)).alias(f"row_{c}") for c in HOLDER_COLUMNS]
    counts = ledger.groupBy("statement_id").agg(F.count(F.lit(1)).alias("n_rows"), *one)
    return (metadata.join(counts, "statement_id", "left")
            .withColumns({c: F.coalesce(c, f"row_{c}") for c in HOLDER_COLUMNS})
            .withColumn("n_rows", F.coalesce("n_rows", F.lit(0)).cast("bigint"))
            .select(*STATEMENT_COLUMNS))


def sheet_tables(sheet_cells: DataFrame, mapping_rules: DataFrame, aliases: DataFrame,
                 statements: DataFrame | None = None, stored_wins: bool = False,
                 sheet_info: DataFrame | None = None) -> dict[str, DataFrame]:
    """Per-sheet tables of a batch: headers, metadata and column mapping.

    They are small (one row per sheet, or per sheet and column) and feed
    several steps, so each is computed once and stored in the checkpoint
    folder, which also cuts the lineage.
    """
    headers = n.detect_headers(sheet_cells).checkpoint()
    metadata = sheet_metadata(sheet_cells, aliases, statements, headers,
                              stored_wins, sheet_info).checkpoint()
    mapping = n.map_columns(sheet_cells, mapping_rules, headers).checkpoint()
    return {"headers": headers, "metadata": metadata, "mapping": mapping}


def prepare(sheet_cells: DataFrame, mapping_rules: DataFrame, aliases: DataFrame,
            statements: DataFrame | None = None,
            required_columns: Sequence[str] = n.REQUIRED_COLUMNS,
            required_metadata: Sequence[str] = n.REQUIRED_METADATA,
            stored_wins: bool = False, sheet_info: DataFrame | None = None) -> dict[str, DataFrame]:
    """The per-sheet tables of :func:`sheet_tables` plus each sheet's status."""
    p = sheet_tables(sheet_cells, mapping_rules, aliases, statements, stored_wins, sheet_info)
    p["status"] = ingest_status(sheet_cells, p["metadata"], p["mapping"], p["headers"],
                                required_columns, required_metadata).checkpoint()
    return p


def ingest(sheet_cells: DataFrame, mapping_rules: DataFrame, aliases: DataFrame,
           statements: DataFrame | None = None,
           required_columns: Sequence[str] = n.REQUIRED_COLUMNS,
           required_metadata: Sequence[str] = n.REQUIRED_METADATA,
           stored_wins: bool = False, sheet_info: DataFrame | None = None) -> dict[str, DataFrame]:
    """Run the whole flow from raw sheets; returns ledger, statements, status and rejects.

    Only sheets whose status is ready reach the ledger and statements;
    the others are listed in the status table with what they lack. The
    body rows of ready sheets are parsed once and stored in the checkpoint
    folder; ledger, rejects and row counts are all read from that copy.
    """
    p = prepare(sheet_cells, mapping_rules, aliases, statements,
                required_columns, required_metadata, stored_wins, sheet_info)
    ready = p["status"].where(F.col("status") == STATUS_READY).select("statement_id")
    typed = (typed_rows(sheet_cells.join(ready, "statement_id", "left_semi"),
                        p["mapping"], p["metadata"], p["headers"])
             .checkpoint())
    stm = statement_rows(p["metadata"].join(ready, "statement_id", "left_semi"),
                         typed.where(F.col("txn_date").isNotNull()))
    return {"ledger": number_accepted(typed), "statements": stm, "status": p["status"],
            "rejects": rejected_rows(typed)}


def complete_sheet_info(sheet_cells: DataFrame, aliases: DataFrame, sheet_info: DataFrame) -> DataFrame:
    """Metadata of each sheet with a header: its own, filled up with what users entered for it.

    ``from_stored`` names the fields that users filled and ``missing`` those
    that nobody did. A value found in the sheet is never replaced.
    """
    headers = n.detect_headers(sheet_cells)
    own = sheet_metadata(sheet_cells, aliases, None, headers)
    entered = entered_values(sheet_info).select(
        "statement_id", *[F.col(c).alias(f"entered_{c}") for c in n.EXPECTED_METADATA])
    names = lambda test: F.array_sort(F.array_compact(F.array(
        *[F.when(test(c), F.lit(c)) for c in n.EXPECTED_METADATA])))
    return own.join(entered, "statement_id", "left").select(
        "statement_id", *[F.coalesce(c, f"entered_{c}").alias(c) for c in n.EXPECTED_METADATA],
        "generated_on", "opening_balance",
        names(lambda c: F.col(c).isNull() & F.col(f"entered_{c}").isNotNull()).alias("from_stored"),
        names(lambda c: F.coalesce(c, f"entered_{c}").isNull()).alias("missing"))


_ENTERED_SQL = ", ".join(
    f"nullif({trim_sql(c)}, '') AS e_{c}" if not c.endswith("_date") else f"{c} AS e_{c}" for c in n.EXPECTED_METADATA)
COMPLETE_SHEET_INFO_SQL = f"""
WITH told AS (SELECT * FROM ({n.EXTRACT_PREAMBLE_SQL})),
typed AS (
  WITH sheet_cells AS (
    SELECT statement_id, 1 AS row_no, [generated_on, opening_balance] AS cells, NULL AS error FROM told)
  SELECT statement_id, max(as_date) FILTER (position = 1) AS generated_on,
         max(as_amount) FILTER (position = 2) AS opening_balance
  FROM ({n.STANDARDIZE_VALUES_SQL}) GROUP BY statement_id),
own AS (
  SELECT i.statement_id, i.own_name, i.own_account, i.own_bank, told.currency, d.start_date, d.end_date,
         typed.generated_on, typed.opening_balance
  FROM ({n.INFER_IDENTITY_SQL}) i LEFT JOIN told USING (statement_id) LEFT JOIN typed USING (statement_id)
  LEFT JOIN ({n.INFER_PERIOD_SQL}) d USING (statement_id)),
entered AS (SELECT statement_id, {_ENTERED_SQL} FROM sheet_info)
SELECT statement_id, {", ".join(f"coalesce({c}, e_{c}) AS {c}" for c in n.EXPECTED_METADATA)},
       generated_on, opening_balance,
       list_sort(list_filter([{", ".join(f"CASE WHEN {c} IS NULL AND e_{c} IS NOT NULL THEN '{c}' END" for c in n.EXPECTED_METADATA)}],
                             lambda x: x IS NOT NULL)) AS from_stored,
       list_sort(list_filter([{", ".join(f"CASE WHEN coalesce({c}, e_{c}) IS NULL THEN '{c}' END" for c in n.EXPECTED_METADATA)}],
                             lambda x: x IS NOT NULL)) AS missing
FROM own LEFT JOIN entered USING (statement_id)
"""
