"""Ingesting statement files as they land in per-company delivery folders.

The landing tree is ``landing/<company>/<delivery>/<account>_<year>.csv``, or
``.xlsx``, where each worksheet is a statement of its own.
Spark's file stream picks up new files; each micro-batch decodes them on
the executors, runs the batch ingest and saves the ledger by statement key.
The statement key is derived from company, file and worksheet name only, so a
corrected copy of a file in a later delivery replaces the earlier rows.
The latest delivery of a file wins, also when an older one arrives after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.ingest import ingest
from ledgerlens.schemas import STATEMENTS
from ledgerlens.sources import files as fl
from ledgerlens.sources.changes import merge_updates, read_current
from ledgerlens.sources.sinks import save_statements
from ledgerlens.sources.workbooks import read_workbook_cells

# Statement exports as landed carry no time, type or counterparty-account
# columns; those are empty on purpose. Holder, bank and currency are not part
# of the file either; users may have entered them.
LANDING_REQUIRED_COLUMNS = ("txn_date", "counterparty", "memo", "inflow", "outflow", "balance")
LANDING_REQUIRED_METADATA = ("own_account", "start_date", "end_date")
LANDING_SHEET = "csv"

# The fixed schema of Spark's binary file source.
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


def landing_sheets(files: DataFrame) -> DataFrame:
    """Raw sheet rows of the kept files, one delivery per company and file name (the latest)."""
    listed = fl.scan_statement_files(files)
    latest = Window.partitionBy("company", "file_name").orderBy(
        F.col("delivery").desc(), F.col("modification_time").desc())
    chosen = (listed.withColumn("rn", F.row_number().over(latest)).where("rn = 1")
              .select("path", "company", "delivery", "file_name"))
    files = files.join(chosen.select("path"), "path", "left_semi")
    is_workbook = F.lower("path").endswith(".xlsx")
    cells = (fl.read_statement_cells(files.where(~is_workbook)).withColumn("sheet", F.lit(LANDING_SHEET))
             .unionByName(read_workbook_cells(files)))
    # a worksheet is a statement of its own, any other file is one as a whole
    sheet_name = F.when(is_workbook, F.col("sheet"))
    return cells.join(chosen, "path").select(
        "company", F.col("delivery").alias("batch_id"), F.col("file_name").alias("file"), "sheet",
        F.md5(F.concat_ws("/", "company", "file_name", sheet_name)).alias("statement_id"),
        "row_no", "cells", "error")


def file_name_metadata(sheets: DataFrame) -> DataFrame:
    """Metadata a landed ``<account>_<year>.<ext>`` file name carries.

    The account is the leading digit run and the period the calendar year
    after the underscore; both win over what is inferred from the content.
    """
    one = sheets.select("statement_id", "company", "batch_id", "file", "sheet").distinct()
    account = F.regexp_extract("file", r"^([0-9]{8,})_", 1)
    year = F.regexp_extract("file", r"_((?:199|20[0-9])[0-9])\.[^.]*$", 1)
    start = F.when(year != "", F.make_date(year.cast("int"), F.lit(1), F.lit(1)))
    end = F.when(year != "", F.make_date(year.cast("int"), F.lit(12), F.lit(31)))
    cols = {f.name: F.lit(None).cast(f.dataType) for f in STATEMENTS.fields}
    cols.update({"statement_id": F.col("statement_id"), "company": F.col("company"),
                 "batch_id": F.col("batch_id"), "file": F.col("file"), "sheet": F.col("sheet"),
                 "own_account": F.when(account != "", account),
                 "start_date": start, "end_date": end})
    return one.select(*[cols[f.name].alias(f.name) for f in STATEMENTS.fields])


def entered_for_files(sheets: DataFrame, sheet_info: DataFrame) -> DataFrame:
    """What users entered for landed files, which they know by company and base name, under the sheets' keys."""
    entered = sheet_info.where(F.col("sheet").isNull()).drop("statement_id", "sheet")
    return sheets.select("statement_id", "company", "file").distinct().join(entered, ["company", "file"])


def without_outdated(sheets: DataFrame, status: DataFrame | None) -> DataFrame:
    """Sheets without those of which ``status`` knows a later delivery.

    The status table has one row per statement, so the stored ledger isn't read.
    """
    if status is None:
        return sheets
    known = status.select(F.col("statement_id").alias("known_id"), F.col("batch_id").alias("known_batch"))
    return sheets.join(known, (F.col("statement_id") == F.col("known_id"))
                       & (F.col("known_batch") > F.col("batch_id")), "left_anti")


def ingest_landed_batch(spark: SparkSession, files: DataFrame, batch_id: int, store: str,
                        status_table: str, mapping_rules: DataFrame, aliases: DataFrame,
                        sheet_info: DataFrame | None = None) -> None:
    """Ingest one micro-batch of landed files into the ledger store and the status table."""
    sheets = without_outdated(landing_sheets(files), read_current(spark, status_table)).persist()
    try:
        parts = ingest(sheets, mapping_rules, aliases, file_name_metadata(sheets),
                       LANDING_REQUIRED_COLUMNS, LANDING_REQUIRED_METADATA, stored_wins=True,
                       sheet_info=None if sheet_info is None else entered_for_files(sheets, sheet_info))
        save_statements(spark, parts["ledger"], store, sent=parts["statements"])
        status = parts["status"].select(
            "statement_id", "company", "batch_id", "file", "status",
            F.concat_ws(",", "unmapped_columns").alias("unmapped_columns"),
            F.concat_ws(",", "missing_metadata").alias("missing_metadata"))
        merge_updates(spark, status, status_table, ["statement_id"], batch_id)
    finally:
        sheets.unpersist()


def ingest_landing_stream(spark: SparkSession, landing_root: str, store: str, status_table: str,
                          checkpoint: str, mapping_rules: DataFrame, aliases: DataFrame,
                          trigger_once: bool = True, max_files_per_trigger: int | None = None,
                          sheet_info: DataFrame | None = None):
    """Start (or resume) the landing ingest; with ``trigger_once`` process what is there and stop."""
    root = landing_root.rstrip("/")
    parent = root.rsplit("/", 1)[0]
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.load(root)
    rel = F.regexp_replace(F.regexp_replace("path", r"^file:", ""), "^" + fl.regex_quote(parent) + "/", "")
    files = raw.select(rel.alias("path"), F.col("modificationTime").alias("modification_time"),
                       "length", "content")
    writer = (files.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: ingest_landed_batch(
                  spark, df, bid, store, status_table, mapping_rules, aliases, sheet_info)))
    if trigger_once:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
        return q
    return writer.start()
