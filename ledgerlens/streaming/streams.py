"""Incremental versions of the monthly flows, supplier months and keyword labels.

Arriving rows are de-duplicated on their key by Spark's streaming state
(no watermark: a repeat is ignored however late it comes, and no row is
ever dropped for lateness). Aggregates run in update mode; each
micro-batch's changed groups are added to an updatable Parquet table
through ``foreachBatch``, which doesn't rewrite the other groups and skips a
batch that a failure makes Spark replay. State and progress live in
the checkpoint folder, so a restarted query resumes where it stopped.

At scale the de-duplication state grows with the number of distinct keys;
run these with the RocksDB state store so it lives on local disk rather
than in executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.sqltext import trim_sql
from ledgerlens.functions.text import blank_to_null
from ledgerlens.operators import classify as c
from ledgerlens.schemas import INVOICES, LEDGER
from ledgerlens.sources.changes import merge_updates, read_current


def read_table_stream(spark: SparkSession, folder: str, schema, name_glob: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing in ``folder`` as a stream (optionally only names matching a glob)."""
    reader = spark.readStream.schema(schema).format("parquet")
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def _run(query_writer, trigger_once: bool = True):
    q = (query_writer.trigger(availableNow=True) if trigger_once else query_writer).start()
    if trigger_once:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return q


# ---------------------------------------------------------------- monthly flows

def monthly_flow_updates(ledger_stream: DataFrame) -> DataFrame:
    """Running monthly totals per company and batch over de-duplicated arriving rows."""
    rows = ledger_stream.dropDuplicates(["statement_id", "row_no"])
    return rows.groupBy("company", "batch_id", F.trunc("txn_date", "month").alias("month")).agg(
        F.sum(F.coalesce("inflow", F.lit(0))).cast("decimal(30,2)").alias("inflow"),
        F.sum(F.coalesce("outflow", F.lit(0))).cast("decimal(30,2)").alias("outflow"),
        F.count(F.lit(1)).alias("n_rows"))


def stream_monthly_flows(spark: SparkSession, source: str, table: str, checkpoint: str,
                         name_glob: str | None = None, trigger_once: bool = True):
    """Keep the monthly flow table at ``table`` up to date from ledger files landing in ``source``."""
    updates = monthly_flow_updates(read_table_stream(spark, source, LEDGER, name_glob))
    keys = ["company", "batch_id", "month"]
    writer = (updates.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: merge_updates(spark, df, table, keys, bid)))
    return _run(writer, trigger_once)


# ---------------------------------------------------------------- supplier months

def supplier_month_updates(invoice_stream: DataFrame) -> DataFrame:
    """Running net billing per company, supplier and month over de-duplicated lines."""
    lines = (invoice_stream.dropDuplicates(["invoice_no", "line_no"])
             .withColumn("supplier", blank_to_null("supplier"))
             .where(F.col("amount").isNotNull() & F.col("supplier").isNotNull()))
    return (lines.groupBy("company", "supplier", F.trunc("invoice_date", "month").alias("month"))
            .agg(F.sum("amount").cast("decimal(30,2)").alias("net_amount"),
                 F.count(F.lit(1)).alias("n_lines"))
            .withColumn("active", F.col("net_amount") != 0))


def stream_supplier_months(spark: SparkSession, source: str, table: str, checkpoint: str,
                           name_glob: str | None = None, trigger_once: bool = True):
    """Keep supplier-month billing at ``table`` up to date from invoice files landing in ``source``."""
    updates = supplier_month_updates(read_table_stream(spark, source, INVOICES, name_glob))
    keys = ["company", "supplier", "month"]
    writer = (updates.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: merge_updates(spark, df, table, keys, bid)))
    return _run(writer, trigger_once)


# ---------------------------------------------------------------- keyword labels

def keyword_label_stream(ledger_stream: DataFrame, rules: DataFrame) -> DataFrame:
    """Label arriving rows by keyword rules; a position already seen yields nothing new.

    The compiled rules are a small static table embedded in the plan, as in
    batch labelling, so each micro-batch is labelled without a join.
    """
    rows = ledger_stream.dropDuplicates(["statement_id", "row_no"])
    return c.rule_labels(rows, rules).select("company", "batch_id", "statement_id", "row_no", "rule_label",
                                             F.coalesce("rule_label", "category").alias("category"))


def stream_keyword_labels(spark: SparkSession, source: str, category_rules: DataFrame, sink: str,
                          checkpoint: str, name_glob: str | None = None, trigger_once: bool = True):
    """Append labelled rows to the Parquet sink ``sink`` (exactly once through the checkpoint)."""
    rules = c.compile_keyword_rules(category_rules)
    labelled = keyword_label_stream(read_table_stream(spark, source, LEDGER, name_glob), rules)
    writer = (labelled.writeStream.outputMode("append").format("parquet")
              .option("path", sink).option("checkpointLocation", checkpoint))
    return _run(writer, trigger_once)


# Reference SQL: the final state of the streams equals these batch results.
STREAM_MONTHLY_FLOWS_SQL = """
SELECT company, batch_id, CAST(date_trunc('month', txn_date) AS DATE) AS month,
       CAST(sum(coalesce(inflow, 0)) AS DECIMAL(30,2)) AS inflow,
       CAST(sum(coalesce(outflow, 0)) AS DECIMAL(30,2)) AS outflow, count(*) AS n_rows
FROM (SELECT DISTINCT ON (statement_id, row_no) * FROM ledger) GROUP BY ALL
"""

STREAM_SUPPLIER_MONTHS_SQL = f"""
WITH l AS (
  SELECT company, nullif({trim_sql('supplier')}, '') AS supplier,
         CAST(date_trunc('month', invoice_date) AS DATE) AS month, amount
  FROM (SELECT DISTINCT ON (invoice_no, line_no) * FROM invoices))
SELECT company, supplier, month, CAST(sum(amount) AS DECIMAL(30,2)) AS net_amount,
       count(*) AS n_lines, sum(amount) <> 0 AS active
FROM l WHERE amount IS NOT NULL AND supplier IS NOT NULL GROUP BY ALL
"""
