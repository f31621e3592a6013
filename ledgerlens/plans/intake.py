"""Normalisation and ingest jobs over the raw sheets under ``base``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import ingest as ig
from ledgerlens.operators import normalize as n
from ledgerlens.operators import verify as v
from ledgerlens.session import scratch_path
from ledgerlens.sources.sinks import read_statements, replace_rows_of, replace_statements
from ledgerlens.sources.tables import load
from ledgerlens.sources.versions import read_current


def _cells(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "sheet_cells")


def detect_headers(spark: SparkSession, base: str) -> DataFrame:
    return n.detect_headers(_cells(spark, base))


def extract_body(spark: SparkSession, base: str) -> DataFrame:
    return n.extract_body(_cells(spark, base))


def extract_preamble(spark: SparkSession, base: str) -> DataFrame:
    return n.extract_preamble(_cells(spark, base))


def infer_identity(spark: SparkSession, base: str) -> DataFrame:
    return n.infer_identity(_cells(spark, base), load(spark, base, "company_aliases"))


def infer_period(spark: SparkSession, base: str) -> DataFrame:
    return n.infer_period(_cells(spark, base))


def resolve_company(spark: SparkSession, base: str) -> DataFrame:
    return n.resolve_company(load(spark, base, "statements"), load(spark, base, "company_aliases"))


def map_columns(spark: SparkSession, base: str) -> DataFrame:
    return n.map_columns(_cells(spark, base), load(spark, base, "mapping_rules"))


def header_clashes(spark: SparkSession, base: str) -> DataFrame:
    return n.header_clashes(_cells(spark, base), load(spark, base, "mapping_rules"))


def standardize_values(spark: SparkSession, base: str) -> DataFrame:
    return n.standardize_values(_cells(spark, base))


def split_signed_amount(spark: SparkSession, base: str) -> DataFrame:
    return n.split_signed_amount(_cells(spark, base), load(spark, base, "mapping_rules"))


def upsert_mapping_rules(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Merge template versions into the current rule table, write it and read it back."""
    out = out_dir or scratch_path(spark, "mapping-rules")
    merged = n.upsert_mapping_rules(load(spark, base, "mapping_rules"), _cells(spark, base))
    merged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _ingest(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return ig.ingest(_cells(spark, base), load(spark, base, "mapping_rules"), load(spark, base, "company_aliases"),
                     load(spark, base, "statements"), sheet_info=load(spark, base, "sheet_info"))


def ingest_status(spark: SparkSession, base: str) -> DataFrame:
    return ig.prepare(_cells(spark, base), load(spark, base, "mapping_rules"),
                      load(spark, base, "company_aliases"), load(spark, base, "statements"),
                      sheet_info=load(spark, base, "sheet_info"))["status"]


def complete_sheet_info(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Complete each raw sheet's metadata with what users entered, and save it by statement."""
    done = ig.complete_sheet_info(_cells(spark, base), load(spark, base, "company_aliases"),
                                  load(spark, base, "sheet_info")).checkpoint()
    replace_rows_of(spark, done, done, out_dir or scratch_path(spark, "sheet-info"))
    return done


def project_ledger(spark: SparkSession, base: str) -> DataFrame:
    """Ledger rows of every sheet with a header, ready or not.

    The per-sheet tables and the parsed body rows are each computed once
    into the checkpoint folder; numbering reads the parsed copy.
    """
    cells = _cells(spark, base)
    p = ig.sheet_tables(cells, load(spark, base, "mapping_rules"),
                        load(spark, base, "company_aliases"), load(spark, base, "statements"),
                        sheet_info=load(spark, base, "sheet_info"))
    typed = ig.typed_rows(cells, p["mapping"], p["metadata"], p["headers"]).checkpoint()
    return ig.number_accepted(typed)


def ingest_statement_batch(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Ingest every raw sheet and save ledger, statements, status and rejects under ``out_dir``.

    All four are saved by statement key: a re-sent statement replaces its
    earlier rows, also if all of its new ones are rejected, and those of earlier
    batches stay. A re-sent sheet that is held back only changes its status.
    Each table changes all at once; the status comes last. Returns the status
    table with the number of ledger rows and rejects per sheet.
    """
    out = out_dir or scratch_path(spark, "ingest")
    parts = _ingest(spark, base)
    accepted = parts["statements"]
    ledger = replace_statements(spark, parts["ledger"], f"{out}/ledger", sent=accepted)
    replace_rows_of(spark, accepted, accepted, f"{out}/statements")
    stored_rejects = replace_rows_of(spark, accepted, parts["rejects"], f"{out}/rejects")
    status = replace_rows_of(spark, parts["status"], parts["status"], f"{out}/status")
    rows = ledger.groupBy("statement_id").agg(F.count(F.lit(1)).alias("n_ledger_rows"))
    rejects = stored_rejects.groupBy("statement_id").agg(F.count(F.lit(1)).alias("n_rejected"))
    return (status.join(rows, "statement_id", "left").join(rejects, "statement_id", "left")
            .fillna(0, ["n_ledger_rows", "n_rejected"])
            .select("statement_id", "company", "batch_id", "file", "sheet", "status",
                    "unmapped_columns", "missing_metadata", "n_ledger_rows", "n_rejected"))


def ingest_and_verify_batch(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Ingest a batch of raw sheets, then run the verification report on what was saved."""
    out = out_dir or scratch_path(spark, "ingest-verify")
    ingest_statement_batch(spark, base, out)
    return v.verification_report(read_statements(spark, f"{out}/ledger"), read_current(spark, f"{out}/statements"),
                                 load(spark, base, "company_aliases"))
