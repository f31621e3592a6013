"""Intermediate tables in the shared folder; they cut a plan's lineage and outlive an executor."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from ledgerlens.session import scratch_path


def saved(rows: DataFrame, name: str) -> DataFrame:
    """Write rows and read them back."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def saved_by_key(rows: DataFrame, keys: list[str], buckets: int) -> DataFrame:
    """Write rows bucketed and sorted by all ``keys``, so that grouping by them again doesn't move the rows."""
    name = f"staged_{uuid.uuid4().hex}"
    (rows.write.format("parquet").option("path", scratch_path(rows.sparkSession, name))
     .bucketBy(buckets, *keys).sortBy(*keys).saveAsTable(name))
    return rows.sparkSession.table(name)
