"""Result tables of streams: a micro-batch adds only the groups it changed, and a key's latest row counts.

Changed rows lie in ``rows/save=<id>``, in buckets by key. ``parts`` lists the
folders that make up each bucket; a new version of that list makes a
micro-batch's rows current all at once. Buckets take turns to be merged into
one folder, so that each has a few parts at most and no micro-batch rewrites
the whole table. Folders that are no longer listed stay until whoever owns the
table removes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from ledgerlens.sources.versions import read_current as read_version
from ledgerlens.sources.versions import write_next

BATCH, BUCKET = "changed_in_batch", "key_bucket"
PARTS = "bucket int, save string, batch long, keys array<string>, columns string"


def _parts(spark: SparkSession, table: str) -> list[Row]:
    """The folders of the table: for each bucket as many as it has turns, whatever the table's size."""
    listed = read_version(spark, f"{table}/parts")
    return [] if listed is None else listed.collect()


def _latest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    others = F.struct(*[c for c in rows.columns if c not in keys])
    return rows.groupBy(*keys).agg(F.max_by(others, BATCH).alias("latest")).select(*keys, "latest.*")


def _read(spark: SparkSession, table: str, parts: Sequence[tuple[int, str]], columns: StructType) -> DataFrame:
    schema = StructType([*columns.fields]).add(BATCH, LongType())
    paths = [f"{table}/rows/save={save}/{BUCKET}={bucket}" for bucket, save in parts]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _write(rows: DataFrame, table: str, keys: Sequence[str], buckets: int) -> list[tuple[int, str]]:
    """Write rows in a folder of their own and name the buckets that got some."""
    save = uuid.uuid4().hex
    path = f"{table}/rows/save={save}"
    (rows.withColumn(BUCKET, F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")).hint("rebalance", BUCKET)
     .write.partitionBy(BUCKET).parquet(path))
    written = rows.sparkSession.read.schema(f"{BUCKET} int").parquet(path).distinct().collect()
    return [(r[0], save) for r in written]


def merge_updates(spark: SparkSession, updates: DataFrame, table: str, keys: Sequence[str], batch_id: int,
                  buckets: int = 16, turns: int = 8) -> None:
    """Let the rows of ``updates``, one per key, replace those with the same key in ``table``.

    A batch that is already in the table is skipped, so replays are harmless.
    Every bucket is merged once in ``turns`` batches. One writer at a time.
    """
    listed = _parts(spark, table)
    if any(p.batch >= batch_id for p in listed):
        return
    parts = [(p.bucket, p.save) for p in listed if p.save]
    parts += _write(updates.withColumn(BATCH, F.lit(batch_id).cast("long")), table, keys, buckets)
    numbers = [bucket for bucket, _ in parts]
    due = [p for p in parts if (p[0] + batch_id) % turns == 0 and numbers.count(p[0]) > 1]
    if due:
        merged = _latest(_read(spark, table, due, updates.schema), keys)
        parts = [p for p in parts if p not in due] + _write(merged, table, keys, buckets)
    about = (batch_id, list(keys), updates.schema.json())
    # a table without rows still has columns
    rows = [(*p, *about) for p in parts or [(None, None)]]
    write_next(spark, spark.createDataFrame(rows, PARTS).coalesce(1), f"{table}/parts")


def read_current(spark: SparkSession, table: str) -> DataFrame | None:
    """The latest row of every key, or None before the first batch."""
    listed = _parts(spark, table)
    if not listed:
        return None
    columns = StructType.fromJson(json.loads(listed[0].columns))
    rows = _read(spark, table, [(p.bucket, p.save) for p in listed if p.save], columns)
    return _latest(rows, listed[0]["keys"]).select(*columns.names)
