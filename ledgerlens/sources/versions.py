"""Tables that are replaced as a whole: each write is a new version, current once it is complete.

Version n of a table lies in its subfolder ``v=<n>``. Spark marks a finished
write with a ``_SUCCESS`` file, so a run that stops half-way leaves the version
before it current. Earlier versions stay until whoever owns the folder removes
them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _versions(spark: SparkSession, table: str, finished: bool) -> list[int]:
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    folders = [s.getPath() for s in fs.listStatus(root) if s.getPath().getName().startswith("v=")]
    return sorted(int(p.getName()[2:]) for p in folders if not finished or fs.exists(p.suffix("/_SUCCESS")))


def version_path(table: str, version: int) -> str:
    return f"{table}/v={version:012d}"


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    """Version numbers of ``table`` whose write finished."""
    return _versions(spark, table, finished=True)


def read_current(spark: SparkSession, table: str) -> DataFrame | None:
    """The latest finished version of a table, or None before its first one."""
    versions = committed_versions(spark, table)
    return spark.read.parquet(version_path(table, versions[-1])) if versions else None


def write_next(spark: SparkSession, rows: DataFrame, table: str) -> DataFrame:
    """Write ``rows`` as the table's next version and return it. One writer at a time."""
    version = max(_versions(spark, table, finished=False), default=-1) + 1
    rows.write.parquet(version_path(table, version))
    return spark.read.parquet(version_path(table, version))
