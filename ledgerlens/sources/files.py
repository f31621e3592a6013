"""Landing folders of statement files: listing and decoding.

A landing tree looks like ``landing/<company>/<delivery>/<file>``. Listing
reads the tree with Spark's ``binaryFile`` source; decoding runs on the
executors, one file per input row, and never on the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A path is skipped when its last segment starts with '~' (office lock
# files) or '.' (system files), or when a folder is named __MACOSX.
_SKIPPED = r"(^|/)__MACOSX/|(^|/)[~.][^/]*$"

CELLS_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
    T.StructField("error", T.StringType()),
])
_CELLS_ARROW = pa.schema([("path", pa.string()), ("row_no", pa.int64()), ("cells", pa.list_(pa.string())),
                          ("error", pa.string())])
BATCH_ROWS = 5000


def read_landing_folder(spark: SparkSession, root: str) -> DataFrame:
    """List every file under ``root`` recursively as (path, modification_time, length, content).

    Paths are made relative to ``root``'s parent, so they start with the
    root folder's own name.
    """
    root = root.rstrip("/")
    parent = root.rsplit("/", 1)[0]
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("ignoreCorruptFiles", "false").load(root))
    rel = F.regexp_replace(F.regexp_replace("path", r"^file:", ""), "^" + regex_quote(parent) + "/", "")
    return files.select(rel.alias("path"), F.col("modificationTime").alias("modification_time"),
                        "length", "content")


def regex_quote(text: str) -> str:
    """Escape regular-expression characters in ``text``."""
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in text)


def kept_files(files: DataFrame) -> DataFrame:
    """Drop lock files, system files and archive metadata folders."""
    return files.where(~F.col("path").rlike(_SKIPPED))


def scan_statement_files(files: DataFrame) -> DataFrame:
    """The statement files of a landing listing with company, delivery, name and extension."""
    parts = F.split("path", "/")
    landing_at = F.array_position(parts, "landing")
    name = F.element_at(parts, -1)
    ext = F.when(name.contains("."), F.lower(F.regexp_extract(name, r"\.([^.]*)$", 1)))
    return kept_files(files).select(
        "path",
        F.when(landing_at > 0, F.get(parts, landing_at.cast("int"))).alias("company"),
        F.when(landing_at > 0, F.get(parts, landing_at.cast("int") + 1)).alias("delivery"),
        name.alias("file_name"), ext.alias("extension"), "modification_time", "length")


def split_csv_line(line: str) -> list[str]:
    """Split one CSV line into cells.

    Cells split at commas; a cell starting with a double quote runs to its
    closing quote, which is removed, and a doubled quote inside stands for
    one quote. Text after a closing quote up to the next comma is kept.
    """
    cells, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            i += 1
            buf = []
            while i < n:
                ch = line[i]
                if ch == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(ch)
                i += 1
            j = line.find(",", i)
            j = n if j < 0 else j
            buf.append(line[i:j])
            cells.append("".join(buf))
            i = j
        else:
            j = line.find(",", i)
            j = n if j < 0 else j
            cells.append(line[i:j])
            i = j
        if i >= n:
            return cells
        i += 1  # the comma
        if i == n:
            cells.append("")
            return cells


def decode_text(content: bytes) -> str | None:
    """UTF-8, else GBK, else None."""
    for enc in ("utf-8", "gbk"):
        try:
            return content.decode(enc)
        except UnicodeDecodeError:
            continue
    return None


def arrow_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of a bounded number of rows, however many a file has."""
    for part in batched(rows, BATCH_ROWS):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), schema.types)], schema=schema)


def _csv_rows(path: str, content: bytes | None) -> Iterator[tuple]:
    """Path, line number, cells and error of each line, or of the whole file if it can't be decoded."""
    name = path.rsplit("/", 1)[-1]
    is_csv = "." in name and name.rsplit(".", 1)[-1].lower() == "csv"
    text = decode_text(content) if is_csv and content is not None else None
    if text is None:
        yield path, None, None, "unreadable"
        return
    for no, line in enumerate(text.split("\n")[:-1], start=1):
        yield path, no, split_csv_line(line.removesuffix("\r")), None


def _decode_batches(batches):
    for batch in batches:
        rows = (row for path, content in zip(batch.column("path"), batch.column("content"))
                for row in _csv_rows(path.as_py(), content.as_py()))
        yield from arrow_batches(rows, _CELLS_ARROW)


def read_statement_cells(files: DataFrame) -> DataFrame:
    """Decode every kept file into ordered rows of cell texts, or one error row.

    CSV files are decoded as UTF-8, or GBK when that fails; other files and
    undecodable ones yield a single row with ``error = 'unreadable'``. The
    decoding runs in Arrow batches on the executors; each file is one input
    row, so files spread over all tasks.
    """
    return kept_files(files).select("path", "content").mapInArrow(_decode_batches, CELLS_SCHEMA)
