"""From raw documents to packed training sequences, in five stages.

Each stage works on the documents that the one before it kept. Between stages
the documents are written as Parquet, so a lost executor costs one stage at most.
The first stage gives each row a key of its own, which the later ones keep: a
doc_id may be missing or stand in several rows, so it can't tell which row stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import jaccard_join, jobs, line_dedup, mixing, packing, quality
from ledgerlens.llm.staging import saved
from ledgerlens.session import scratch_path
from ledgerlens.sources.tables import load


# Marks the key among a table's columns, whatever their names; Parquet files keep the mark.
MARK = "corpus_pipeline_row"


def key_of(docs: DataFrame) -> str | None:
    return next((f.name for f in docs.schema.fields if f.metadata.get(MARK)), None)


def with_key(docs: DataFrame) -> DataFrame:
    """The documents with a key per row, which holds from when they are written."""
    if key_of(docs):
        return docs
    name = "row_key"
    while name in docs.columns:
        name += "_"
    return docs.select("*", F.monotonically_increasing_id().alias(name, metadata={MARK: True}))


def keyed(docs: DataFrame) -> DataFrame:
    """The documents with a key per row; it is written, so that every later read finds the same one."""
    return docs if key_of(docs) else saved(with_key(docs), "keyed-documents")


def by_row(docs: DataFrame) -> DataFrame:
    """Keyed documents under their row's key instead of their doc_id."""
    return docs.withColumn("doc_id", F.col(key_of(docs)))


def only(docs: DataFrame, chosen: DataFrame, how: str = "left_semi") -> DataFrame:
    """The keyed documents whose row is among the chosen, which are named by ``by_row``.

    An ``inner`` join takes a document as often as it was chosen.
    """
    key = key_of(docs)
    return docs.join(chosen.select(F.col("doc_id").alias(key)), key, how).select(*[docs[f"`{c}`"] for c in docs.columns])


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source.

    Each document is judged with its whole row beside it. So the corpus isn't
    written a second time for its keys, and isn't joined with the verdicts.
    """
    docs = with_key(docs)
    # under names of their own, as columns may be named like the measures
    own = {f"own_{i}": f for i, f in enumerate(docs.schema.fields) if f.name != "text"}
    rows = docs.select(F.lit(0).alias("doc_id"), "lang", "source", "text",
                       *[docs[f"`{f.name}`"].alias(name) for name, f in own.items()])
    good = quality.judge(rows, beside=["text", *own]).where("kept")
    names = {f.name: name for name, f in own.items()}
    return good.select(*[F.col(names.get(f.name, f.name)).alias(f.name, metadata=f.metadata) for f in docs.schema.fields])


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the long lines that many of them share."""
    docs = keyed(docs)
    rows = docs.select(F.col(key_of(docs)).alias("doc_id"), "text", F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return line_dedup.drop_common_lines(rows).select(
        *[new.get(f.name, F.col("row").getField(f.name)).alias(f.name, metadata=f.metadata) for f in docs.schema.fields])


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its runs of five words."""
    docs = keyed(docs)
    groups = jaccard_join.similar_documents(by_row(docs), size=5, percent=80)
    return only(docs, groups.where("doc_id = component_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A mix as large as its input in which sources, languages and topics have their target weights.

    Documents of small groups may stand in it several times.
    """
    docs = keyed(docs)
    mixed = mixing.mix(by_row(docs), jobs.MIX_POWERS)
    return only(docs, mixed.select("doc_id", F.explode(F.expr("array_repeat(1, int(copies))"))), "inner")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of documents that make up each training sequence."""
    return packing.pack(docs, jobs.vocabulary_path())


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_shared_lines),
    ("near copies", keep_one_of_similar),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"stage-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
