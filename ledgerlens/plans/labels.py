"""Classification jobs: keyword labelling, vocabulary, features and the model."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.ledger import distinct_ledger
from ledgerlens.operators import cashflow as cf
from ledgerlens.operators import classify as c
from ledgerlens.session import checkpoint_root, scratch_path
from ledgerlens.sources.sinks import save_statements
from ledgerlens.sources.tables import load


def compile_keyword_rules(spark: SparkSession, base: str) -> DataFrame:
    return c.compile_keyword_rules(load(spark, base, "category_rules"))


def _rules(spark: SparkSession, base: str) -> DataFrame:
    return c.compile_keyword_rules(load(spark, base, "category_rules"))


def label_by_keywords(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Label the ledger and rewrite the stored ledger with the new categories.

    The relabelled rows are saved statement by statement into ``store``
    (replacing each statement's earlier rows); the returned labels come
    from the same checkpointed rows that were saved.
    """
    ledger = load(spark, base, "ledger")
    store = store or scratch_path(spark, "labelled-ledger")
    # computed once: the checkpoint feeds both the saved ledger and the result
    relabelled = c.rule_labels(distinct_ledger(ledger), _rules(spark, base)).checkpoint()
    save_statements(
        spark, relabelled.withColumn("category", F.coalesce("rule_label", "category"))
        .drop("rule_label"), store)
    return relabelled.select("company", "batch_id", "statement_id", "row_no", "rule_label",
                             F.coalesce("rule_label", "category").alias("category"))


def keyword_hit_counts(spark: SparkSession, base: str) -> DataFrame:
    return c.keyword_hit_counts(load(spark, base, "ledger"), _rules(spark, base))


def build_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    return c.build_vocabulary(load(spark, base, "ledger"))


def encode_features(spark: SparkSession, base: str) -> DataFrame:
    return c.encode_features(load(spark, base, "ledger"), load(spark, base, "category_rules"))


def default_model_path(spark: SparkSession, base: str) -> str:
    """Where the category model for the tables under ``base`` is saved by default.

    One folder per data folder under the checkpoint root, so prediction
    loads the model that training saved for the same tables.
    """
    digest = hashlib.md5(base.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/category-model-{digest}"


def train_classifier(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Fit and save the category model; return its holdout report (computed once)."""
    model_path = model_path or default_model_path(spark, base)
    report = c.train_classifier(load(spark, base, "ledger"), load(spark, base, "category_rules"),
                                model_path)
    out = f"{model_path}/_report"
    report.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _model_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(f"{path}/metadata")
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def predict_categories(spark: SparkSession, base: str, model_path: str | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Score every ledger row with the saved model and write the scored ledger.

    The model is loaded from ``model_path`` (by default where
    ``train_classifier`` saves it); it is trained first only when none has
    been saved there.
    """
    ledger = load(spark, base, "ledger")
    rules = load(spark, base, "category_rules")
    model_path = model_path or default_model_path(spark, base)
    if not _model_exists(spark, model_path):
        train_classifier(spark, base, model_path)
    out = out_dir or scratch_path(spark, "scored-ledger")
    c.predict_categories(ledger, rules, model_path).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def prediction_distribution(spark: SparkSession, base: str) -> DataFrame:
    return c.prediction_distribution(predict_categories(spark, base))


def labelled_category_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Category breakdown after keyword labelling, in one lazy plan."""
    ledger = load(spark, base, "ledger")
    relabelled = c.relabelled_ledger(ledger, _rules(spark, base))
    summary, _ = cf.category_breakdown(relabelled)
    return summary
