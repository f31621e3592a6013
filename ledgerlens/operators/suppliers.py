"""Supplier and invoice analytics for one year of purchase invoices.

All reports start from the same cleaned lines (one year, repeated lines
once, no NULL amount, supplier and category trimmed and required) and most
share one supplier-month aggregate. Month spines are built by exploding a
12-slot array per group, never by joining to a month table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.sqltext import trim_sql
from ledgerlens.functions.text import blank_to_null

SUM_TYPE = "decimal(30,2)"
MONTH_COLUMNS = [f"m{m:02d}" for m in range(1, 13)]


def clean_lines(invoices: DataFrame, year: int = 2020) -> DataFrame:
    """Counted invoice lines of ``year``: company, supplier, category, month, amount."""
    return (invoices
            .where((F.col("invoice_date") >= F.lit(f"{year}-01-01").cast("date"))
                   & (F.col("invoice_date") <= F.lit(f"{year}-12-31").cast("date")))
            .dropDuplicates(["invoice_no", "line_no"])
            .select("company", blank_to_null("supplier").alias("supplier"),
                    blank_to_null("category").alias("category"),
                    F.month("invoice_date").alias("month"), "amount")
            .where(F.col("amount").isNotNull() & F.col("supplier").isNotNull()
                   & F.col("category").isNotNull()))


def _clean_sql(year: int = 2020) -> str:
    return f"""
lines AS (
  SELECT company, nullif({trim_sql('supplier')}, '') AS supplier,
         nullif({trim_sql('category')}, '') AS category,
         CAST(month(invoice_date) AS INTEGER) AS month, amount
  FROM (SELECT DISTINCT ON (invoice_no, line_no) * FROM invoices
        WHERE invoice_date BETWEEN DATE '{year}-01-01' AND DATE '{year}-12-31')),
cl AS (SELECT * FROM lines WHERE amount IS NOT NULL AND supplier IS NOT NULL AND category IS NOT NULL),
sm AS (SELECT company, supplier, month, sum(amount) AS net FROM cl GROUP BY ALL),
act AS (
  SELECT company, supplier, CAST(count(*) FILTER (WHERE net <> 0) AS INTEGER) AS active_months,
         min(month) FILTER (WHERE net <> 0) AS first_month,
         max(month) FILTER (WHERE net <> 0) AS last_month
  FROM sm GROUP BY ALL)
"""


def _monthly_array(amount: str = "amount"):
    return [F.sum(F.when(F.col("month") == m, F.col(amount)).otherwise(0)).cast(SUM_TYPE)
            for m in range(1, 13)]


# ---------------------------------------------------------------- spend

def annual_spend(lines: DataFrame) -> DataFrame:
    """Yearly spend per category, and per supplier within it with the supplier's overall total."""
    per = lines.groupBy("company", "category", "supplier").agg(
        F.sum("amount").cast(SUM_TYPE).alias("amount"))
    supplier_total = F.sum("amount").over(Window.partitionBy("company", "supplier"))
    detail = per.withColumn("supplier_total", supplier_total.cast(SUM_TYPE))
    cats = per.groupBy("company", "category").agg(F.sum("amount").cast(SUM_TYPE).alias("amount"))
    subtotal = cats.select("company", "category", F.lit(None).cast("string").alias("supplier"),
                           "amount", F.lit(None).cast(SUM_TYPE).alias("supplier_total"))
    return detail.select("company", "category", "supplier", "amount",
                         "supplier_total").unionByName(subtotal)


ANNUAL_SPEND_SQL = f"""WITH {_clean_sql()},
per AS (SELECT company, category, supplier, CAST(sum(amount) AS DECIMAL(30,2)) AS amount FROM cl GROUP BY ALL)
SELECT company, category, supplier, amount,
       CAST(sum(amount) OVER (PARTITION BY company, supplier) AS DECIMAL(30,2)) AS supplier_total
FROM per
UNION ALL
SELECT company, category, NULL, CAST(sum(amount) AS DECIMAL(30,2)), NULL FROM per GROUP BY ALL
"""


def monthly_category_spend(lines: DataFrame) -> DataFrame:
    """Twelve rows per company and category: the month's net spend, 0 when none."""
    per = lines.groupBy("company", "category").agg(F.array(*_monthly_array()).alias("months"))
    return per.select("company", "category", F.posexplode("months").alias("pos", "amount")).select(
        "company", "category", (F.col("pos") + 1).cast("int").alias("month"), "amount")


MONTHLY_CATEGORY_SPEND_SQL = f"""WITH {_clean_sql()},
cats AS (SELECT DISTINCT company, category FROM cl),
spine AS (SELECT company, category, CAST(unnest(range(1, 13)) AS INTEGER) AS month FROM cats),
s AS (SELECT company, category, month, sum(amount) AS amount FROM cl GROUP BY ALL)
SELECT company, category, month, CAST(coalesce(amount, 0) AS DECIMAL(30,2)) AS amount
FROM spine LEFT JOIN s USING (company, category, month)
"""


def _matrix(lines: DataFrame, outer: str, inner: str) -> DataFrame:
    detail = lines.groupBy("company", outer, inner).agg(
        *[a.alias(c) for a, c in zip(_monthly_array(), MONTH_COLUMNS)])
    detail = detail.withColumn("is_subtotal", F.lit(False))
    subtotal = (detail.groupBy("company", outer)
                .agg(*[F.sum(c).cast(SUM_TYPE).alias(c) for c in MONTH_COLUMNS])
                .withColumn(inner, F.lit(None).cast("string"))
                .withColumn("is_subtotal", F.lit(True)))
    total = sum((F.col(c) for c in MONTH_COLUMNS[1:]), F.col(MONTH_COLUMNS[0]))
    cols = ["company", outer, inner, "is_subtotal", *MONTH_COLUMNS]
    return (detail.select(*cols).unionByName(subtotal.select(*cols))
            .withColumn("total", total.cast(SUM_TYPE)))


def category_supplier_matrix(lines: DataFrame) -> DataFrame:
    """Category-by-supplier rows of twelve monthly columns and a total, with category subtotals."""
    return _matrix(lines, "category", "supplier")


def supplier_category_matrix(lines: DataFrame) -> DataFrame:
    """Supplier-by-category rows of twelve monthly columns and a total, with supplier subtotals."""
    return _matrix(lines, "supplier", "category")


def _matrix_sql(outer: str, inner: str) -> str:
    months = ", ".join(
        f"CAST(sum(CASE WHEN month = {m} THEN amount ELSE 0 END) AS DECIMAL(30,2)) AS m{m:02d}"
        for m in range(1, 13))
    tot = " + ".join(f"m{m:02d}" for m in range(1, 13))
    sums = ", ".join(f"CAST(sum(m{m:02d}) AS DECIMAL(30,2)) AS m{m:02d}" for m in range(1, 13))
    mcols = ", ".join(f"m{m:02d}" for m in range(1, 13))
    return f"""WITH {_clean_sql()},
d AS (SELECT company, {outer}, {inner}, {months} FROM cl GROUP BY company, {outer}, {inner}),
u AS (
  SELECT company, {outer}, {inner}, false AS is_subtotal, {mcols} FROM d
  UNION ALL
  SELECT company, {outer}, NULL, true, {sums} FROM d GROUP BY company, {outer})
SELECT *, CAST({tot} AS DECIMAL(30,2)) AS total FROM u
"""


CATEGORY_SUPPLIER_MATRIX_SQL = _matrix_sql("category", "supplier")
SUPPLIER_CATEGORY_MATRIX_SQL = _matrix_sql("supplier", "category")


# ---------------------------------------------------------------- activity

def supplier_months(lines: DataFrame) -> DataFrame:
    """Net amount per company, supplier and month over all categories."""
    return lines.groupBy("company", "supplier", "month").agg(F.sum("amount").alias("net"))


def supplier_activity(months: DataFrame) -> DataFrame:
    """Active month count and first and last active month per supplier."""
    active = F.col("net") != 0
    return months.groupBy("company", "supplier").agg(
        F.count_if(active).cast("int").alias("active_months"),
        F.min(F.when(active, F.col("month"))).cast("int").alias("first_month"),
        F.max(F.when(active, F.col("month"))).cast("int").alias("last_month"))


def supplier_active_months(activity: DataFrame) -> DataFrame:
    """Active months per supplier, most active first."""
    return (activity.select("company", "supplier", "active_months")
            .orderBy(F.col("active_months").desc(), "supplier"))


SUPPLIER_ACTIVE_MONTHS_SQL = f"WITH {_clean_sql()} SELECT company, supplier, active_months FROM act"


def active_month_histogram(activity: DataFrame) -> DataFrame:
    """Number of suppliers per count of active months."""
    return activity.groupBy("company", "active_months").agg(
        F.count(F.lit(1)).alias("n_suppliers"))


ACTIVE_MONTH_HISTOGRAM_SQL = f"""WITH {_clean_sql()}
SELECT company, active_months, count(*) AS n_suppliers FROM act GROUP BY ALL
"""


def supplier_first_last_month(activity: DataFrame) -> DataFrame:
    return activity.select("company", "supplier", "first_month", "last_month")


SUPPLIER_FIRST_LAST_MONTH_SQL = f"""WITH {_clean_sql()}
SELECT company, supplier, CAST(first_month AS INTEGER) AS first_month,
       CAST(last_month AS INTEGER) AS last_month FROM act
"""


def supplier_turnover_counts(activity: DataFrame) -> DataFrame:
    """Per company and month 1 to 12: suppliers first active (new) and last active (lost) in it."""
    per = activity.groupBy("company").agg(
        F.array(*[F.count_if(F.col("first_month") == m) for m in range(1, 13)]).alias("new"),
        F.array(*[F.count_if(F.col("last_month") == m) for m in range(1, 13)]).alias("lost"))
    return per.select("company", F.posexplode(F.arrays_zip("new", "lost")).alias("pos", "z")).select(
        "company", (F.col("pos") + 1).cast("int").alias("month"),
        F.col("z.new").cast("bigint").alias("n_new"), F.col("z.lost").cast("bigint").alias("n_lost"))


SUPPLIER_TURNOVER_COUNTS_SQL = f"""WITH {_clean_sql()},
spine AS (SELECT company, CAST(unnest(range(1, 13)) AS INTEGER) AS month FROM (SELECT DISTINCT company FROM act))
SELECT s.company, s.month,
       (SELECT count(*) FROM act a WHERE a.company = s.company AND a.first_month = s.month) AS n_new,
       (SELECT count(*) FROM act a WHERE a.company = s.company AND a.last_month = s.month) AS n_lost
FROM spine s
"""


def _cohorts(activity: DataFrame) -> DataFrame:
    kinds = F.array(
        F.struct(F.lit("new").alias("kind"), F.col("first_month").alias("month")),
        F.struct(F.lit("lost").alias("kind"), F.col("last_month").alias("month")))
    return (activity.where(F.col("first_month").isNotNull())
            .select("company", "supplier", F.explode(kinds).alias("c"))
            .select("company", "supplier", "c.kind", F.col("c.month").cast("int").alias("month")))


def turnover_month_share(months: DataFrame, activity: DataFrame) -> DataFrame:
    """What each new or lost cohort billed in its month, over the month's total spend."""
    cohorts = _cohorts(activity)
    billed = (cohorts.join(months, ["company", "supplier", "month"])
              .groupBy("company", "kind", "month")
              .agg(F.sum("net").cast(SUM_TYPE).alias("cohort_amount")))
    totals = months.groupBy("company", "month").agg(F.sum("net").cast(SUM_TYPE).alias("month_total"))
    return (billed.join(totals, ["company", "month"])
            .select("company", "kind", "month", "cohort_amount", "month_total",
                    F.when(F.col("month_total") != 0,
                           F.col("cohort_amount").cast("double") / F.col("month_total").cast("double"))
                    .alias("share")))


TURNOVER_MONTH_SHARE_SQL = f"""WITH {_clean_sql()},
coh AS (
  SELECT company, supplier, 'new' AS kind, first_month AS month FROM act WHERE first_month IS NOT NULL
  UNION ALL
  SELECT company, supplier, 'lost', last_month FROM act WHERE last_month IS NOT NULL),
b AS (SELECT c.company, c.kind, c.month, CAST(sum(sm.net) AS DECIMAL(30,2)) AS cohort_amount
      FROM coh c JOIN sm USING (company, supplier, month) GROUP BY ALL),
t AS (SELECT company, month, CAST(sum(net) AS DECIMAL(30,2)) AS month_total FROM sm GROUP BY ALL)
SELECT company, kind, CAST(month AS INTEGER) AS month, cohort_amount, month_total,
       CASE WHEN month_total <> 0 THEN CAST(cohort_amount AS DOUBLE) / CAST(month_total AS DOUBLE) END AS share
FROM b JOIN t USING (company, month)
"""


def turnover_lifetime_share(months: DataFrame, activity: DataFrame,
                            through_month: int = 12) -> DataFrame:
    """A cohort's full-year spend over all spend from its month on (new) or up to it (lost)."""
    cohorts = _cohorts(activity)
    year_total = months.groupBy("company", "supplier").agg(F.sum("net").alias("year_net"))
    amount = (cohorts.join(year_total, ["company", "supplier"])
              .groupBy("company", "kind", "month")
              .agg(F.sum("year_net").cast(SUM_TYPE).alias("cohort_amount")))
    monthly = (months.groupBy("company").agg(
        F.array(*[F.sum(F.when(F.col("month") == m, F.col("net")).otherwise(0)).cast(SUM_TYPE)
                  for m in range(1, 13)]).alias("totals"))
        .select("company", F.posexplode("totals").alias("pos", "total"))
        .select("company", (F.col("pos") + 1).cast("int").alias("month"), "total"))
    w = Window.partitionBy("company").orderBy("month")
    bases = (monthly
             .withColumn("after", F.sum(F.when(F.col("month") <= through_month, F.col("total"))
                                        .otherwise(0)).over(w.rowsBetween(0, Window.unboundedFollowing)))
             .withColumn("before", F.sum("total").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    out = amount.join(bases, ["company", "month"]).withColumn(
        "base", F.when(F.col("kind") == "new", F.col("after")).otherwise(F.col("before"))
        .cast(SUM_TYPE))
    return out.select("company", "kind", "month", "cohort_amount", "base",
                      F.when(F.col("base") != 0,
                             F.col("cohort_amount").cast("double") / F.col("base").cast("double"))
                      .alias("share"))


TURNOVER_LIFETIME_SHARE_SQL = f"""WITH {_clean_sql()},
coh AS (
  SELECT company, supplier, 'new' AS kind, first_month AS month FROM act WHERE first_month IS NOT NULL
  UNION ALL
  SELECT company, supplier, 'lost', last_month FROM act WHERE last_month IS NOT NULL),
yt AS (SELECT company, supplier, sum(net) AS year_net FROM sm GROUP BY ALL),
a AS (SELECT c.company, c.kind, c.month, CAST(sum(yt.year_net) AS DECIMAL(30,2)) AS cohort_amount
      FROM coh c JOIN yt USING (company, supplier) GROUP BY ALL),
b AS (
  SELECT a.*,
    CAST(CASE WHEN kind = 'new'
      THEN coalesce((SELECT sum(net) FROM sm WHERE sm.company = a.company AND sm.month BETWEEN a.month AND 12), 0)
      ELSE coalesce((SELECT sum(net) FROM sm WHERE sm.company = a.company AND sm.month BETWEEN 1 AND a.month), 0)
    END AS DECIMAL(30,2)) AS base
  FROM a)
SELECT company, kind, CAST(month AS INTEGER) AS month, cohort_amount, base,
       CASE WHEN base <> 0 THEN CAST(cohort_amount AS DOUBLE) / CAST(base AS DOUBLE) END AS share
FROM b
"""
