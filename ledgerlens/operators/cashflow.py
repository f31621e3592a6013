"""Cash-flow analytics over the ledger.

Daily positions per statement, consolidated company positions, monthly
flows, category breakdowns, top and recurring counterparties and the
large-payment screen. Every function takes whole tables and returns one
DataFrame covering all companies and batches.

Plan shape: the ledger is de-duplicated once per query, on the columns the
report reads (a hash aggregate with map-side combining); every later
shuffle moves partially aggregated data (statement-days,
counterparty-years), never raw rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.ledger import distinct_ledger, month_start, payments, year_of
from ledgerlens.functions.sqltext import (
    DISTINCT_LEDGER, PAYMENTS, VALID_STATEMENTS, blank_null_sql)
from ledgerlens.functions.text import blank_to_null

SUM_TYPE = "decimal(30,2)"

# Labels for payments without a category: other income, other expense.
OTHER_INCOME = "其他收入"
OTHER_EXPENSE = "其他支出"


def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0))


def valid_statements(statements: DataFrame) -> DataFrame:
    """Statements with both period bounds and start not after end."""
    return statements.where(
        F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
        & (F.col("start_date") <= F.col("end_date")))


# ---------------------------------------------------------------- periods

def ledger_with_periods(ledger: DataFrame) -> DataFrame:
    """Distinct ledger rows with calendar ``year`` and ``month`` keys."""
    return (distinct_ledger(ledger)
            .withColumn("year", year_of("txn_date"))
            .withColumn("month", month_start("txn_date")))


LEDGER_WITH_PERIODS_SQL = f"""
SELECT *, CAST(year(txn_date) AS INTEGER) AS year,
       CAST(date_trunc('month', txn_date) AS DATE) AS month
FROM {DISTINCT_LEDGER}
"""


# ---------------------------------------------------------------- daily positions

def daily_positions(ledger: DataFrame, statements: DataFrame) -> DataFrame:
    """One row per statement and day of its period with flows and closing balance.

    Rows dated inside the period give the day's flows and its last balance
    (by row number); rows dated before the period give the opening balance.
    Both kinds are aggregated per statement-day first, so the window that
    carries balances forward only sees one row per day.
    """
    stm = valid_statements(statements).select(
        "statement_id", "company", "batch_id", "own_account", "start_date", "end_date")
    rows = (distinct_ledger(ledger, "txn_date", "inflow", "outflow", "balance")
            .join(stm.select("statement_id", "start_date", "end_date"), "statement_id")
            .where(F.col("txn_date") <= F.col("end_date")))
    in_period = F.col("txn_date") >= F.col("start_date")
    has_bal = F.col("balance").isNotNull()
    # Rows before the period collapse onto the day before it, so the running
    # carry-forward picks their last balance up as the opening.
    rows = rows.withColumn(
        "day", F.when(in_period, F.col("txn_date")).otherwise(F.date_sub("start_date", 1)))
    per_day = rows.groupBy("statement_id", "day").agg(
        F.sum(F.when(in_period, _zero("inflow")).otherwise(0)).alias("inflow"),
        F.sum(F.when(in_period, _zero("outflow")).otherwise(0)).alias("outflow"),
        F.max_by("balance", F.when(has_bal, F.col("row_no"))).alias("day_balance"),
        F.min_by(F.col("balance") - _zero("inflow") + _zero("outflow"),
                 F.when(in_period & has_bal, F.col("row_no"))).alias("first_open"),
        F.min(F.when(in_period & has_bal, F.col("row_no"))).alias("first_row"),
    )
    spine = stm.select(
        "statement_id", F.explode(F.sequence("start_date", "end_date")).alias("day"))
    days = (spine.join(per_day, ["statement_id", "day"], "full")
            .join(stm, "statement_id"))
    running = (Window.partitionBy("statement_id").orderBy("day")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    whole = Window.partitionBy("statement_id")
    out = (days
           .withColumn("carried", F.last("day_balance", ignorenulls=True).over(running))
           .withColumn("fallback", F.min_by("first_open", "first_row").over(whole))
           .where(F.col("day") >= F.col("start_date")))
    return out.select(
        "company", "batch_id", "statement_id", "own_account", "day",
        F.coalesce("inflow", F.lit(0)).cast(SUM_TYPE).alias("inflow"),
        F.coalesce("outflow", F.lit(0)).cast(SUM_TYPE).alias("outflow"),
        F.coalesce("carried", "fallback").cast("decimal(20,2)").alias("closing_balance"),
    )


_DAILY_CTE = f"""
stm AS (SELECT * FROM {VALID_STATEMENTS}),
r AS (
  SELECT l.statement_id, l.row_no, l.txn_date, l.inflow, l.outflow, l.balance,
         s.start_date, s.end_date
  FROM {DISTINCT_LEDGER} l JOIN stm s USING (statement_id)
  WHERE l.txn_date <= s.end_date),
prior AS (
  SELECT statement_id, arg_max(balance, row_no) AS open_prior
  FROM r WHERE txn_date < start_date AND balance IS NOT NULL GROUP BY statement_id),
firstrow AS (
  SELECT statement_id,
         arg_min(balance - coalesce(inflow, 0) + coalesce(outflow, 0), row_no) AS open_first
  FROM r WHERE txn_date >= start_date AND balance IS NOT NULL GROUP BY statement_id),
agg AS (
  SELECT statement_id, txn_date AS day,
         sum(coalesce(inflow, 0)) AS inflow, sum(coalesce(outflow, 0)) AS outflow,
         arg_max(balance, row_no) FILTER (WHERE balance IS NOT NULL) AS day_balance
  FROM r WHERE txn_date >= start_date GROUP BY statement_id, txn_date),
spine AS (
  SELECT s.statement_id, s.company, s.batch_id, s.own_account,
         CAST(unnest(generate_series(s.start_date, s.end_date, INTERVAL 1 DAY)) AS DATE) AS day
  FROM stm s),
daily AS (
  SELECT sp.company, sp.batch_id, sp.statement_id, sp.own_account, sp.day,
         CAST(coalesce(a.inflow, 0) AS DECIMAL(30,2)) AS inflow,
         CAST(coalesce(a.outflow, 0) AS DECIMAL(30,2)) AS outflow,
         CAST(coalesce(
           last_value(a.day_balance IGNORE NULLS) OVER (
             PARTITION BY sp.statement_id ORDER BY sp.day
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           p.open_prior, f.open_first) AS DECIMAL(20,2)) AS closing_balance
  FROM spine sp
  LEFT JOIN agg a ON a.statement_id = sp.statement_id AND a.day = sp.day
  LEFT JOIN prior p ON p.statement_id = sp.statement_id
  LEFT JOIN firstrow f ON f.statement_id = sp.statement_id)
"""

DAILY_POSITIONS_SQL = f"WITH {_DAILY_CTE} SELECT * FROM daily"


def consolidated_positions(daily: DataFrame,
                           keys: tuple[str, ...] = ("company", "batch_id", "day")) -> DataFrame:
    """Sum the daily series of all statements per company, batch and day, or per other ``keys``."""
    return daily.groupBy(*keys).agg(
        F.sum("inflow").cast(SUM_TYPE).alias("inflow"),
        F.sum("outflow").cast(SUM_TYPE).alias("outflow"),
        F.sum(F.coalesce("closing_balance", F.lit(0))).cast(SUM_TYPE).alias("balance"),
        F.count(F.lit(1)).alias("n_statements"),
        F.countDistinct("own_account").alias("n_accounts"),
    )


_CONSOLIDATED_CTE = f"""{_DAILY_CTE},
cons AS (
  SELECT company, batch_id, day,
         CAST(sum(inflow) AS DECIMAL(30,2)) AS inflow,
         CAST(sum(outflow) AS DECIMAL(30,2)) AS outflow,
         CAST(sum(coalesce(closing_balance, 0)) AS DECIMAL(30,2)) AS balance,
         count(*) AS n_statements, count(DISTINCT own_account) AS n_accounts
  FROM daily GROUP BY company, batch_id, day)
"""

CONSOLIDATED_POSITIONS_SQL = f"WITH {_CONSOLIDATED_CTE} SELECT * FROM cons"


def monthly_cash_report(consolidated: DataFrame) -> DataFrame:
    """Monthly flows and month-end balance from a consolidated daily series."""
    return consolidated.groupBy("company", "batch_id", month_start("day").alias("month")).agg(
        F.sum("inflow").cast(SUM_TYPE).alias("inflow"),
        F.sum("outflow").cast(SUM_TYPE).alias("outflow"),
        F.max_by("balance", "day").cast(SUM_TYPE).alias("closing_balance"),
        F.count(F.lit(1)).cast("int").alias("n_days"),
    )


COMPANY_CASH_REPORT_SQL = f"""WITH {_CONSOLIDATED_CTE}
SELECT company, batch_id, CAST(date_trunc('month', day) AS DATE) AS month,
       CAST(sum(inflow) AS DECIMAL(30,2)) AS inflow,
       CAST(sum(outflow) AS DECIMAL(30,2)) AS outflow,
       CAST(arg_max(balance, day) AS DECIMAL(30,2)) AS closing_balance,
       CAST(count(*) AS INTEGER) AS n_days
FROM cons GROUP BY ALL
"""


# ---------------------------------------------------------------- monthly flows

def monthly_flows(ledger: DataFrame, statements: DataFrame) -> DataFrame:
    """Monthly inflow and outflow per company and batch, quiet months included.

    The month spine runs from the earliest period start to the latest period
    end of the company's valid statements; only rows dated inside their
    statement's period count.
    """
    stm = valid_statements(statements)
    sums = (distinct_ledger(ledger, "txn_date", "inflow", "outflow")
            .join(stm.select("statement_id", "company", "batch_id", "start_date", "end_date"),
                  "statement_id")
            .where(F.col("txn_date").between(F.col("start_date"), F.col("end_date")))
            .groupBy("company", "batch_id", month_start("txn_date").alias("month"))
            .agg(F.sum(_zero("inflow")).alias("inflow"),
                 F.sum(_zero("outflow")).alias("outflow")))
    spine = (stm.groupBy("company", "batch_id")
             .agg(F.min("start_date").alias("lo"), F.max("end_date").alias("hi"))
             .select("company", "batch_id",
                     F.explode(F.sequence(month_start("lo"), month_start("hi"),
                                          F.expr("INTERVAL 1 MONTH"))).alias("month")))
    return (spine.join(sums, ["company", "batch_id", "month"], "left")
            .select("company", "batch_id", "month",
                    F.coalesce("inflow", F.lit(0)).cast(SUM_TYPE).alias("inflow"),
                    F.coalesce("outflow", F.lit(0)).cast(SUM_TYPE).alias("outflow")))


MONTHLY_FLOWS_SQL = f"""
WITH stm AS (SELECT * FROM {VALID_STATEMENTS}),
sums AS (
  SELECT s.company, s.batch_id, CAST(date_trunc('month', l.txn_date) AS DATE) AS month,
         sum(coalesce(l.inflow, 0)) AS inflow, sum(coalesce(l.outflow, 0)) AS outflow
  FROM {DISTINCT_LEDGER} l JOIN stm s USING (statement_id)
  WHERE l.txn_date BETWEEN s.start_date AND s.end_date
  GROUP BY ALL),
bounds AS (
  SELECT company, batch_id, date_trunc('month', min(start_date)) AS lo,
         date_trunc('month', max(end_date)) AS hi
  FROM stm GROUP BY ALL),
spine AS (
  SELECT company, batch_id,
         CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month
  FROM bounds)
SELECT sp.company, sp.batch_id, sp.month,
       CAST(coalesce(s.inflow, 0) AS DECIMAL(30,2)) AS inflow,
       CAST(coalesce(s.outflow, 0) AS DECIMAL(30,2)) AS outflow
FROM spine sp LEFT JOIN sums s USING (company, batch_id, month)
"""


# ---------------------------------------------------------------- categories

def _category_label(cat_col: str = "category"):
    cat = blank_to_null(cat_col)
    return F.coalesce(
        cat, F.when(F.col("direction") == "in", F.lit(OTHER_INCOME)).otherwise(F.lit(OTHER_EXPENSE)))


def category_breakdown_detail(ledger: DataFrame) -> DataFrame:
    """The payment rows behind each category group."""
    cols = ["company", "batch_id", "txn_date", "counterparty", "memo", "category", "inflow",
            "outflow"]
    pay = payments(distinct_ledger(ledger, *cols), "company", "batch_id", "statement_id", "row_no",
                   "txn_date", "counterparty", "memo", "category")
    return (pay.withColumn("year", year_of("txn_date"))
            .withColumn("category", _category_label()))


def summarize_categories(detail: DataFrame) -> DataFrame:
    """Count, amount and share of the direction's yearly total per category."""
    groups = ["company", "batch_id", "direction", "year"]
    agg = detail.groupBy(*groups, "category").agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.sum("amount").cast(SUM_TYPE).alias("amount"))
    total = F.sum("amount").over(Window.partitionBy(*groups))
    return agg.withColumn("share", F.col("amount").cast("double") / total.cast("double"))


def category_breakdown(ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per direction, year and category: count, amount and share; plus the rows behind them."""
    detail = category_breakdown_detail(ledger)
    return summarize_categories(detail), detail


CATEGORY_BREAKDOWN_SQL = f"""
WITH p AS (
  SELECT company, batch_id, direction, CAST(year(txn_date) AS INTEGER) AS year,
         coalesce({blank_null_sql('category')},
                  CASE WHEN direction = 'in' THEN '{OTHER_INCOME}' ELSE '{OTHER_EXPENSE}' END) AS category,
         amount
  FROM {PAYMENTS}),
g AS (
  SELECT company, batch_id, direction, year, category, count(*) AS n_payments,
         CAST(sum(amount) AS DECIMAL(30,2)) AS amount
  FROM p GROUP BY ALL)
SELECT *, CAST(amount AS DOUBLE) / CAST(sum(amount) OVER (PARTITION BY company, batch_id, direction, year) AS DOUBLE) AS share
FROM g
"""


# ---------------------------------------------------------------- counterparties

def _named_payments(ledger: DataFrame) -> DataFrame:
    cols = ["company", "batch_id", "txn_date", "counterparty", "inflow", "outflow"]
    return (payments(distinct_ledger(ledger, *cols), "company", "batch_id", "statement_id",
                     "row_no", "txn_date", "counterparty")
            .withColumn("year", year_of("txn_date"))
            .withColumn("counterparty", blank_to_null("counterparty")))


def top_counterparties(ledger: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` counterparties by amount per company, batch, direction and year.

    Unnamed payments count in the year's total but rank nowhere. Payments
    are aggregated once per counterparty (the unnamed ones as one group),
    and the year totals are summed from that small aggregate, so the raw
    rows are shuffled once. The unnamed group sorts after every named one
    and is dropped above the window, so the rank filter still becomes a
    per-partition group limit and only ``k`` rows per group leave each task.
    """
    pay = _named_payments(ledger)
    groups = ["company", "batch_id", "direction", "year"]
    per = (pay.groupBy(*groups, "counterparty")
           .agg(F.sum("amount").cast(SUM_TYPE).alias("amount"),
                F.count(F.lit(1)).alias("n_payments")))
    totals = per.groupBy(*groups).agg(F.sum("amount").alias("year_total"))
    order = Window.partitionBy(*groups).orderBy(
        F.col("counterparty").isNull(), F.col("amount").desc(), F.col("counterparty"))
    top = (per.withColumn("rank", F.row_number().over(order).cast("int"))
           .where((F.col("rank") <= k) & F.col("counterparty").isNotNull()))
    return (top.join(totals, groups)
            .select(*groups, "rank", "counterparty", "amount", "n_payments",
                    (F.col("amount").cast("double") / F.col("year_total").cast("double"))
                    .alias("share")))


def _top_sql(k: int = 20) -> str:
    return f"""
p AS (
  SELECT company, batch_id, direction, CAST(year(txn_date) AS INTEGER) AS year,
         {blank_null_sql('counterparty')} AS counterparty, amount
  FROM {PAYMENTS}),
tot AS (SELECT company, batch_id, direction, year, sum(amount) AS year_total FROM p GROUP BY ALL),
per AS (
  SELECT company, batch_id, direction, year, counterparty,
         CAST(sum(amount) AS DECIMAL(30,2)) AS amount, count(*) AS n_payments
  FROM p WHERE counterparty IS NOT NULL GROUP BY ALL),
top AS (
  SELECT per.*, CAST(row_number() OVER (PARTITION BY company, batch_id, direction, year
                                        ORDER BY amount DESC, counterparty) AS INTEGER) AS rank
  FROM per QUALIFY rank <= {k}),
topk AS (
  SELECT t.company, t.batch_id, t.direction, t.year, t.rank, t.counterparty, t.amount,
         t.n_payments, CAST(t.amount AS DOUBLE) / CAST(tot.year_total AS DOUBLE) AS share
  FROM top t JOIN tot USING (company, batch_id, direction, year))
"""


TOP_COUNTERPARTIES_SQL = f"WITH {_top_sql()} SELECT * FROM topk"


def _year_index(ledger_payments: DataFrame) -> DataFrame:
    """Position of each year among the years present per company, batch and direction."""
    years = ledger_payments.select("company", "batch_id", "direction", "year").distinct()
    w = Window.partitionBy("company", "batch_id", "direction").orderBy("year")
    return years.withColumn("year_idx", F.row_number().over(w))


def _top_with_index(ledger: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    pay = _named_payments(ledger)
    top = top_counterparties(ledger, k)
    idx = _year_index(pay)
    return top.join(idx, ["company", "batch_id", "direction", "year"]), idx


def recurring_counterparties(ledger: DataFrame, k: int = 20,
                             spans: tuple[int, ...] = (2, 3)) -> DataFrame:
    """Counterparties in the top ``k`` of ``span`` successive present years.

    Per counterparty its list years are ordered by their index among present
    years; ``lead(index, span - 1) == index + span - 1`` means the next
    ``span`` present years all list it. No self-join is needed.
    """
    top, _ = _top_with_index(ledger, k)
    w = Window.partitionBy("company", "batch_id", "direction", "counterparty").orderBy("year_idx")
    out = None
    for span in spans:
        part = (top
                .withColumn("ahead_idx", F.lead("year_idx", span - 1).over(w))
                .withColumn("ahead_year", F.lead("year", span - 1).over(w))
                .where(F.col("ahead_idx") == F.col("year_idx") + (span - 1))
                .select("company", "batch_id", "direction", F.lit(span).alias("span"),
                        F.col("year").alias("first_year"),
                        F.col("ahead_year").alias("last_year"), "counterparty"))
        out = part if out is None else out.unionByName(part)
    return out


RECURRING_COUNTERPARTIES_SQL = f"""
WITH {_top_sql()},
yrs AS (
  SELECT company, batch_id, direction, year,
         row_number() OVER (PARTITION BY company, batch_id, direction ORDER BY year) AS idx
  FROM (SELECT DISTINCT company, batch_id, direction, year FROM p)),
t AS (SELECT topk.*, yrs.idx FROM topk JOIN yrs USING (company, batch_id, direction, year)),
spans AS (SELECT 2 AS span UNION ALL SELECT 3)
SELECT a.company, a.batch_id, a.direction, CAST(sp.span AS INTEGER) AS span,
       a.year AS first_year, ye.year AS last_year, a.counterparty
FROM t a CROSS JOIN spans sp
JOIN yrs ye ON ye.company = a.company AND ye.batch_id = a.batch_id
           AND ye.direction = a.direction AND ye.idx = a.idx + sp.span - 1
WHERE (SELECT count(*) FROM t b
       WHERE b.company = a.company AND b.batch_id = a.batch_id AND b.direction = a.direction
         AND b.counterparty = a.counterparty AND b.idx BETWEEN a.idx AND a.idx + sp.span - 1)
      = sp.span
"""


def counterparty_report(ledger: DataFrame, k: int = 20) -> DataFrame:
    """Yearly top ``k`` lists, each entry flagged for the neighbouring years' lists.

    ``run_length`` counts the unbroken stretch of present years containing
    this one whose lists all name the counterparty (gaps and islands over
    the year index).
    """
    top, _ = _top_with_index(ledger, k)
    w = Window.partitionBy("company", "batch_id", "direction", "counterparty").orderBy("year_idx")
    island = Window.partitionBy("company", "batch_id", "direction", "counterparty", "island")
    out = (top
           .withColumn("in_prev_year",
                       F.coalesce(F.lag("year_idx").over(w) == F.col("year_idx") - 1, F.lit(False)))
           .withColumn("in_next_year",
                       F.coalesce(F.lead("year_idx").over(w) == F.col("year_idx") + 1, F.lit(False)))
           .withColumn("island", F.col("year_idx") - F.row_number().over(w))
           .withColumn("run_length", F.count(F.lit(1)).over(island).cast("int")))
    return out.select("company", "batch_id", "direction", "year", "rank", "counterparty",
                      "amount", "n_payments", "share", "in_prev_year", "in_next_year",
                      "run_length")


COUNTERPARTY_REPORT_SQL = f"""
WITH {_top_sql()},
yrs AS (
  SELECT company, batch_id, direction, year,
         row_number() OVER (PARTITION BY company, batch_id, direction ORDER BY year) AS idx
  FROM (SELECT DISTINCT company, batch_id, direction, year FROM p)),
t AS (SELECT topk.*, yrs.idx FROM topk JOIN yrs USING (company, batch_id, direction, year)),
flags AS (
  SELECT a.*,
    EXISTS (SELECT 1 FROM t b WHERE b.company = a.company AND b.batch_id = a.batch_id
            AND b.direction = a.direction AND b.counterparty = a.counterparty
            AND b.idx = a.idx - 1) AS in_prev_year,
    EXISTS (SELECT 1 FROM t b WHERE b.company = a.company AND b.batch_id = a.batch_id
            AND b.direction = a.direction AND b.counterparty = a.counterparty
            AND b.idx = a.idx + 1) AS in_next_year,
    a.idx - row_number() OVER (PARTITION BY a.company, a.batch_id, a.direction, a.counterparty
                               ORDER BY a.idx) AS island
  FROM t a)
SELECT company, batch_id, direction, year, rank, counterparty, amount, n_payments, share,
       in_prev_year, in_next_year,
       CAST(count(*) OVER (PARTITION BY company, batch_id, direction, counterparty, island)
            AS INTEGER) AS run_length
FROM flags
"""


# ---------------------------------------------------------------- large payments

def large_payment_rows(ledger: DataFrame, after: str = "2017-12-31", before: str = "2019-01-01",
                       period: str = "month", max_freq: int = 2,
                       min_money: float = 100000) -> DataFrame:
    """The ``max_freq`` smallest payments per counterparty and period, kept if they sum to ``min_money``.

    Both date bounds are exclusive. Ranks come from a group-limited window
    (only ``max_freq`` rows per group leave a task); the group's full
    payment count is a separate partial aggregate joined back on the group
    key.
    """
    pay = (_named_payments(ledger)
           .where((F.col("txn_date") > F.lit(after).cast("date"))
                  & (F.col("txn_date") < F.lit(before).cast("date"))
                  & F.col("counterparty").isNotNull())
           .withColumn("month", F.trunc("txn_date", "month" if period == "month" else "year")))
    groups = ["company", "batch_id", "direction", "counterparty", "month"]
    order = Window.partitionBy(*groups).orderBy("amount", "statement_id", "row_no")
    ranked = (pay.withColumn("rank", F.row_number().over(order).cast("int"))
              .where(F.col("rank") <= max_freq))
    kept = (ranked.withColumn("kept_sum", F.sum("amount").over(Window.partitionBy(*groups)))
            .where(F.col("kept_sum") >= F.lit(min_money)))
    counts = pay.groupBy(*groups).agg(F.count(F.lit(1)).alias("n_payments"))
    return (kept.join(counts, groups)
            .select(*groups, "rank", "statement_id", "row_no", "txn_date",
                    F.col("amount").cast("decimal(20,2)").alias("amount"), "n_payments"))


def _large_rows_sql(after="2017-12-31", before="2019-01-01", max_freq=2, min_money=100000):
    return f"""
p AS (
  SELECT company, batch_id, direction, {blank_null_sql('counterparty')} AS counterparty,
         CAST(date_trunc('month', txn_date) AS DATE) AS month, statement_id, row_no,
         txn_date, amount
  FROM {PAYMENTS}
  WHERE txn_date > DATE '{after}' AND txn_date < DATE '{before}'),
q AS (
  SELECT *, CAST(row_number() OVER g AS INTEGER) AS rank, count(*) OVER (PARTITION BY company, batch_id, direction, counterparty, month) AS n_payments
  FROM p WHERE counterparty IS NOT NULL
  WINDOW g AS (PARTITION BY company, batch_id, direction, counterparty, month
               ORDER BY amount, statement_id, row_no)),
k AS (
  SELECT *, sum(amount) OVER (PARTITION BY company, batch_id, direction, counterparty, month) AS kept
  FROM q WHERE rank <= {max_freq}),
rows_kept AS (
  SELECT company, batch_id, direction, counterparty, month, rank, statement_id, row_no,
         txn_date, amount, n_payments
  FROM k WHERE kept >= {min_money})
"""


LARGE_PAYMENT_ROWS_SQL = f"WITH {_large_rows_sql()} SELECT * FROM rows_kept"


def large_payment_summary(rows: DataFrame) -> DataFrame:
    """Total, count and mean of kept large payments per direction and counterparty."""
    return rows.groupBy("company", "batch_id", "direction", "counterparty").agg(
        F.sum("amount").cast(SUM_TYPE).alias("total"),
        F.count(F.lit(1)).alias("n_payments"),
    ).withColumn("mean", F.col("total").cast("double") / F.col("n_payments"))


LARGE_PAYMENT_SUMMARY_SQL = f"""WITH {_large_rows_sql()}
SELECT company, batch_id, direction, counterparty,
       CAST(sum(amount) AS DECIMAL(30,2)) AS total, count(*) AS n_payments,
       CAST(sum(amount) AS DOUBLE) / count(*) AS mean
FROM rows_kept GROUP BY ALL
"""


# ---------------------------------------------------------------- trailing months

def trailing_twelve_months(ledger: DataFrame, as_of: str = "2021-07-15") -> DataFrame:
    """Flows per company in the 12 full calendar months before ``as_of``, empty months included."""
    end = F.trunc(F.lit(as_of).cast("date"), "month")
    first = F.add_months(end, -12)
    rows = (distinct_ledger(ledger, "company", "txn_date", "inflow", "outflow")
            .where((F.col("txn_date") >= first) & (F.col("txn_date") < end))
            .groupBy("company", month_start("txn_date").alias("month"))
            .agg(F.sum(_zero("inflow")).alias("inflow"),
                 F.sum(_zero("outflow")).alias("outflow"),
                 F.count(F.lit(1)).alias("n_rows")))
    months = F.sequence(first, F.add_months(end, -1), F.expr("INTERVAL 1 MONTH"))
    spine = ledger.select("company").distinct().select("company", F.explode(months).alias("month"))
    return (spine.join(rows, ["company", "month"], "left")
            .select("company", "month",
                    F.coalesce("inflow", F.lit(0)).cast(SUM_TYPE).alias("inflow"),
                    F.coalesce("outflow", F.lit(0)).cast(SUM_TYPE).alias("outflow"),
                    F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")))


TRAILING_TWELVE_MONTHS_SQL = f"""
WITH months AS (
  SELECT CAST(unnest(generate_series(DATE '2020-07-01', DATE '2021-06-01', INTERVAL 1 MONTH)) AS DATE) AS month),
spine AS (SELECT company, month FROM (SELECT DISTINCT company FROM ledger) CROSS JOIN months),
sums AS (
  SELECT company, CAST(date_trunc('month', txn_date) AS DATE) AS month,
         sum(coalesce(inflow, 0)) AS inflow, sum(coalesce(outflow, 0)) AS outflow, count(*) AS n_rows
  FROM {DISTINCT_LEDGER}
  WHERE txn_date >= DATE '2020-07-01' AND txn_date < DATE '2021-07-01' GROUP BY ALL)
SELECT company, month, CAST(coalesce(inflow, 0) AS DECIMAL(30,2)) AS inflow,
       CAST(coalesce(outflow, 0) AS DECIMAL(30,2)) AS outflow,
       CAST(coalesce(n_rows, 0) AS BIGINT) AS n_rows
FROM spine LEFT JOIN sums USING (company, month)
"""
