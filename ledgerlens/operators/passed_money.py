"""Money that may have passed between companies through a counterparty both deal with."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.ledger import distinct_ledger, year_of
from ledgerlens.functions.sqltext import blank_null_sql
from ledgerlens.functions.text import blank_to_null
from ledgerlens.operators.cashflow import SUM_TYPE
from ledgerlens.operators.verify import OWN_CTE, own_names


def shared_counterparty_flows(ledger: DataFrame, statements: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per year and two companies: what one paid to counterparties that paid the other.

    Flows are summed per company, year and counterparty before companies meet,
    so a counterparty joins as many rows as companies deal with it, not payments.
    ``passed_at_most`` adds up the smaller of both sums of each counterparty. The
    companies' own names, transfers within the group, aren't counterparties.
    """
    own = own_names(ledger, statements, aliases).select(F.col("name").alias("counterparty")).distinct()
    flows = (distinct_ledger(ledger, "company", "txn_date", "counterparty", "inflow", "outflow")
             .groupBy("company", year_of("txn_date").alias("year"), blank_to_null("counterparty").alias("counterparty"))
             .agg(F.sum("inflow").alias("received"), F.sum("outflow").alias("paid"))
             .where("counterparty IS NOT NULL").join(own, "counterparty", "left_anti"))
    payers = flows.where("paid > 0").select("year", "counterparty", F.col("company").alias("from_company"), "paid")
    receivers = flows.where("received > 0").select("year", "counterparty", F.col("company").alias("to_company"), "received")
    passed = F.least("paid", "received")
    total = lambda c, name: F.sum(c).cast(SUM_TYPE).alias(name)
    return (payers.join(receivers, ["year", "counterparty"]).where("from_company <> to_company")
            .groupBy("year", "from_company", "to_company").agg(
                F.count(F.lit(1)).alias("n_counterparties"), total("paid", "paid"), total("received", "received"),
                total(passed, "passed_at_most"),
                F.min(F.struct((-passed).alias("order"), "counterparty"))["counterparty"].alias("top_counterparty")))


SHARED_COUNTERPARTY_FLOWS_SQL = f"""WITH {OWN_CTE},
f AS (
  SELECT company, year(txn_date)::INT AS year, {blank_null_sql('counterparty')} AS name,
         sum(coalesce(inflow, 0)) AS received, sum(coalesce(outflow, 0)) AS paid
  FROM l GROUP BY ALL),
g AS (SELECT * FROM f WHERE name IS NOT NULL AND name NOT IN (SELECT name FROM names)),
p AS (
  SELECT a.year, a.company AS from_company, b.company AS to_company, a.name, a.paid, b.received,
         least(a.paid, b.received) AS passed
  FROM g a JOIN g b ON a.year = b.year AND a.name = b.name AND a.company <> b.company
  WHERE a.paid > 0 AND b.received > 0)
SELECT year, from_company, to_company, count(*) AS n_counterparties, sum(paid) AS paid, sum(received) AS received,
       sum(passed) AS passed_at_most, first(name ORDER BY passed DESC, name) AS top_counterparty
FROM p GROUP BY ALL
"""
