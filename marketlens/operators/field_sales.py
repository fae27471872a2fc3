"""Sales that field visits brought in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.exprs import MONEY
from marketlens.sources.tables import tables


def orders_from_visits(spark: SparkSession, source, days: int = 7) -> DataFrame:
    """Submitted orders with the visit each is credited to: one that recorded it, else the buyer's last one within ``days`` days.

    Each buyer's order days look up the visits of the days before them by equal
    keys, once however many orders a day has.
    """
    t = tables(spark, source)
    made = t.visit.where(F.col("status").isin("Completed", "Checked In"))
    visit = F.struct("visit_date", F.col("name").alias("visit"), "sales_person")
    latest_first = F.struct(-F.unix_date("visit_date"), F.col("name"))
    orders = t.sales_order.where(F.col("docstatus") == 1).select("name", "customer", "transaction_date", "grand_total")
    recorded = made.where("sales_order IS NOT NULL").groupBy(F.col("sales_order").alias("name")).agg(F.min_by(visit, latest_first).alias("recorded"))
    per_day = made.groupBy("customer", "visit_date").agg(F.min_by(visit, "name").alias("inferred"))
    looked_up = F.explode(F.sequence(F.date_sub("transaction_date", days), "transaction_date")).alias("visit_date")
    recent = orders.select("customer", "transaction_date").distinct().select("customer", "transaction_date", looked_up).join(per_day, ["customer", "visit_date"])
    recent = recent.groupBy("customer", "transaction_date").agg(F.max_by("inferred", "visit_date").alias("inferred"))
    credited = orders.join(recorded, "name", "left").join(recent, ["customer", "transaction_date"], "left").withColumn("by", F.coalesce("recorded", "inferred"))
    return credited.where("by IS NOT NULL").select(
        F.col("name").alias("sales_order"), "by.visit", "by.sales_person", F.when(F.col("recorded").isNotNull(), "recorded").otherwise("inferred").alias("link"),
        F.datediff("transaction_date", "by.visit_date").alias("days_after"), F.col("grand_total").cast(MONEY).alias("grand_total"),
    )


ORDERS_FROM_VISITS_SQL = """
WITH v AS (SELECT * FROM visit WHERE status IN ('Completed', 'Checked In')),
c AS (
  SELECT o.name, v.name AS visit, v.sales_person, v.sales_order IS NOT DISTINCT FROM o.name AS recorded, o.transaction_date - v.visit_date AS days_after, o.grand_total
  FROM sales_order o JOIN v ON v.sales_order = o.name OR v.customer = o.customer AND o.transaction_date - v.visit_date BETWEEN 0 AND 7
  WHERE o.docstatus = 1
)
SELECT name AS sales_order, visit, sales_person, CASE WHEN recorded THEN 'recorded' ELSE 'inferred' END AS link, days_after::INTEGER AS days_after, grand_total
FROM c QUALIFY row_number() OVER (PARTITION BY name ORDER BY recorded DESC, days_after, visit) = 1
"""
