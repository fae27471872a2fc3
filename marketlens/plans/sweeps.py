"""Scheduled jobs: the daily sweep, the monthly buyer health snapshot and dated report extracts.

Each job writes new snapshot folders and never overwrites a path it reads;
results are read back from what was written, which also cuts the lineage.
Report extracts rewrite their own date partition on a rerun (dynamic partition
overwrite) instead of appending to it.
"""

from __future__ import annotations

import calendar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import params
from marketlens.operators import dashboards, operations, reports
from marketlens.sources.store import new_run_dir, write_snapshot
from marketlens.sources.tables import tables


def daily_sweeps(spark: SparkSession, source, as_of=params.AS_OF, now=params.NOW, out_dir: str | None = None) -> DataFrame:
    """Mark the day's missed visits, recompute overdue days and escalate overdue tickets.

    Writes new visit, party and ticket snapshots under ``out_dir`` and returns
    one row per changed record: (sweep, record, new_value).
    """
    t = tables(spark, source)
    out_dir = out_dir or new_run_dir(spark, "daily_sweeps")

    status = F.when(operations.missed(as_of), F.lit("Missed")).otherwise(F.col("status"))
    write_snapshot(t.visit.withColumn("status", status), f"{out_dir}/visit")
    parties = write_snapshot(operations.with_overdue_days(t, as_of), f"{out_dir}/trade_party")
    write_snapshot(operations.with_escalations(t.support_ticket, now), f"{out_dir}/support_ticket")

    def changes(sweep: str, rows: DataFrame, value: Column) -> DataFrame:
        return rows.select(F.lit(sweep).alias("sweep"), F.col("name").alias("record"), value.alias("new_value"))

    overdue = parties.where(F.col("payment_overdue_days") != 0)
    return (
        changes("missed_visit", operations.missed_visits_df(t.visit, as_of), F.lit("Missed"))
        .unionByName(changes("overdue", overdue, F.col("payment_overdue_days").cast("string")))
        .unionByName(changes("escalation", operations.escalations_df(t.support_ticket, now), F.lit("Escalated")))
    )


DAILY_SWEEPS_SQL = f"""
SELECT 'missed_visit' AS sweep, name AS record, 'Missed' AS new_value FROM ({operations.MARK_MISSED_VISITS_SQL})
UNION ALL
SELECT 'overdue', party, payment_overdue_days::VARCHAR FROM ({operations.OVERDUE_DAYS_SQL}) WHERE payment_overdue_days <> 0
UNION ALL
SELECT 'escalation', name, 'Escalated' FROM ({operations.ESCALATE_TICKETS_SQL})
"""


OPEN_TICKET_STATES = ("Open", "In Progress", "Escalated")


def buyer_health(spark: SparkSession, source, as_of=params.AS_OF) -> DataFrame:
    t = tables(spark, source)
    active = operations.activate_parties_df(t).select(
        F.col("party").alias("name"), F.col("status").alias("_status"), "first_order_date"
    )
    totals = dashboards.buyer_totals(t).withColumnRenamed("customer", "name")
    overdue = operations.overdue_days_df(t, as_of).withColumnRenamed("party", "name")
    scores = operations.trust_scores_df(t).select(F.col("customer").alias("name"), "trust_score")
    tickets = t.support_ticket.where(F.col("workflow_state").isin(*OPEN_TICKET_STATES)).groupBy(
        F.col("customer").alias("name")
    ).agg(F.count(F.lit(1)).alias("open_tickets"))
    return (
        t.trade_party.select("name")
        .join(active, "name", "left")
        .join(totals, "name", "left")
        .join(overdue, "name", "left")
        .join(scores, "name", "left")
        .join(tickets, "name", "left")
        .select(
            F.col("name").alias("party"),
            F.coalesce("_status", F.lit("Registered")).alias("status"),
            "first_order_date",
            "order_count",
            "spend",
            "outstanding",
            "payment_overdue_days",
            "trust_score",
            F.coalesce("open_tickets", F.lit(0)).cast("bigint").alias("open_tickets"),
        )
    )


def buyer_health_snapshot(
    spark: SparkSession, source, as_of=params.AS_OF, now=params.NOW, out_dir: str | None = None
) -> DataFrame:
    """Monthly per-buyer health table (lifecycle, spend, overdue days, trust score, open tickets), partitioned by as_of."""
    out_dir = out_dir or new_run_dir(spark, "buyer_health_snapshot")
    snap = buyer_health(spark, source, as_of).withColumn("as_of", F.lit(as_of))
    (
        snap.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("as_of").parquet(out_dir)
    )
    return spark.read.parquet(out_dir).where(F.col("as_of") == F.lit(as_of)).drop("as_of")


def _health_sql() -> str:
    from marketlens.operators.dashboards import BUYER_TOTALS_CTE_SQL

    return f"""
WITH {BUYER_TOTALS_CTE_SQL}, {operations.TRUST_SCORES_CTE},
od AS ({operations.OVERDUE_DAYS_SQL})
SELECT p.name AS party, CASE WHEN pr.party IS NOT NULL THEN 'Productive' ELSE 'Registered' END AS status,
       pr.first_order_date, bt.order_count, bt.spend, bt.outstanding, od.payment_overdue_days, s.trust_score,
       (SELECT count(*) FROM support_ticket k WHERE k.customer = p.name
          AND k.workflow_state IN ('Open', 'In Progress', 'Escalated'))::BIGINT AS open_tickets
FROM trade_party p
LEFT JOIN prod pr ON pr.party = p.name
LEFT JOIN bt ON bt.customer = p.name
LEFT JOIN od ON od.party = p.name
LEFT JOIN scores s ON s.customer = p.name
"""


BUYER_HEALTH_SNAPSHOT_SQL = _health_sql()


def due_reports(as_of) -> list[tuple[str, int | None]]:
    """(report, look-back months) due on ``as_of``: daily, Mondays, first of the month."""
    due = [("gmv_commission_summary", 1)]
    if as_of.weekday() == 0:
        due += [("top_customers", 3), ("territory_performance", 1)]
    if as_of.day == 1:
        due += [("party_profitability", 3), ("referral_leaderboard", None)]
    return due


REPORTS = {
    "gmv_commission_summary": reports.gmv_commission_summary,
    "top_customers": reports.top_customers,
    "territory_performance": reports.territory_performance,
    "party_profitability": reports.party_profitability,
    "referral_leaderboard": reports.referral_leaderboard,
}


def _months_back(as_of, months: int):
    y, m = divmod(as_of.year * 12 + as_of.month - 1 - months, 12)
    day = min(as_of.day, calendar.monthrange(y, m + 1)[1])
    return as_of.replace(year=y, month=m + 1, day=day)


def report_extracts(spark: SparkSession, source, as_of=params.AS_OF, out_dir: str | None = None) -> DataFrame:
    """Export the reports due on ``as_of`` under ``<out_dir>/<report>/as_of=<date>``.

    Each runs with its default look-back ending at ``as_of``. A rerun rewrites
    the same date partition. Returns (report, as_of, row_count) per report.
    """
    out_dir = out_dir or new_run_dir(spark, "report_extracts")
    counts = []
    for name, months in due_reports(as_of):
        query = REPORTS[name]
        if months is None:
            rows = query(spark, source)
        else:
            rows = query(spark, source, from_date=_months_back(as_of, months), to_date=as_of)
        path = f"{out_dir}/{name}"
        (
            rows.withColumn("as_of", F.lit(as_of))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("as_of")
            .parquet(path)
        )
        written = spark.read.parquet(path).where(F.col("as_of") == F.lit(as_of))
        counts.append(
            written.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("report"), F.lit(as_of).alias("as_of"), "row_count"
            )
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


REPORT_EXTRACTS_SQL = """
SELECT 'gmv_commission_summary' AS report, DATE '2025-12-31' AS as_of, count(*)::BIGINT AS row_count
FROM (SELECT company FROM sales_invoice
      WHERE docstatus = 1 AND posting_date >= DATE '2025-11-30' AND posting_date <= DATE '2025-12-31' GROUP BY company)
"""
