"""Dispatching submitted delivery notes: courier bookings, notices to buyers, and warnings where no courier can come."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.exprs import blank_as_null, is_blank
from marketlens.operators.fulfilment import preferred_couriers
from marketlens.sources.store import append_if_absent, new_run_dir, path_exists, stage
from marketlens.sources.tables import Tables, child_fields, tables


def territory_couriers(t: Tables) -> DataFrame:
    """``territory`` and the ``courier_partner`` that deliveries there go to, from the fixed list of couriers."""
    couriers = t.setup_record.where(F.col("kind") == "Courier Partner")
    coverage = couriers.select(F.col("name").alias("courier"), child_fields("coverage", ["territory", "is_primary"]))
    return preferred_couriers(couriers, coverage)


def dispatch_outcomes(t: Tables, notes: DataFrame, booked: DataFrame | None = None) -> DataFrame:
    """What becomes of each submitted note. ``booked`` names notes that earlier runs have booked (``delivery_note``)."""
    homes = t.trade_party.select(F.col("name").alias("customer"), blank_as_null("territory").alias("home"))
    named = F.filter(F.array_sort(F.arrays_zip(F.col("items.idx").alias("idx"), F.col("items.sales_order").alias("sales_order"))), lambda x: ~is_blank(x["sales_order"]))
    rows = notes.where(F.col("docstatus") == 1).select(
        F.col("name").alias("delivery_note"), "customer", blank_as_null("territory").alias("own"), (F.size("bookings") > 0).alias("has_booking"),
        F.try_element_at(named, F.lit(1))["sales_order"].alias("sales_order"), F.lower(blank_as_null(F.trim("contact_email"))).alias("recipient"),
    )
    if booked is not None:
        rows = rows.join(booked.select("delivery_note", F.lit(True).alias("was_booked")), "delivery_note", "left")
        rows = rows.withColumn("has_booking", F.col("has_booking") | F.col("was_booked").isNotNull())
    placed = rows.join(homes, "customer", "left").withColumn("territory", F.coalesce("own", "home")).join(territory_couriers(t), "territory", "left")
    outcome = F.when(F.col("has_booking"), "already booked").when(F.col("courier_partner").isNotNull(), "booked").otherwise("no courier")
    courier = F.when(~F.col("has_booking"), F.col("courier_partner"))
    return placed.select("delivery_note", "territory", outcome.alias("outcome"), courier.alias("courier_partner"), "sales_order", "recipient")


def dispatch_deliveries(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Book a courier for each unbooked note, and return what became of every submitted note.

    Under ``out_dir``, a fresh run folder by default, ``bookings``,
    ``notifications`` and ``warnings`` hold one row per note, ever. Each is
    filled with the notes it lacks, whatever the others hold, so a run that
    stopped between two writes is completed by the next.
    """
    t = tables(spark, source)
    out_dir = out_dir or new_run_dir(spark, "dispatch_deliveries")
    booked = spark.read.parquet(f"{out_dir}/bookings") if path_exists(spark, f"{out_dir}/bookings") else None
    notes = stage(spark, dispatch_outcomes(t, t.delivery_note, booked), f"{out_dir}/_outcomes")
    bookings = notes.where("outcome = 'booked'").select("delivery_note", "sales_order", "courier_partner", F.lit("Booked").alias("status"))
    notices = notes.where("recipient IS NOT NULL").select("delivery_note", "recipient", F.concat(F.lit("Your delivery "), F.col("delivery_note"), F.lit(" is on its way")).alias("subject"))
    warnings = notes.where("outcome = 'no courier'").select("delivery_note", "territory", F.lit("no active courier covers the territory").alias("warning"))
    for rows, name in ((bookings, "bookings"), (notices, "notifications"), (warnings, "warnings")):
        append_if_absent(spark, rows, f"{out_dir}/{name}", ["delivery_note"])
    return notes


DISPATCH_DELIVERIES_SQL = """
WITH c AS (
  SELECT v.territory, s.name, row_number() OVER (PARTITION BY v.territory ORDER BY coalesce(v.is_primary, false) DESC, coalesce(s.base_rate, 0), s.name) AS k
  FROM setup_record s, unnest(s.coverage) AS u(v) WHERE s.kind = 'Courier Partner' AND s.is_active
),
n AS (
  SELECT d.*, coalesce(CASE WHEN trim(d.territory) <> '' THEN d.territory END, CASE WHEN trim(p.territory) <> '' THEN p.territory END) AS place
  FROM delivery_note d LEFT JOIN trade_party p ON p.name = d.customer WHERE d.docstatus = 1
)
SELECT n.name AS delivery_note, n.place AS territory,
       CASE WHEN len(n.bookings) > 0 THEN 'already booked' WHEN c.name IS NOT NULL THEN 'booked' ELSE 'no courier' END AS outcome,
       CASE WHEN len(n.bookings) = 0 THEN c.name END AS courier_partner,
       (SELECT arg_min(x.sales_order, x.idx) FROM (SELECT unnest(n.items) AS x) WHERE trim(x.sales_order) <> '') AS sales_order,
       CASE WHEN trim(n.contact_email) <> '' THEN lower(trim(n.contact_email)) END AS recipient
FROM n LEFT JOIN c ON c.territory = n.place AND c.k = 1
"""
