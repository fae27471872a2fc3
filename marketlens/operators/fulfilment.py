"""Courier dispatch and courier performance.

Couriers cover territories (a primary flag per territory). The preferred
courier of a territory is computed once per territory, over the couriers and
their coverage, and delivery notes then look it up with an equi-join on
territory, so the number of notes never multiplies the courier choice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import params
from marketlens.functions.exprs import QTY, blank_as_null, half_even_ratio, in_date_range
from marketlens.functions.sqltext import half_even_div
from marketlens.sources.store import new_run_dir, write_once
from marketlens.sources.tables import Tables, child_fields, tables

BOOKING_COLUMNS = ["delivery_note", "sales_order", "customer", "territory", "courier_partner", "status", "warning", "booked_on"]


def preferred_couriers(couriers: DataFrame, coverage: DataFrame) -> DataFrame:
    """Per territory, the active covering courier: primary coverage first, then lowest base rate (NULL as 0), then name.

    ``couriers`` has name, is_active and base_rate; ``coverage`` has courier,
    territory and is_primary.
    """
    active = couriers.where(F.coalesce(F.col("is_active"), F.lit(False))).select(
        F.col("name").alias("courier"), F.coalesce(F.col("base_rate"), F.lit(0)).alias("rate")
    )
    cands = coverage.join(active, "courier", "inner")
    rank = F.struct(F.when(F.coalesce(F.col("is_primary"), F.lit(False)), 0).otherwise(1), F.col("rate"), F.col("courier"))
    return cands.groupBy("territory").agg(F.min_by("courier", rank).alias("courier_partner"))


def assign_couriers_df(notes: DataFrame, parties: DataFrame, preferred: DataFrame, booked: DataFrame | None = None) -> DataFrame:
    """Books each unbooked submitted delivery note with its territory's preferred courier.

    ``notes`` has name, customer, territory, posting_date, docstatus and items
    (idx, against_sales_order). The territory is the note's, else the
    customer's; the booking links the first line's sales order. Notes with no
    covering courier get a warning instead of a booking.
    """
    todo = notes.where(F.col("docstatus") == 1)
    if booked is not None:
        todo = todo.join(booked.select(F.col("delivery_note").alias("name")), "name", "left_anti")
    cust = parties.select(F.col("name").alias("customer"), blank_as_null("territory").alias("customer_territory"))
    first_order = F.filter(F.sort_array(F.col("items")), lambda x: blank_as_null(x["against_sales_order"]).isNotNull())
    placed = todo.join(cust, "customer", "left").select(
        F.col("name").alias("delivery_note"),
        F.element_at(first_order, 1)["against_sales_order"].alias("sales_order"),
        "customer",
        F.coalesce(blank_as_null("territory"), F.col("customer_territory")).alias("territory"),
        F.col("posting_date").alias("booked_on"),
    )
    out = placed.join(preferred, "territory", "left")
    return out.select(
        "delivery_note", "sales_order", "customer", "territory", "courier_partner",
        F.when(F.col("courier_partner").isNotNull(), F.lit("Booked")).alias("status"),
        F.when(F.col("courier_partner").isNull(), F.lit("no active courier covers the territory")).alias("warning"),
        "booked_on",
    )


def courier_performance_df(bookings: DataFrame, from_date=None, to_date=None, courier_partner=None) -> DataFrame:
    """Per courier over a booking-date range: bookings, delivered, failed, returned and delivered share of all bookings."""
    b = bookings.where(F.col("courier_partner").isNotNull() & in_date_range("booked_on", from_date, to_date))
    if courier_partner is not None:
        b = b.where(F.col("courier_partner") == courier_partner)
    return outcomes_by_courier(b).orderBy(F.desc("delivered_pct"), "courier_partner")


def outcomes_by_courier(bookings: DataFrame) -> DataFrame:
    agg = bookings.groupBy("courier_partner").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(F.col("status") == "Delivered").alias("delivered"),
        F.count_if(F.col("status") == "Failed").alias("failed"),
        F.count_if(F.col("status") == "Returned").alias("returned"),
    )
    return agg.select(
        "courier_partner", "bookings", "delivered", "failed", "returned",
        half_even_ratio("delivered", "bookings", 1, times=100).cast("decimal(5,1)").alias("delivered_pct"),
    )


def assign_couriers(spark: SparkSession, notes: DataFrame, parties: DataFrame, couriers: DataFrame, coverage: DataFrame,
                    booked: DataFrame | None = None) -> DataFrame:
    return assign_couriers_df(notes, parties, preferred_couriers(couriers, coverage), booked)


def note_bookings(t: Tables) -> DataFrame:
    """The courier bookings of all delivery notes."""
    return t.delivery_note.select(F.col("name").alias("delivery_note"), child_fields("bookings", ["courier_partner", "status", "booked_on", "cost"]))


def courier_performance(spark: SparkSession, source, from_date=None, to_date=None, courier_partner=None) -> DataFrame:
    """Per courier partner, the bookings of a date range and what became of them."""
    return courier_performance_df(note_bookings(tables(spark, source)), from_date, to_date, courier_partner)


def courier_outcomes(spark: SparkSession, source) -> DataFrame:
    """Like ``courier_performance`` over all dates, with the bookings that name no courier as a row of their own."""
    return outcomes_by_courier(note_bookings(tables(spark, source)))


COURIER_PERFORMANCE_SQL = """
WITH b AS (SELECT b.* FROM delivery_note d, unnest(d.bookings) AS u(b) WHERE b.courier_partner IS NOT NULL)
SELECT courier_partner, count(*)::BIGINT AS bookings, count(*) FILTER (status = 'Delivered') AS delivered,
       count(*) FILTER (status = 'Failed') AS failed, count(*) FILTER (status = 'Returned') AS returned,
       round_even(100.0 * count(*) FILTER (status = 'Delivered') / count(*), 1)::DECIMAL(5,1) AS delivered_pct
FROM b GROUP BY 1
"""


def delivered_items(t: Tables) -> DataFrame:
    """``delivered``, the accepted quantity of submitted delivery notes, per ``sales_order`` and ``item_code``."""
    notes = t.delivery_note.where(F.col("docstatus") == 1).select(child_fields("items", ["sales_order", "item_code", "qty", "rejected_qty"]))
    accepted = F.coalesce("qty", F.lit(0)) - F.coalesce("rejected_qty", F.lit(0))
    return notes.groupBy("sales_order", "item_code").agg(F.sum(accepted).alias("delivered"))


def delivery_backlog(spark: SparkSession, source, as_of=params.AS_OF) -> DataFrame:
    """Goods ordered but not yet delivered, per open order and item, with the days they are late at ``as_of``."""
    t = tables(spark, source)
    orders = t.sales_order.where((F.col("docstatus") == 1) & ~F.col("status").isin("Closed", "Completed"))
    late = F.greatest(F.coalesce(F.datediff(F.lit(as_of), "delivery_date"), F.lit(0)), F.lit(0))
    lines = orders.select(F.col("name").alias("sales_order"), "customer", late.alias("days_late"), child_fields("items", ["item_code", "qty"]))
    ordered = lines.where("item_code IS NOT NULL").groupBy("sales_order", "item_code", "customer", "days_late").agg(F.sum(F.coalesce("qty", F.lit(0))).alias("ordered"))
    rows = ordered.join(delivered_items(t), ["sales_order", "item_code"], "left").withColumn("delivered", F.coalesce("delivered", F.lit(0)))
    remaining = F.col("ordered") - F.col("delivered")
    return rows.where(remaining > 0).select(
        "sales_order", "item_code", "customer", F.col("ordered").cast(QTY).alias("ordered"), F.col("delivered").cast(QTY).alias("delivered"),
        remaining.cast(QTY).alias("remaining"), "days_late",
    )


DELIVERY_BACKLOG_SQL = """
WITH o AS (
  SELECT s.name, x.item_code, any_value(s.customer) AS customer, sum(coalesce(x.qty, 0)) AS ordered, any_value(s.delivery_date) AS due
  FROM sales_order s, unnest(s.items) AS u(x)
  WHERE s.docstatus = 1 AND s.status NOT IN ('Closed', 'Completed') AND x.item_code IS NOT NULL GROUP BY 1, 2
),
d AS (
  SELECT x.sales_order, x.item_code, sum(coalesce(x.qty, 0) - coalesce(x.rejected_qty, 0)) AS delivered
  FROM delivery_note n, unnest(n.items) AS u(x) WHERE n.docstatus = 1 GROUP BY 1, 2
)
SELECT o.name AS sales_order, o.item_code, o.customer, o.ordered::DECIMAL(18,3) AS ordered, coalesce(d.delivered, 0)::DECIMAL(18,3) AS delivered,
       (o.ordered - coalesce(d.delivered, 0))::DECIMAL(18,3) AS remaining, greatest(coalesce(DATE '2025-12-31' - o.due, 0), 0)::INTEGER AS days_late
FROM o LEFT JOIN d ON d.sales_order = o.name AND d.item_code = o.item_code WHERE o.ordered > coalesce(d.delivered, 0)
"""


def refresh_order_statuses(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """What share of each submitted order is delivered and invoiced, and the status that follows.

    Orders that people put on hold or closed are left alone. All orders are
    written with their new status to ``sales_order.parquet`` under ``out_dir``,
    a fresh run folder by default.
    """
    t = tables(spark, source)
    out_dir = out_dir or new_run_dir(spark, "refresh_order_statuses")
    orders = t.sales_order.where((F.col("docstatus") == 1) & ~F.coalesce("status", F.lit("")).isin("On Hold", "Closed"))
    between = lambda value, most: F.greatest(F.least(F.coalesce(value, F.lit(0)), most), F.lit(0))
    total = lambda c: F.sum(F.coalesce(c, F.lit(0)))
    # Quantities are summed per item, amounts per order, in one pass over the lines.
    lines = orders.select(F.col("name").alias("sales_order"), child_fields("items", ["item_code", "qty", "amount"]))
    items = lines.groupBy("sales_order", blank_as_null("item_code").alias("item_code")).agg(total("qty").alias("ordered"), total("amount").alias("amount"))
    counted = F.col("item_code").isNotNull() & (F.col("ordered") > 0)
    sums = items.join(delivered_items(t), ["sales_order", "item_code"], "left").groupBy("sales_order").agg(
        F.sum(F.when(counted, F.col("ordered"))).alias("ordered"), F.sum(F.when(counted, between("delivered", F.col("ordered")))).alias("delivered"), F.sum("amount").alias("total")
    )
    billed = t.sales_invoice.where(F.col("docstatus") == 1).select(child_fields("items", ["sales_order", "amount"])).groupBy("sales_order").agg(total("amount").alias("invoiced"))
    rows = orders.select(F.col("name").alias("sales_order"), F.col("status").alias("old_status")).join(sums, "sales_order", "left").join(billed, "sales_order", "left")
    rows = rows.withColumn("invoiced", between("invoiced", F.col("total")))
    share = lambda part, whole: F.when(F.col(whole) > 0, half_even_ratio(part, whole, 1, times=100)).otherwise(100).cast("decimal(5,1)")
    full = lambda part, whole: ~F.coalesce(F.col(whole) > 0, F.lit(False)) | (F.col(part) == F.col(whole))
    delivered, invoiced = full("delivered", "ordered"), full("invoiced", "total")
    status = F.when(delivered & invoiced, "Completed").when(delivered, "To Bill").when(invoiced, "To Deliver").otherwise("To Deliver and Bill")
    result = write_once(
        rows.select("sales_order", share("delivered", "ordered").alias("delivered_pct"), share("invoiced", "total").alias("invoiced_pct"), "old_status", status.alias("new_status")),
        f"{out_dir}/order_progress",
    )
    renewed = t.sales_order.join(result.select(F.col("sales_order").alias("name"), "new_status"), "name", "left")
    write_once(renewed.withColumn("status", F.coalesce("new_status", "status")).select(*t.sales_order.columns), f"{out_dir}/sales_order.parquet")
    return result


REFRESH_ORDER_STATUSES_SQL = f"""
WITH o AS (SELECT * FROM sales_order WHERE docstatus = 1 AND status NOT IN ('On Hold', 'Closed')),
d AS (
  SELECT x.sales_order, x.item_code, sum(coalesce(x.qty, 0) - coalesce(x.rejected_qty, 0)) AS delivered
  FROM delivery_note n, unnest(n.items) AS u(x) WHERE n.docstatus = 1 GROUP BY 1, 2
),
q AS (SELECT o.name, x.item_code, sum(coalesce(x.qty, 0)) AS ordered FROM o, unnest(o.items) AS u(x) WHERE trim(x.item_code) <> '' GROUP BY 1, 2 HAVING ordered > 0),
g AS (
  SELECT q.name, sum(ordered) AS ordered, sum(greatest(least(coalesce(delivered, 0), ordered), 0)) AS delivered
  FROM q LEFT JOIN d ON d.sales_order = q.name AND d.item_code = q.item_code GROUP BY 1
),
a AS (SELECT o.name, sum(coalesce(x.amount, 0)) AS total FROM o, unnest(o.items) AS u(x) GROUP BY 1),
b AS (SELECT x.sales_order AS name, sum(coalesce(x.amount, 0)) AS invoiced FROM sales_invoice i, unnest(i.items) AS u(x) WHERE i.docstatus = 1 GROUP BY 1),
r AS (
  SELECT o.name, o.status, coalesce(g.ordered, 0) AS ordered, coalesce(g.delivered, 0) AS delivered, greatest(coalesce(a.total, 0), 0) AS total,
         greatest(least(coalesce(b.invoiced, 0), coalesce(a.total, 0)), 0) AS invoiced
  FROM o LEFT JOIN g USING (name) LEFT JOIN a USING (name) LEFT JOIN b USING (name)
)
SELECT name AS sales_order, (CASE WHEN ordered > 0 THEN {half_even_div('100 * delivered', 3, 'ordered', 3, 1)} ELSE 100 END)::DECIMAL(5,1) AS delivered_pct,
       (CASE WHEN total > 0 THEN {half_even_div('100 * invoiced', 2, 'total', 2, 1)} ELSE 100 END)::DECIMAL(5,1) AS invoiced_pct, status AS old_status,
       CASE WHEN delivered = ordered THEN CASE WHEN invoiced = total THEN 'Completed' ELSE 'To Bill' END WHEN invoiced = total THEN 'To Deliver' ELSE 'To Deliver and Bill' END AS new_status
FROM r
"""
