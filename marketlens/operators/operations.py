"""Periodic sweeps over whole tables: lifecycle, overdue days, tickets, visits, trust scores.

Each sweep is a set-oriented job over all parties, tickets or visits at once,
with the run date (``as_of``) and sweep time (``now``) as parameters. Per-party
facts are aggregated once per table and joined to the party master, instead of
issuing per-party lookups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import params
from marketlens.functions.exprs import not_blank, ntz_literal
from marketlens.sources.tables import Tables, tables

OPEN_STATES = ("Open", "In Progress")


def activate_parties_df(t: Tables) -> DataFrame:
    orders = t.sales_order.where(F.col("docstatus") == 1)
    return orders.groupBy(F.col("customer").alias("party")).agg(
        F.min("transaction_date").alias("first_order_date")
    ).select(
        "party",
        F.lit("Customer").alias("party_type"),
        "first_order_date",
        F.lit("Productive").alias("status"),
    )


def activate_parties(spark: SparkSession, source) -> DataFrame:
    """Buyers turn Productive on their first submitted order, dated by that order.

    The first order date is the order's own transaction date, so replays are
    stable. Suppliers turn productive on purchase orders, which are not part of
    these tables.
    """
    return activate_parties_df(tables(spark, source))


ACTIVATE_PARTIES_SQL = """
SELECT customer AS party, 'Customer' AS party_type, min(transaction_date) AS first_order_date, 'Productive' AS status
FROM sales_order WHERE docstatus = 1 GROUP BY customer
"""


def trust_scores_df(t: Tables, invoice_weight=2, on_time_weight=200, ticket_penalty=5, ticket_cap=20, count_cap=50) -> DataFrame:
    """Trust score per productive buyer with at least one submitted invoice.

    score = 0.4 x min(n, 50) + 40 x on_time / n - min(5 x tickets, 20), rounded
    half-even to an integer and clamped to 0..100. It is evaluated exactly as
    (2 x min(n, 50) x n + 200 x on_time - 5 x min(5 x tickets, 20) x n) / (5 x n),
    which is the same value scaled to integers. The weights are parameters in
    that scaled form. An invoice is on time when it has nothing outstanding and
    was settled no later than its due date (a NULL on either side fails).
    """
    productive = activate_parties_df(t).select(F.col("party").alias("customer"))
    inv = t.sales_invoice.where(F.col("docstatus") == 1)
    on_time = (F.col("outstanding_amount") == 0) & (F.col("due_date") >= F.to_date(F.col("modified")))
    counts = inv.groupBy("customer").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count_if(F.coalesce(on_time, F.lit(False))).alias("on_time"),
    )
    tickets = t.support_ticket.groupBy("customer").agg(F.count(F.lit(1)).alias("tickets"))
    base = (
        counts.join(productive, "customer", "left_semi")
        .join(tickets, "customer", "left")
        .withColumn("tickets", F.coalesce("tickets", F.lit(0)).cast("bigint"))
    )
    n = F.col("invoices")
    m = F.least(n, F.lit(count_cap))
    penalty = F.least(F.col("tickets") * ticket_penalty, F.lit(ticket_cap))
    numer = (F.lit(invoice_weight) * m * n + F.lit(on_time_weight) * F.col("on_time") - F.lit(5) * penalty * n)
    score = F.bround(numer.cast("decimal(38,18)") / (F.lit(5) * n).cast("decimal(20,0)"), 0)
    clamped = F.greatest(F.lit(0), F.least(F.lit(100), score.cast("int")))
    return base.select(
        "customer",
        F.col("invoices").cast("bigint").alias("invoices"),
        F.col("on_time").cast("bigint").alias("on_time"),
        "tickets",
        clamped.cast("int").alias("trust_score"),
    )


def trust_scores(spark: SparkSession, source, snapshot: str | None = None) -> DataFrame:
    """Monthly trust scores for productive buyers, written onto a new party snapshot (``snapshot`` or a fresh folder)."""
    from marketlens.sources.store import new_run_dir, stage, write_snapshot

    t = tables(spark, source)
    snapshot = snapshot or new_run_dir(spark, "trust_scores")
    scores = stage(spark, trust_scores_df(t), f"{snapshot}__scores")
    parties = t.trade_party.join(
        scores.select(F.col("customer").alias("name"), "trust_score"), "name", "left"
    )
    write_snapshot(parties, snapshot)
    return scores


TRUST_SCORES_CTE_SQL = f"""
prod AS ({ACTIVATE_PARTIES_SQL}),
cnt AS (
  SELECT customer, count(*) AS invoices,
         count(*) FILTER (WHERE coalesce(outstanding_amount = 0 AND due_date >= CAST(modified AS DATE), false)) AS on_time
  FROM sales_invoice WHERE docstatus = 1 GROUP BY customer
),
tk AS (SELECT customer, count(*) AS tickets FROM support_ticket GROUP BY customer),
base AS (
  SELECT c.customer, c.invoices, c.on_time, coalesce(tk.tickets, 0) AS tickets
  FROM cnt c LEFT JOIN tk USING (customer)
  WHERE c.customer IN (SELECT party FROM prod)
),
scores AS (
  SELECT customer, invoices::BIGINT AS invoices, on_time::BIGINT AS on_time, tickets::BIGINT AS tickets,
         greatest(0, least(100, CAST(
           {{score}} AS INTEGER)))::INTEGER AS trust_score
  FROM base
)
"""


def _trust_score_sql() -> str:
    from marketlens.functions.sqltext import half_even_div

    numer = "(2 * least(invoices, 50) * invoices + 200 * on_time - 5 * least(5 * tickets, 20) * invoices)"
    return TRUST_SCORES_CTE_SQL.replace("{score}", half_even_div(numer, 0, "5 * invoices", 0, 0))


TRUST_SCORES_CTE = _trust_score_sql()

TRUST_SCORES_SQL = f"""
WITH {TRUST_SCORES_CTE}
SELECT * FROM scores
"""


def with_overdue_days(t: Tables, as_of=params.AS_OF) -> DataFrame:
    """Every party row with ``payment_overdue_days``, in place of an earlier value."""
    inv = t.sales_invoice.where(
        (F.col("docstatus") == 1)
        & (F.col("outstanding_amount") > 0)
        & F.col("due_date").isNotNull()
        & (F.col("due_date") < F.lit(as_of))
    )
    oldest = inv.groupBy(F.col("customer").alias("name")).agg(F.min("due_date").alias("_oldest_due"))
    days = F.coalesce(F.datediff(F.lit(as_of), F.col("_oldest_due")), F.lit(0)).cast("int")
    return t.trade_party.join(oldest, "name", "left").withColumn("payment_overdue_days", days).drop("_oldest_due")


def overdue_days_df(t: Tables, as_of=params.AS_OF) -> DataFrame:
    return with_overdue_days(t, as_of).select(F.col("name").alias("party"), "payment_overdue_days")


def overdue_days(spark: SparkSession, source, as_of=params.AS_OF) -> DataFrame:
    """Per party: days since the oldest past-due unpaid submitted invoice, else 0."""
    return overdue_days_df(tables(spark, source), as_of)


OVERDUE_DAYS_SQL = """
SELECT p.name AS party,
       coalesce(CAST(DATE '2025-12-31' - (SELECT min(due_date) FROM sales_invoice i
                 WHERE i.customer = p.name AND i.docstatus = 1 AND i.outstanding_amount > 0
                   AND i.due_date IS NOT NULL AND i.due_date < DATE '2025-12-31') AS INTEGER), 0)::INTEGER AS payment_overdue_days
FROM trade_party p
"""


def ticket_sla_df(t: Tables, now=params.NOW, default_user="Administrator", hours=params.TICKET_SLA_HOURS) -> DataFrame:
    raised_on = F.coalesce(F.col("raised_on"), ntz_literal(now))
    return t.support_ticket.select(
        "name",
        F.when(not_blank("raised_by"), F.col("raised_by")).otherwise(F.lit(default_user)).alias("raised_by"),
        raised_on.alias("raised_on"),
        (raised_on + F.make_dt_interval(hours=F.lit(hours))).alias("sla_due_on"),
    )


def ticket_sla(spark: SparkSession, source, now=params.NOW, default_user="Administrator") -> DataFrame:
    """Ticket defaults: raiser, raise time (else ``now``) and a due time 48 hours later."""
    return ticket_sla_df(tables(spark, source), now, default_user)


TICKET_SLA_SQL = """
SELECT name,
       CASE WHEN raised_by IS NOT NULL AND trim(raised_by) <> '' THEN raised_by ELSE 'Administrator' END AS raised_by,
       coalesce(raised_on, TIMESTAMP '2025-12-31 21:00:00') AS raised_on,
       coalesce(raised_on, TIMESTAMP '2025-12-31 21:00:00') + INTERVAL 48 HOUR AS sla_due_on
FROM support_ticket
"""


def sla_due(hours=params.TICKET_SLA_HOURS) -> Column:
    return F.col("raised_on") + F.make_dt_interval(hours=F.lit(hours))


def past_sla(now=params.NOW, hours=params.TICKET_SLA_HOURS) -> Column:
    """Whether a ticket is open or in progress and its deadline, counted from a stored raise time, is strictly before ``now``."""
    return F.col("workflow_state").isin(*OPEN_STATES) & F.col("raised_on").isNotNull() & (sla_due(hours) < ntz_literal(now))


def escalations_df(tickets: DataFrame, now=params.NOW, hours=params.TICKET_SLA_HOURS) -> DataFrame:
    """The tickets past their deadline, with that deadline."""
    return tickets.where(past_sla(now, hours)).select("name", sla_due(hours).alias("sla_due_on"))


def with_escalations(tickets: DataFrame, now=params.NOW) -> DataFrame:
    """All tickets, those past their deadline in state Escalated."""
    return tickets.withColumn("workflow_state", F.when(past_sla(now), F.lit("Escalated")).otherwise(F.col("workflow_state")))


def escalate_tickets(spark: SparkSession, source, now=params.NOW, snapshot: str | None = None) -> DataFrame:
    """Tickets past their deadline, moved straight to Escalated (Open ones included).

    The whole ticket table is written with the new states to ``snapshot`` (a
    fresh folder when omitted).
    """
    from marketlens.sources.store import new_run_dir, write_snapshot

    t = tables(spark, source)
    write_snapshot(with_escalations(t.support_ticket, now), snapshot or new_run_dir(spark, "ticket_snapshot"))
    return escalations_df(t.support_ticket, now)


ESCALATE_TICKETS_SQL = """
SELECT name, raised_on + INTERVAL 48 HOUR AS sla_due_on
FROM support_ticket
WHERE workflow_state IN ('Open', 'In Progress') AND raised_on IS NOT NULL
  AND raised_on + INTERVAL 48 HOUR < TIMESTAMP '2025-12-31 21:00:00'
"""


def missed(as_of=params.AS_OF) -> Column:
    return (F.col("status") == "Planned") & (F.col("visit_date") == F.lit(as_of))


def missed_visits_df(visits: DataFrame, as_of=params.AS_OF) -> DataFrame:
    return visits.where(missed(as_of)).select(
        "name", "sales_person", F.lit("Missed").alias("status")
    )


def mark_missed_visits(spark: SparkSession, source, as_of=params.AS_OF) -> DataFrame:
    """The day's still-planned visits become Missed; planned visits of other days are left alone."""
    return missed_visits_df(tables(spark, source).visit, as_of)


MARK_MISSED_VISITS_SQL = """
SELECT name, sales_person, 'Missed' AS status FROM visit
WHERE status = 'Planned' AND visit_date = DATE '2025-12-31'
"""


def party_updates_df(t: Tables, as_of=params.AS_OF) -> DataFrame:
    overdue = overdue_days_df(t, as_of).withColumnRenamed("party", "name")
    scores = trust_scores_df(t).select(F.col("customer").alias("name"), "trust_score")
    return overdue.join(scores, "name", "left").select("name", "payment_overdue_days", "trust_score")


def keyed_update(spark: SparkSession, source, as_of=params.AS_OF, snapshot: str | None = None) -> DataFrame:
    """Writes overdue days and trust scores back onto the party master, as a new snapshot.

    Parties without a score get NULL (their earlier score is not held in these
    tables); every other party column is copied unchanged. Returns one row per
    party with the two derived values.
    """
    from marketlens.sources.store import new_run_dir, write_snapshot

    t = tables(spark, source)
    updates = party_updates_df(t, as_of)
    snapshot = snapshot or new_run_dir(spark, "party_snapshot")
    updated = t.trade_party.join(updates, "name", "left")
    written = write_snapshot(updated, snapshot)
    return written.select("name", "payment_overdue_days", "trust_score")


KEYED_UPDATE_SQL = f"""
WITH {TRUST_SCORES_CTE},
od AS ({OVERDUE_DAYS_SQL})
SELECT od.party AS name, od.payment_overdue_days, s.trust_score
FROM od LEFT JOIN scores s ON s.customer = od.party
"""


def decision_stamps(spark: SparkSession, source, default_user="Administrator") -> DataFrame:
    """Actor and time of each ticket's first resolution and each exception's first approval or rejection.

    A stored stamp is never overwritten (the first decision wins); a decided
    document without one is stamped with ``default_user`` at its last change
    (tickets) or creation (exceptions). ``stamped_now`` marks the filled ones.
    """
    t = tables(spark, source)
    tk = t.support_ticket.where((F.col("workflow_state") == "Resolved") | F.col("resolved_on").isNotNull())
    tickets = tk.select(
        F.lit("Support Ticket").alias("doctype"),
        "name",
        F.col("workflow_state").alias("state"),
        F.when(not_blank("resolved_by"), F.col("resolved_by")).otherwise(F.lit(default_user)).alias("decided_by"),
        F.coalesce("resolved_on", "modified").alias("decided_on"),
        (F.col("resolved_on").isNull() | ~not_blank("resolved_by")).alias("stamped_now"),
    )
    ex = t.territory_exception.where(F.col("workflow_state").isin("Approved", "Rejected") | F.col("approved_on").isNotNull())
    exceptions = ex.select(
        F.lit("Territory Exception Request").alias("doctype"),
        "name",
        F.col("workflow_state").alias("state"),
        F.when(not_blank("approved_by"), F.col("approved_by")).otherwise(F.lit(default_user)).alias("decided_by"),
        F.coalesce("approved_on", "creation").alias("decided_on"),
        (F.col("approved_on").isNull() | ~not_blank("approved_by")).alias("stamped_now"),
    )
    return tickets.unionByName(exceptions)


DECISION_STAMPS_SQL = """
SELECT 'Support Ticket' AS doctype, name, workflow_state AS state,
       CASE WHEN trim(resolved_by) <> '' THEN resolved_by ELSE 'Administrator' END AS decided_by,
       coalesce(resolved_on, modified) AS decided_on,
       resolved_on IS NULL OR resolved_by IS NULL OR trim(resolved_by) = '' AS stamped_now
FROM support_ticket WHERE workflow_state = 'Resolved' OR resolved_on IS NOT NULL
UNION ALL
SELECT 'Territory Exception Request', name, workflow_state,
       CASE WHEN trim(approved_by) <> '' THEN approved_by ELSE 'Administrator' END,
       coalesce(approved_on, creation),
       approved_on IS NULL OR approved_by IS NULL OR trim(approved_by) = ''
FROM territory_exception WHERE workflow_state IN ('Approved', 'Rejected') OR approved_on IS NOT NULL
"""


def recorded_visit_events(visits: DataFrame) -> DataFrame:
    """Check-in and check-out events as recorded on the visit rows themselves."""
    check_in = visits.where(F.col("check_in_time").isNotNull()).select(
        F.col("name").alias("visit"), F.lit("check_in").alias("kind"), F.col("check_in_time").alias("event_time"),
        F.col("check_in_latitude").alias("latitude"), F.col("check_in_longitude").alias("longitude"),
        F.lit(None).cast("string").alias("sales_order"),
    )
    check_out = visits.where(F.col("check_out_time").isNotNull()).select(
        F.col("name").alias("visit"), F.lit("check_out").alias("kind"), F.col("check_out_time").alias("event_time"),
        F.lit(None).cast("double").alias("latitude"), F.lit(None).cast("double").alias("longitude"), "sales_order",
    )
    return check_in.unionByName(check_out)


def apply_visit_events_df(visits: DataFrame, events: DataFrame, orders: DataFrame) -> DataFrame:
    """Applies (visit, kind, event_time, latitude, longitude, sales_order) events; the last event wins.

    A check-in sets time, position and Checked In; a check-out sets time,
    Completed and, when it names a known order, the linked order. There is no
    state guard. Visits without events keep their stored values.
    """
    order_rank = F.when(F.col("kind") == "check_out", 1).otherwise(0)
    known = orders.select(F.col("name").alias("sales_order"), F.lit(True).alias("_known"))
    ev = events.join(known, "sales_order", "left").withColumn(
        "sales_order", F.when(F.col("_known"), F.col("sales_order"))
    )
    per_visit = ev.groupBy(F.col("visit").alias("name")).agg(
        F.max_by("kind", F.struct("event_time", order_rank)).alias("last_kind"),
        F.max_by(F.struct("event_time", "latitude", "longitude"),
                 F.when(F.col("kind") == "check_in", F.col("event_time"))).alias("cin"),
        F.max_by(F.struct("event_time", "sales_order"),
                 F.when(F.col("kind") == "check_out", F.col("event_time"))).alias("cout"),
    )
    joined = visits.join(per_visit, "name", "left")
    status = (
        F.when(F.col("last_kind") == "check_out", F.lit("Completed"))
        .when(F.col("last_kind") == "check_in", F.lit("Checked In"))
        .otherwise(F.col("status"))
    )
    has_in = F.col("cin.event_time").isNotNull()
    has_out = F.col("cout.event_time").isNotNull()
    return joined.select(
        "name",
        status.alias("status"),
        F.when(has_in, F.col("cin.event_time")).otherwise(F.col("check_in_time")).alias("check_in_time"),
        F.when(has_in, F.col("cin.latitude")).otherwise(F.col("check_in_latitude")).alias("check_in_latitude"),
        F.when(has_in, F.col("cin.longitude")).otherwise(F.col("check_in_longitude")).alias("check_in_longitude"),
        F.when(has_out, F.col("cout.event_time")).otherwise(F.col("check_out_time")).alias("check_out_time"),
        F.when(has_out & F.col("cout.sales_order").isNotNull(), F.col("cout.sales_order"))
        .otherwise(F.col("sales_order"))
        .alias("sales_order"),
    )


def apply_visit_events(spark: SparkSession, source, events: DataFrame | None = None) -> DataFrame:
    """Visits after applying check-in and check-out events, the last event winning.

    ``events`` defaults to the events recorded on the visit rows, which
    re-derives each visit's status from its own times.
    """
    t = tables(spark, source)
    if events is None:
        events = recorded_visit_events(t.visit)
    return apply_visit_events_df(t.visit, events, t.sales_order)


WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def generate_visits_df(routes: DataFrame, stops: DataFrame, visits: DataFrame, as_of=params.AS_OF) -> DataFrame:
    """Visits to plan on ``as_of``: one per customer stop of each active route due that day.

    ``routes`` has route, sales_person, is_active and repeat ('Daily' or a
    weekday name); ``stops`` has route, idx, customer and planned_time. A
    customer listed twice on a route keeps its lowest stop; (route, customer,
    date) triples that already exist in ``visits`` are skipped.
    """
    weekday = WEEKDAYS[as_of.weekday()]
    due = routes.where(F.col("is_active") & F.col("repeat").isin("Daily", weekday)).select("route", "sales_person")
    first_stop = stops.where(not_blank("customer")).groupBy("route", "customer").agg(
        F.min(F.struct("idx", "planned_time")).alias("stop")
    )
    planned = due.join(first_stop, "route").select(
        "route", "customer", "sales_person", F.lit(as_of).alias("visit_date"),
        F.col("stop.planned_time").alias("planned_time"), F.lit("Planned").alias("status"),
    )
    existing = visits.select("route", "customer", "visit_date")
    return planned.join(existing, ["route", "customer", "visit_date"], "left_anti").withColumn(
        "name", F.sha2(F.concat_ws("|", "route", "customer", F.col("visit_date").cast("string")), 256).substr(1, 16)
    )


def low_stock_reorders_df(items: DataFrame, levels: DataFrame, bins: DataFrame, existing: DataFrame | None = None,
                          as_of=params.AS_OF, lead_days: int = 3) -> DataFrame:
    """Draft purchase orders for enabled purchasable items below their reorder level, one per (item, warehouse, day).

    ``levels`` has item, warehouse, level and reorder_qty; ``bins`` has item,
    warehouse and actual_qty (absent stock is 0). The item needs a default
    supplier. Quantity is the reorder quantity, else 1; the order is due
    ``lead_days`` later. ``existing`` (item, warehouse, transaction_date) holds
    drafts already raised; open orders are not netted against stock.
    """
    usable = items.where(~F.coalesce("disabled", F.lit(False)) & F.coalesce("is_purchase_item", F.lit(False)) & not_blank("default_supplier")).select(
        F.col("name").alias("item"), F.col("default_supplier").alias("supplier")
    )
    stock = bins.groupBy("item", "warehouse").agg(F.sum("actual_qty").alias("stock"))
    low = (
        levels.where(F.col("level") > 0)
        .join(usable, "item", "inner")
        .join(stock, ["item", "warehouse"], "left")
        .where(F.coalesce("stock", F.lit(0)) < F.col("level"))
        .select(
            "item", "warehouse", "supplier", F.lit(as_of).alias("transaction_date"),
            F.date_add(F.lit(as_of), lead_days).alias("schedule_date"),
            F.coalesce(F.when(F.col("reorder_qty") > 0, F.col("reorder_qty")), F.lit(1)).cast("decimal(18,3)").alias("qty"),
            F.lit(0).alias("docstatus"),
        )
    )
    if existing is not None:
        low = low.join(existing.select("item", "warehouse", "transaction_date"), ["item", "warehouse", "transaction_date"], "left_anti")
    return low


APPLY_VISIT_EVENTS_SQL = """
SELECT name,
       CASE WHEN check_out_time IS NOT NULL AND (check_in_time IS NULL OR check_out_time >= check_in_time) THEN 'Completed'
            WHEN check_in_time IS NOT NULL THEN 'Checked In' ELSE status END AS status,
       check_in_time, check_in_latitude, check_in_longitude, check_out_time, sales_order
FROM visit
"""
