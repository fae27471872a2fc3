"""Dashboard cards, monthly trends, status boards, period KPIs and per-party summaries.

Cards are global aggregates; trends left-join the data's monthly or daily sums
to a calendar bounded by the parameters, so empty periods show as zero. Party
summaries are computed for every party at once: facts are summed per party
first, then joined to the party master. Top-k per party uses ``row_number``
with a rank filter, which Spark turns into a per-partition group limit ahead
of the shuffle, so a buyer with a tenth of all orders sends only its leading
rows across the network.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens import params
from marketlens.functions.exprs import (
    MONEY,
    compact_money,
    day_calendar,
    half_even_ratio,
    month_calendar,
    month_label,
    not_blank,
)
from marketlens.functions.sqltext import half_even_div
from marketlens.sources.tables import Tables, tables

# Lanes of the two status boards, in display order.
ORDER_LANES = ("Draft", "On Hold", "To Deliver and Bill", "To Bill", "To Deliver", "Completed", "Cancelled", "Closed")
TICKET_LANES = ("Open", "In Progress", "Resolved", "Escalated")

# Buyer order board: order status -> lane.
BUYER_LANES = ("Draft", "In Progress", "Completed", "Cancelled")
BUYER_LANE_OF_STATUS = {
    "Draft": "Draft",
    "On Hold": "In Progress",
    "To Deliver and Bill": "In Progress",
    "To Bill": "In Progress",
    "To Deliver": "In Progress",
    "Completed": "Completed",
    "Closed": "Completed",
    "Cancelled": "Cancelled",
}

PERIOD_DAYS = {"7d": 7, "30d": 30, "90d": 90}


def _days(days) -> int:
    return days if days in (7, 30, 90) else 30


def _cards_long(values: DataFrame, names: list[str]) -> DataFrame:
    """One row per card from a single-row frame with one column per card."""
    return values.select(
        F.inline(
            F.array(*[F.struct(F.lit(n).alias("card"), F.col(n).cast(MONEY).alias("value")) for n in names])
        )
    )


def executive_cards(spark: SparkSession, source) -> DataFrame:
    """Five headline numbers: submitted invoice total, submitted orders, productive buyers and suppliers, open tickets.

    Active suppliers are the primary suppliers of submitted orders, standing in
    for purchase orders.
    """
    t = tables(spark, source)
    gmv = t.sales_invoice.where(F.col("docstatus") == 1).agg(F.sum("grand_total").alias("total_gmv"))
    submitted = t.sales_order.where(F.col("docstatus") == 1)
    # Distinct parties are counted from one grouped row per party, not with several distinct aggregates at once
    # (which would replicate every order row once per distinct column).
    buyers = submitted.select("customer").distinct().agg(F.count(F.lit(1)).alias("active_customers"))
    sellers = submitted.where(not_blank("primary_supplier")).select("primary_supplier").distinct().agg(
        F.count(F.lit(1)).alias("active_suppliers")
    )
    orders = submitted.agg(F.count(F.lit(1)).alias("total_orders")).crossJoin(buyers).crossJoin(sellers)
    tickets = t.support_ticket.agg(
        F.count_if(F.col("workflow_state").isin("Open", "In Progress")).alias("open_tickets")
    )
    values = gmv.crossJoin(orders).crossJoin(tickets).select(
        F.coalesce("total_gmv", F.lit(0)).alias("total_gmv"), "total_orders", "active_customers",
        "active_suppliers", "open_tickets",
    )
    return _cards_long(values, ["total_gmv", "total_orders", "active_customers", "active_suppliers", "open_tickets"])


EXECUTIVE_CARDS_SQL = """
SELECT 'total_gmv' AS card, coalesce((SELECT sum(grand_total) FROM sales_invoice WHERE docstatus = 1), 0)::DECIMAL(18,2) AS value
UNION ALL SELECT 'total_orders', (SELECT count(*) FROM sales_order WHERE docstatus = 1)::DECIMAL(18,2)
UNION ALL SELECT 'active_customers', (SELECT count(DISTINCT customer) FROM sales_order WHERE docstatus = 1)::DECIMAL(18,2)
UNION ALL SELECT 'active_suppliers', (SELECT count(DISTINCT primary_supplier) FROM sales_order WHERE docstatus = 1
                                      AND primary_supplier IS NOT NULL AND trim(primary_supplier) <> '')::DECIMAL(18,2)
UNION ALL SELECT 'open_tickets', (SELECT count(*) FROM support_ticket WHERE workflow_state IN ('Open', 'In Progress'))::DECIMAL(18,2)
"""


def card_monthly_change(spark: SparkSession, source, as_of=params.AS_OF) -> DataFrame:
    """Month-over-month change of the first four cards: running value at ``as_of`` against a month earlier."""
    t = tables(spark, source)
    prev = F.add_months(F.lit(as_of), -1)
    inv = t.sales_invoice.where((F.col("docstatus") == 1) & (F.col("posting_date") <= F.lit(as_of))).agg(
        F.sum("grand_total").alias("total_gmv_cur"),
        F.sum(F.when(F.col("posting_date") <= prev, F.col("grand_total"))).alias("total_gmv_prev"),
    )
    is_prev = F.col("transaction_date") <= prev
    submitted = t.sales_order.where((F.col("docstatus") == 1) & (F.col("transaction_date") <= F.lit(as_of)))
    counts = submitted.agg(F.count(F.lit(1)).alias("total_orders_cur"), F.count_if(is_prev).alias("total_orders_prev"))

    def active(parties: DataFrame, key: str, card: str) -> DataFrame:
        # A party was active by a date when its first submitted order is on or before it.
        first = parties.groupBy(key).agg(F.min("transaction_date").alias("first"))
        return first.agg(
            F.count(F.lit(1)).alias(f"{card}_cur"), F.count_if(F.col("first") <= prev).alias(f"{card}_prev")
        )

    buyers = active(submitted, "customer", "active_customers")
    sellers = active(submitted.where(not_blank("primary_supplier")), "primary_supplier", "active_suppliers")
    values = inv.crossJoin(counts).crossJoin(buyers).crossJoin(sellers)
    cards = ["total_gmv", "total_orders", "active_customers", "active_suppliers"]
    long = values.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("card"),
                        F.coalesce(F.col(f"{c}_cur"), F.lit(0)).cast(MONEY).alias("current"),
                        F.coalesce(F.col(f"{c}_prev"), F.lit(0)).cast(MONEY).alias("previous"),
                    )
                    for c in cards
                ]
            )
        )
    )
    change = F.when(
        F.col("previous") != 0,
        half_even_ratio(F.col("current") - F.col("previous"), "previous", 2, times=100),
    )
    return long.select("card", "current", "previous", change.cast(MONEY).alias("change_pct"))


def _change_sql(cur: str, prev: str) -> str:
    return (
        f"CASE WHEN {prev} = 0 THEN NULL ELSE "
        f"{half_even_div(f'100 * ({cur} - {prev})', 2, prev, 2, 2)} END"
    )


CARD_MONTHLY_CHANGE_SQL = f"""
WITH v AS (
  SELECT 'total_gmv' AS card,
         coalesce((SELECT sum(grand_total) FROM sales_invoice WHERE docstatus = 1 AND posting_date <= DATE '2025-12-31'), 0)::DECIMAL(18,2) AS cur,
         coalesce((SELECT sum(grand_total) FROM sales_invoice WHERE docstatus = 1 AND posting_date <= DATE '2025-11-30'), 0)::DECIMAL(18,2) AS prev
  UNION ALL
  SELECT 'total_orders',
         (SELECT count(*) FROM sales_order WHERE docstatus = 1 AND transaction_date <= DATE '2025-12-31')::DECIMAL(18,2),
         (SELECT count(*) FROM sales_order WHERE docstatus = 1 AND transaction_date <= DATE '2025-11-30')::DECIMAL(18,2)
  UNION ALL
  SELECT 'active_customers',
         (SELECT count(DISTINCT customer) FROM sales_order WHERE docstatus = 1 AND transaction_date <= DATE '2025-12-31')::DECIMAL(18,2),
         (SELECT count(DISTINCT customer) FROM sales_order WHERE docstatus = 1 AND transaction_date <= DATE '2025-11-30')::DECIMAL(18,2)
  UNION ALL
  SELECT 'active_suppliers',
         (SELECT count(DISTINCT primary_supplier) FROM sales_order WHERE docstatus = 1 AND transaction_date <= DATE '2025-12-31'
            AND primary_supplier IS NOT NULL AND trim(primary_supplier) <> '')::DECIMAL(18,2),
         (SELECT count(DISTINCT primary_supplier) FROM sales_order WHERE docstatus = 1 AND transaction_date <= DATE '2025-11-30'
            AND primary_supplier IS NOT NULL AND trim(primary_supplier) <> '')::DECIMAL(18,2)
)
SELECT card, cur AS current, prev AS previous, ({_change_sql('cur', 'prev')})::DECIMAL(18,2) AS change_pct FROM v
"""


def _monthly_trend(spark: SparkSession, rows: DataFrame, date_col: str, value: F.Column, name: str, as_of, dtype: str) -> DataFrame:
    first = F.add_months(F.lit(as_of), -12)
    window = rows.where((F.col(date_col) >= first) & (F.col(date_col) <= F.lit(as_of)))
    sums = window.groupBy(month_label(date_col).alias("month")).agg(value.alias(name))
    first_day = as_of.replace(year=as_of.year - 1) if not (as_of.month == 2 and as_of.day == 29) else as_of.replace(year=as_of.year - 1, day=28)
    cal = month_calendar(spark, first_day, as_of)
    return cal.join(F.broadcast(sums), "month", "left").select(
        "month", F.coalesce(F.col(name), F.lit(0)).cast(dtype).alias(name)
    ).orderBy("month")


def gmv_trend(spark: SparkSession, source, as_of=params.AS_OF) -> DataFrame:
    """Submitted invoice total per posting month for the 13 calendar months up to ``as_of``; empty months are 0."""
    t = tables(spark, source)
    inv = t.sales_invoice.where(F.col("docstatus") == 1)
    return _monthly_trend(spark, inv, "posting_date", F.sum("grand_total"), "value", as_of, MONEY)


def order_volume_trend(spark: SparkSession, source, as_of=params.AS_OF) -> DataFrame:
    """Submitted orders per transaction month for the 13 calendar months up to ``as_of``."""
    t = tables(spark, source)
    orders = t.sales_order.where(F.col("docstatus") == 1)
    return _monthly_trend(spark, orders, "transaction_date", F.count(F.lit(1)), "orders", as_of, "bigint")


def registration_trend(spark: SparkSession, source, as_of=params.AS_OF) -> DataFrame:
    """New party registrations per creation month for the 13 calendar months up to ``as_of``."""
    t = tables(spark, source)
    parties = t.trade_party.withColumn("created", F.to_date("creation"))
    return _monthly_trend(spark, parties, "created", F.count(F.lit(1)), "registrations", as_of, "bigint")


def _trend_sql(table: str, date_expr: str, value: str, name: str, dtype: str, where: str) -> str:
    return f"""
WITH cal AS (
  SELECT strftime(m, '%Y-%m') AS month FROM range(DATE '2024-12-01', DATE '2026-01-01', INTERVAL 1 MONTH) t(m)
),
s AS (
  SELECT strftime({date_expr}, '%Y-%m') AS month, {value} AS v FROM {table}
  WHERE {where} AND {date_expr} >= DATE '2024-12-31' AND {date_expr} <= DATE '2025-12-31' GROUP BY 1
)
SELECT cal.month, coalesce(s.v, 0)::{dtype} AS {name} FROM cal LEFT JOIN s USING (month)
"""


GMV_TREND_SQL = _trend_sql("sales_invoice", "posting_date", "sum(grand_total)", "value", "DECIMAL(18,2)", "docstatus = 1")
ORDER_VOLUME_TREND_SQL = _trend_sql("sales_order", "transaction_date", "count(*)", "orders", "BIGINT", "docstatus = 1")
REGISTRATION_TREND_SQL = _trend_sql("trade_party", "CAST(creation AS DATE)", "count(*)", "registrations", "BIGINT", "true")


def orders_by_status(spark: SparkSession, source) -> DataFrame:
    """Submitted orders per status as stored."""
    t = tables(spark, source)
    return (
        t.sales_order.where(F.col("docstatus") == 1)
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("orders"))
        .orderBy(F.desc("orders"), "status")
    )


ORDERS_BY_STATUS_SQL = "SELECT status, count(*)::BIGINT AS orders FROM sales_order WHERE docstatus = 1 GROUP BY status"


def tickets_by_state(spark: SparkSession, source) -> DataFrame:
    """All support tickets per workflow state as stored."""
    t = tables(spark, source)
    return t.support_ticket.groupBy("workflow_state").agg(F.count(F.lit(1)).alias("tickets")).orderBy(
        F.desc("tickets"), "workflow_state"
    )


TICKETS_BY_STATE_SQL = "SELECT workflow_state, count(*)::BIGINT AS tickets FROM support_ticket GROUP BY workflow_state"


def _lanes(spark: SparkSession, board: str, lanes: tuple[str, ...]) -> DataFrame:
    return spark.createDataFrame(
        [(board, lane, i + 1) for i, lane in enumerate(lanes)], "board string, lane string, position int"
    )


def status_boards(spark: SparkSession, source) -> DataFrame:
    """Lane counts for the order board (8 status lanes) and the ticket board (4 state lanes); empty lanes kept."""
    t = tables(spark, source)
    order_counts = t.sales_order.groupBy(F.col("status").alias("lane")).agg(F.count(F.lit(1)).alias("items")).withColumn(
        "board", F.lit("orders")
    )
    ticket_counts = t.support_ticket.groupBy(F.col("workflow_state").alias("lane")).agg(
        F.count(F.lit(1)).alias("items")
    ).withColumn("board", F.lit("tickets"))
    lanes = _lanes(spark, "orders", ORDER_LANES).unionByName(_lanes(spark, "tickets", TICKET_LANES))
    counts = order_counts.unionByName(ticket_counts)
    return lanes.join(counts, ["board", "lane"], "left").select(
        "board", "lane", "position", F.coalesce("items", F.lit(0)).cast("bigint").alias("items")
    ).orderBy("board", "position")


def _lanes_sql(board: str, lanes: tuple[str, ...]) -> str:
    return " UNION ALL ".join(f"SELECT '{board}' AS board, '{lane}' AS lane, {i + 1} AS position" for i, lane in enumerate(lanes))


STATUS_BOARDS_SQL = f"""
WITH lanes AS ({_lanes_sql('orders', ORDER_LANES)} UNION ALL {_lanes_sql('tickets', TICKET_LANES)}),
c AS (
  SELECT 'orders' AS board, status AS lane, count(*) AS n FROM sales_order GROUP BY 2
  UNION ALL SELECT 'tickets', workflow_state, count(*) FROM support_ticket GROUP BY 2
)
SELECT lanes.board, lanes.lane, lanes.position::INTEGER AS position, coalesce(c.n, 0)::BIGINT AS items
FROM lanes LEFT JOIN c ON c.board = lanes.board AND c.lane = lanes.lane
"""


def period_kpis(spark: SparkSession, source, as_of=params.AS_OF, range_="30d") -> DataFrame:
    """Invoiced sales and outstanding, order count and payments received since ``as_of`` minus 7, 30 or 90 days.

    Only the lower bound applies, so rows dated after ``as_of`` count too.
    """
    t = tables(spark, source)
    start = as_of - timedelta(days=PERIOD_DAYS.get(range_, 30))
    inv = t.sales_invoice.where((F.col("docstatus") == 1) & (F.col("posting_date") >= F.lit(start))).agg(
        F.sum("grand_total").alias("sales"), F.sum(F.coalesce("outstanding_amount", F.lit(0))).alias("outstanding")
    )
    orders = t.sales_order.where((F.col("docstatus") == 1) & (F.col("transaction_date") >= F.lit(start))).agg(
        F.count(F.lit(1)).alias("orders")
    )
    received = t.payment.where(
        (F.col("payment_type") == "Receive") & (F.col("docstatus") == 1) & (F.col("posting_date") >= F.lit(start))
    ).agg(F.sum("received_amount").alias("received"))
    return inv.crossJoin(orders).crossJoin(received).select(
        F.lit(start).alias("from_date"),
        F.coalesce("sales", F.lit(0)).cast(MONEY).alias("sales"),
        F.col("orders").cast("bigint").alias("orders"),
        F.coalesce("received", F.lit(0)).cast(MONEY).alias("received"),
        F.coalesce("outstanding", F.lit(0)).cast(MONEY).alias("outstanding"),
    )


PERIOD_KPIS_SQL = """
SELECT DATE '2025-12-01' AS from_date,
       coalesce((SELECT sum(grand_total) FROM sales_invoice WHERE docstatus = 1 AND posting_date >= DATE '2025-12-01'), 0)::DECIMAL(18,2) AS sales,
       (SELECT count(*) FROM sales_order WHERE docstatus = 1 AND transaction_date >= DATE '2025-12-01')::BIGINT AS orders,
       coalesce((SELECT sum(received_amount) FROM payment WHERE payment_type = 'Receive' AND docstatus = 1
                 AND posting_date >= DATE '2025-12-01'), 0)::DECIMAL(18,2) AS received,
       coalesce((SELECT sum(coalesce(outstanding_amount, 0)) FROM sales_invoice WHERE docstatus = 1
                 AND posting_date >= DATE '2025-12-01'), 0)::DECIMAL(18,2) AS outstanding
"""


def daily_sales_trend(spark: SparkSession, source, as_of=params.AS_OF, days=30) -> DataFrame:
    """Zero-filled daily submitted invoice totals for the ``days`` days ending at ``as_of``, labelled 'dd MMM'."""
    t = tables(spark, source)
    days = _days(days)
    first = as_of - timedelta(days=days - 1)
    sums = (
        t.sales_invoice.where(
            (F.col("docstatus") == 1) & (F.col("posting_date") >= F.lit(first)) & (F.col("posting_date") <= F.lit(as_of))
        )
        .groupBy(F.col("posting_date").alias("day"))
        .agg(F.sum("grand_total").alias("total"))
    )
    cal = day_calendar(spark, first, as_of)
    return cal.join(F.broadcast(sums), "day", "left").select(
        "day",
        F.date_format("day", "dd MMM").alias("label"),
        F.coalesce("total", F.lit(0)).cast(MONEY).alias("total"),
    ).orderBy("day")


DAILY_SALES_TREND_SQL = """
WITH cal AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-12-02', DATE '2026-01-01', INTERVAL 1 DAY) t(d)),
s AS (SELECT posting_date AS day, sum(grand_total) AS total FROM sales_invoice
      WHERE docstatus = 1 AND posting_date >= DATE '2025-12-02' AND posting_date <= DATE '2025-12-31' GROUP BY 1)
SELECT cal.day, strftime(cal.day, '%d %b') AS label, coalesce(s.total, 0)::DECIMAL(18,2) AS total
FROM cal LEFT JOIN s USING (day)
"""


def top_territories(spark: SparkSession, source, as_of=params.AS_OF, days=30, top=5) -> DataFrame:
    """The five territories with the largest recent invoiced sales, by the buyer's current territory."""
    t = tables(spark, source)
    start = as_of - timedelta(days=_days(days))
    per_customer = (
        t.sales_invoice.where((F.col("docstatus") == 1) & (F.col("posting_date") >= F.lit(start)))
        .groupBy("customer")
        .agg(F.sum("grand_total").alias("total"))
    )
    parties = t.trade_party.select(F.col("name").alias("customer"), "territory").where(not_blank("territory"))
    per_territory = per_customer.join(parties, "customer", "inner").groupBy("territory").agg(
        F.sum("total").alias("total")
    )
    return _ranked(per_territory.orderBy(F.desc("total"), "territory").limit(top), [F.desc("total"), F.col("territory")]).select(
        "rank", "territory", F.col("total").cast(MONEY).alias("total")
    )


def _ranked(df: DataFrame, order: list) -> DataFrame:
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


TOP_TERRITORIES_SQL = """
WITH s AS (
  SELECT p.territory, sum(i.grand_total) AS total
  FROM sales_invoice i JOIN trade_party p ON p.name = i.customer
  WHERE i.docstatus = 1 AND i.posting_date >= DATE '2025-12-01' AND p.territory IS NOT NULL AND trim(p.territory) <> ''
  GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY total DESC, territory) AS INTEGER) AS rank, territory, total::DECIMAL(18,2) AS total
FROM s QUALIFY rank <= 5
"""


def top_distributors(spark: SparkSession, source, as_of=params.AS_OF, days=30, top=5) -> DataFrame:
    """The five companies with the largest recent submitted order value, with their order counts."""
    t = tables(spark, source)
    start = as_of - timedelta(days=_days(days))
    per_company = (
        t.sales_order.where((F.col("docstatus") == 1) & (F.col("transaction_date") >= F.lit(start)))
        .groupBy("company")
        .agg(F.sum("grand_total").alias("total"), F.count(F.lit(1)).alias("orders"))
    )
    return _ranked(per_company.orderBy(F.desc("total"), "company").limit(top), [F.desc("total"), F.col("company")]).select(
        "rank", "company", F.col("total").cast(MONEY).alias("total"), F.col("orders").cast("bigint").alias("orders")
    )


TOP_DISTRIBUTORS_SQL = """
WITH s AS (
  SELECT company, sum(grand_total) AS total, count(*) AS orders FROM sales_order
  WHERE docstatus = 1 AND transaction_date >= DATE '2025-12-01' GROUP BY company
)
SELECT CAST(row_number() OVER (ORDER BY total DESC, company) AS INTEGER) AS rank, company, total::DECIMAL(18,2) AS total,
       orders::BIGINT AS orders
FROM s QUALIFY rank <= 5
"""


def recent_invoices(spark: SparkSession, source, top=20) -> DataFrame:
    """The twenty newest submitted invoices (posting date descending, then name), whatever the period."""
    t = tables(spark, source)
    newest = t.sales_invoice.where(F.col("docstatus") == 1).orderBy(F.desc("posting_date"), "name").limit(top)
    return _ranked(newest, [F.desc("posting_date"), F.col("name")]).select(
        "rank", "name", "customer", "posting_date", F.col("grand_total").cast(MONEY).alias("grand_total"),
        F.col("outstanding_amount").cast(MONEY).alias("outstanding_amount"), "status",
    )


RECENT_INVOICES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY posting_date DESC, name) AS INTEGER) AS rank, name, customer, posting_date,
       grand_total::DECIMAL(18,2) AS grand_total, outstanding_amount::DECIMAL(18,2) AS outstanding_amount, status
FROM sales_invoice WHERE docstatus = 1 QUALIFY rank <= 20
"""


# --- per-party summaries -------------------------------------------------------------


def buyer_totals(t: Tables) -> DataFrame:
    """Per trade party: submitted order count, invoiced spend and outstanding (0 when none)."""
    orders = t.sales_order.where(F.col("docstatus") == 1).groupBy(F.col("customer").alias("name")).agg(
        F.count(F.lit(1)).alias("order_count")
    )
    invoices = t.sales_invoice.where(F.col("docstatus") == 1).groupBy(F.col("customer").alias("name")).agg(
        F.sum("grand_total").alias("spend"), F.sum(F.coalesce("outstanding_amount", F.lit(0))).alias("outstanding")
    )
    return t.trade_party.select("name").join(orders, "name", "left").join(invoices, "name", "left").select(
        F.col("name").alias("customer"),
        F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        F.coalesce("spend", F.lit(0)).cast(MONEY).alias("spend"),
        F.coalesce("outstanding", F.lit(0)).cast(MONEY).alias("outstanding"),
    )


def buyer_summary(spark: SparkSession, source, currency=params.DEFAULT_CURRENCY) -> DataFrame:
    """Per buyer: submitted orders, invoiced spend and outstanding, with compact money labels. No row caps."""
    totals = buyer_totals(tables(spark, source))
    return totals.select(
        "*",
        compact_money("spend", currency).alias("spend_label"),
        compact_money("outstanding", currency).alias("outstanding_label"),
    )


def _compact_sql(c: str) -> str:
    a = f"abs({c})"
    return (
        f"(CASE WHEN {c} < 0 THEN '-' ELSE '' END) || 'PKR ' || "
        f"(CASE WHEN {a} >= 1000000 THEN CAST(round_even(CAST({a} AS DECIMAL(20,2)) * 0.000001, 1) AS DECIMAL(20,1))::VARCHAR || 'M' "
        f"WHEN {a} >= 1000 THEN CAST(round_even(CAST({a} AS DECIMAL(20,2)) * 0.001, 1) AS DECIMAL(20,1))::VARCHAR || 'K' "
        f"ELSE CAST(round_even(CAST({a} AS DECIMAL(20,2)), 0) AS DECIMAL(20,0))::VARCHAR END)"
    )


BUYER_TOTALS_CTE_SQL = """
bt AS (
  SELECT p.name AS customer,
         coalesce((SELECT count(*) FROM sales_order o WHERE o.customer = p.name AND o.docstatus = 1), 0)::BIGINT AS order_count,
         coalesce((SELECT sum(grand_total) FROM sales_invoice i WHERE i.customer = p.name AND i.docstatus = 1), 0)::DECIMAL(18,2) AS spend,
         coalesce((SELECT sum(coalesce(outstanding_amount, 0)) FROM sales_invoice i WHERE i.customer = p.name AND i.docstatus = 1), 0)::DECIMAL(18,2) AS outstanding
  FROM trade_party p
)
"""

BUYER_SUMMARY_SQL = f"""
WITH {BUYER_TOTALS_CTE_SQL}
SELECT customer, order_count, spend, outstanding, {_compact_sql('spend')} AS spend_label,
       {_compact_sql('outstanding')} AS outstanding_label
FROM bt
"""


def _lane_expr():
    lane = F.lit(None).cast("string")
    expr = None
    for status, name in BUYER_LANE_OF_STATUS.items():
        cond = F.col("status") == status
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(lane)


def buyer_order_board(spark: SparkSession, source, newest=6) -> DataFrame:
    """Per buyer, submitted orders folded into four lanes: each lane's count and its six newest orders."""
    t = tables(spark, source)
    orders = t.sales_order.where(F.col("docstatus") == 1).select(
        "customer", "name", "transaction_date", _lane_expr().alias("lane")
    )
    buyers = orders.select("customer").distinct()
    grid = buyers.select("customer", F.explode(F.array(*[F.lit(x) for x in BUYER_LANES])).alias("lane"))
    laned = orders.where(F.col("lane").isNotNull())
    counts = laned.groupBy("customer", "lane").agg(F.count(F.lit(1)).alias("orders"))
    w = Window.partitionBy("customer", "lane").orderBy(F.desc("transaction_date"), "name")
    top = (
        laned.withColumn("rn", F.row_number().over(w))
        .where(F.col("rn") <= newest)
        .groupBy("customer", "lane")
        .agg(F.sort_array(F.collect_list(F.struct("rn", "name"))).alias("top"))
        .select("customer", "lane", F.transform("top", lambda x: x["name"]).alias("newest"))
    )
    return grid.join(counts, ["customer", "lane"], "left").join(top, ["customer", "lane"], "left").select(
        "customer",
        "lane",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("newest", F.array().cast("array<string>")).alias("newest"),
    )


def _lane_case_sql() -> str:
    whens = " ".join(f"WHEN '{s}' THEN '{lane}'" for s, lane in BUYER_LANE_OF_STATUS.items())
    return f"CASE status {whens} END"


BUYER_ORDER_BOARD_SQL = f"""
WITH o AS (SELECT customer, name, transaction_date, {_lane_case_sql()} AS lane FROM sales_order WHERE docstatus = 1),
grid AS (SELECT DISTINCT o.customer, l.lane FROM o, (VALUES ('Draft'), ('In Progress'), ('Completed'), ('Cancelled')) l(lane)),
r AS (SELECT *, row_number() OVER (PARTITION BY customer, lane ORDER BY transaction_date DESC, name) AS rn
      FROM o WHERE lane IS NOT NULL),
agg AS (SELECT customer, lane, count(*) AS n, list(name ORDER BY rn) FILTER (WHERE rn <= 6) AS newest FROM r GROUP BY 1, 2)
SELECT grid.customer, grid.lane, coalesce(agg.n, 0)::BIGINT AS orders, coalesce(agg.newest, []::VARCHAR[]) AS newest
FROM grid LEFT JOIN agg USING (customer, lane)
"""


def buyer_monthly_trend(spark: SparkSession, source, as_of=params.AS_OF, months=6) -> DataFrame:
    """Per buyer, invoiced spend for the six months ending with ``as_of``'s, each as a whole % of the buyer's peak.

    A peak of exactly 0 counts as 1.
    """
    t = tables(spark, source)
    inv = t.sales_invoice.where(F.col("docstatus") == 1)
    first = F.add_months(F.trunc(F.lit(as_of), "month"), -(months - 1))
    labels = [F.date_format(F.add_months(F.trunc(F.lit(as_of), "month"), -k), "yyyy-MM") for k in range(months - 1, -1, -1)]
    buyers = inv.select("customer").distinct()
    grid = buyers.select("customer", F.explode(F.array(*labels)).alias("month"))
    sums = (
        inv.where((F.col("posting_date") >= first) & (F.col("posting_date") < F.add_months(F.trunc(F.lit(as_of), "month"), 1)))
        .groupBy("customer", month_label("posting_date").alias("month"))
        .agg(F.sum("grand_total").alias("total"))
    )
    rows = grid.join(sums, ["customer", "month"], "left").withColumn(
        "total", F.coalesce("total", F.lit(0)).cast(MONEY)
    )
    peak = F.max("total").over(Window.partitionBy("customer"))
    peak = F.when(peak == 0, F.lit(1)).otherwise(peak)
    return rows.select(
        "customer", "month", "total", half_even_ratio(F.col("total"), peak, 0, times=100).cast("int").alias("pct")
    )


BUYER_MONTHLY_TREND_SQL = f"""
WITH m AS (SELECT strftime(d, '%Y-%m') AS month FROM range(DATE '2025-07-01', DATE '2026-01-01', INTERVAL 1 MONTH) t(d)),
b AS (SELECT DISTINCT customer FROM sales_invoice WHERE docstatus = 1),
s AS (SELECT customer, strftime(posting_date, '%Y-%m') AS month, sum(grand_total) AS total FROM sales_invoice
      WHERE docstatus = 1 AND posting_date >= DATE '2025-07-01' AND posting_date < DATE '2026-01-01' GROUP BY 1, 2),
g AS (SELECT b.customer, m.month, coalesce(s.total, 0)::DECIMAL(18,2) AS total FROM b CROSS JOIN m
      LEFT JOIN s ON s.customer = b.customer AND s.month = m.month),
p AS (SELECT *, max(total) OVER (PARTITION BY customer) AS pk FROM g)
SELECT customer, month, total,
       CAST({half_even_div('100 * total', 2, 'CASE WHEN pk = 0 THEN 1 ELSE pk END', 2, 0)} AS INTEGER) AS pct
FROM p
"""


def seller_summary(spark: SparkSession, source, currency=params.DEFAULT_CURRENCY) -> DataFrame:
    """Per supplier: active listings, submitted orders received, their revenue and a compact revenue label."""
    t = tables(spark, source)
    listings = t.listing.where(F.col("is_active")).groupBy(F.col("supplier").alias("name")).agg(
        F.count(F.lit(1)).alias("active_listings")
    )
    orders = t.sales_order.where(F.col("docstatus") == 1).groupBy(F.col("primary_supplier").alias("name")).agg(
        F.count(F.lit(1)).alias("orders_received"), F.sum("grand_total").alias("revenue")
    )
    out = t.trade_party.select("name").join(listings, "name", "left").join(orders, "name", "left").select(
        F.col("name").alias("supplier"),
        F.coalesce("active_listings", F.lit(0)).cast("bigint").alias("active_listings"),
        F.coalesce("orders_received", F.lit(0)).cast("bigint").alias("orders_received"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"),
    )
    return out.withColumn("revenue_label", compact_money("revenue", currency))


SELLER_SUMMARY_SQL = f"""
WITH s AS (
  SELECT p.name AS supplier,
         (SELECT count(*) FROM listing l WHERE l.supplier = p.name AND l.is_active)::BIGINT AS active_listings,
         (SELECT count(*) FROM sales_order o WHERE o.primary_supplier = p.name AND o.docstatus = 1)::BIGINT AS orders_received,
         coalesce((SELECT sum(grand_total) FROM sales_order o WHERE o.primary_supplier = p.name AND o.docstatus = 1), 0)::DECIMAL(18,2) AS revenue
  FROM trade_party p
)
SELECT supplier, active_listings, orders_received, revenue, {_compact_sql('revenue')} AS revenue_label FROM s
"""


def recent_orders_per_party(spark: SparkSession, source, top=5) -> DataFrame:
    """The five newest submitted orders of every buyer and of every seller (primary supplier)."""
    t = tables(spark, source)
    orders = t.sales_order.where(F.col("docstatus") == 1).select(
        "customer", "primary_supplier", "name", "transaction_date", "grand_total", "status"
    )
    both = orders.select(F.lit("buyer").alias("role"), F.col("customer").alias("party"), "*").unionByName(
        orders.where(not_blank("primary_supplier")).select(
            F.lit("seller").alias("role"), F.col("primary_supplier").alias("party"), "*"
        )
    )
    w = Window.partitionBy("role", "party").orderBy(F.desc("transaction_date"), "name")
    return both.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top).select(
        "role", "party", "rank", "name", "transaction_date", F.col("grand_total").cast(MONEY).alias("grand_total"), "status"
    )


RECENT_ORDERS_PER_PARTY_SQL = """
WITH o AS (
  SELECT 'buyer' AS role, customer AS party, name, transaction_date, grand_total, status FROM sales_order WHERE docstatus = 1
  UNION ALL
  SELECT 'seller', primary_supplier, name, transaction_date, grand_total, status FROM sales_order
  WHERE docstatus = 1 AND primary_supplier IS NOT NULL AND trim(primary_supplier) <> ''
)
SELECT role, party, CAST(row_number() OVER (PARTITION BY role, party ORDER BY transaction_date DESC, name) AS INTEGER) AS rank,
       name, transaction_date, grand_total::DECIMAL(18,2) AS grand_total, status
FROM o QUALIFY rank <= 5
"""
