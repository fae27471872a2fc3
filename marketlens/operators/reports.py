"""Parameterised business reports over orders, invoices, listings and visits.

Each report is one lazy plan: scan, filter, (pre-)aggregate, join dimensions,
sort. Money reports read submitted documents only (``docstatus = 1``); invoice
reports filter on ``posting_date`` and order reports on ``transaction_date``,
both bounds optional and inclusive. A ratio with a zero denominator is 0, and
all rounding is half-even on exact decimals.

Facts are aggregated to one row per key before any join with a party or
territory dimension, so a hot buyer or item never multiplies through a join,
and Spark's partial aggregation combines hot keys map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.exprs import (
    MONEY,
    QTY,
    blank_as_null,
    half_even_ratio,
    in_date_range,
    not_blank,
    period_label,
)
from marketlens.functions.sqltext import half_even_div
from marketlens.operators.finance import (
    COMMISSION_CTE_SQL,
    REFERRAL_COUNTERS_CTE_SQL,
    commissioned_invoices,
    referral_counters_df,
)
from marketlens.sources.tables import Tables, child_fields, tables


def submitted_orders(t: Tables, from_date=None, to_date=None) -> DataFrame:
    return t.sales_order.where(
        (F.col("docstatus") == 1) & in_date_range("transaction_date", from_date, to_date)
    )


# --- gmv and commission per company ------------------------------------------


def gmv_commission_summary(spark: SparkSession, source, from_date=None, to_date=None, company=None) -> DataFrame:
    """Per company: submitted invoice count, gmv and both commissions; gmv descending."""
    t = tables(spark, source)
    inv = commissioned_invoices(t, from_date, to_date)
    if company is not None:
        inv = inv.where(F.col("company") == company)
    return (
        inv.groupBy("company")
        .agg(
            F.count(F.lit(1)).alias("invoice_count"),
            F.sum("grand_total").cast(MONEY).alias("gmv"),
            F.sum("platform_commission").cast(MONEY).alias("platform_commission"),
            F.sum("referral_commission").cast(MONEY).alias("referral_commission"),
        )
        .orderBy(F.desc("gmv"), "company")
    )


GMV_COMMISSION_SUMMARY_SQL = f"""
WITH {COMMISSION_CTE_SQL}
SELECT company, count(*)::BIGINT AS invoice_count, sum(grand_total)::DECIMAL(18,2) AS gmv,
       sum(platform_commission)::DECIMAL(18,2) AS platform_commission,
       sum(referral_commission)::DECIMAL(18,2) AS referral_commission
FROM inv GROUP BY company
"""


# --- sales trend ----------------------------------------------------------------


def sales_trend(
    spark: SparkSession, source, from_date=None, to_date=None, period="Monthly", territory=None
) -> DataFrame:
    """Submitted invoices bucketed by day, ISO week or month; gaps are not filled."""
    if period not in ("Daily", "Weekly", "Monthly"):
        period = "Monthly"
    t = tables(spark, source)
    inv = t.sales_invoice.where(
        (F.col("docstatus") == 1) & in_date_range("posting_date", from_date, to_date)
    )
    if territory is not None:
        inv = inv.where(F.col("territory") == territory)
    rows = inv.groupBy(period_label("posting_date", period).alias("period")).agg(
        F.count(F.lit(1)).alias("invoice_count"),
        F.sum("grand_total").alias("gmv"),
        F.min("posting_date").alias("first_day"),
    )
    return rows.orderBy("first_day").select(
        "period",
        "invoice_count",
        F.col("gmv").cast(MONEY).alias("gmv"),
        half_even_ratio("gmv", "invoice_count", 2).cast(MONEY).alias("avg_value"),
    )


SALES_TREND_SQL = f"""
SELECT strftime(posting_date, '%Y-%m') AS period, count(*)::BIGINT AS invoice_count,
       sum(grand_total)::DECIMAL(18,2) AS gmv,
       {half_even_div('sum(grand_total)', 2, 'count(*)', 0, 2)}::DECIMAL(18,2) AS avg_value
FROM sales_invoice WHERE docstatus = 1 GROUP BY 1
"""

SALES_TREND_WEEKLY_SQL = f"""
SELECT printf('%04d-W%02d', isoyear(posting_date), weekofyear(posting_date)) AS period,
       count(*)::BIGINT AS invoice_count, sum(grand_total)::DECIMAL(18,2) AS gmv,
       {half_even_div('sum(grand_total)', 2, 'count(*)', 0, 2)}::DECIMAL(18,2) AS avg_value
FROM sales_invoice WHERE docstatus = 1 GROUP BY 1
"""


def sales_trend_summary(
    spark: SparkSession, source, from_date=None, to_date=None, period="Monthly", territory=None
) -> DataFrame:
    """Headline values over the sales trend rows: total gmv, invoices, mean per period, best period."""
    rows = sales_trend(spark, source, from_date, to_date, period, territory)
    agg = rows.agg(
        F.sum("gmv").alias("gmv"),
        F.sum("invoice_count").alias("invoices"),
        F.count(F.lit(1)).alias("periods"),
        F.min_by("period", F.struct(-F.col("gmv"), F.col("period"))).alias("best_period"),
    )
    return agg.select(
        F.coalesce(F.col("gmv"), F.lit(0)).cast(MONEY).alias("gmv"),
        F.coalesce(F.col("invoices"), F.lit(0)).cast("bigint").alias("invoices"),
        half_even_ratio("gmv", "periods", 2).cast(MONEY).alias("avg_period_gmv"),
        F.coalesce(F.col("best_period"), F.lit("-")).alias("best_period"),
    )


SALES_TREND_SUMMARY_SQL = f"""
WITH r AS (
  SELECT strftime(posting_date, '%Y-%m') AS period, count(*) AS n, sum(grand_total) AS gmv
  FROM sales_invoice WHERE docstatus = 1 GROUP BY 1
)
SELECT coalesce(sum(gmv), 0)::DECIMAL(18,2) AS gmv, coalesce(sum(n), 0)::BIGINT AS invoices,
       {half_even_div('coalesce(sum(gmv), 0)', 2, 'count(*)', 0, 2)}::DECIMAL(18,2) AS avg_period_gmv,
       coalesce(arg_min(period, (-gmv, period)), '-') AS best_period
FROM r
"""


# --- top customers and suppliers ---------------------------------------------------

SORT_MEASURES = ("revenue", "qty", "order_count")


def top_customers(
    spark: SparkSession, source, from_date=None, to_date=None, territory=None, sort_by="revenue"
) -> DataFrame:
    """Per buyer: invoice count, line quantity and revenue, with territory and trust score.

    Revenue sums invoice headers and quantity sums lines pre-aggregated per
    invoice, so neither is multiplied by the other's rows.
    """
    from marketlens.operators.operations import trust_scores_df

    if sort_by not in SORT_MEASURES:
        sort_by = "revenue"
    t = tables(spark, source)
    inv = t.sales_invoice.where(
        (F.col("docstatus") == 1) & in_date_range("posting_date", from_date, to_date)
    ).select("name", "customer", "grand_total", F.aggregate(
        F.col("items.qty"),
        F.lit(0).cast("decimal(28,3)"),
        lambda acc, q: (acc + F.coalesce(q, F.lit(0))).cast("decimal(28,3)"),
    ).alias("inv_qty"))
    per_customer = inv.groupBy("customer").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("inv_qty").alias("qty"),
        F.sum("grand_total").alias("revenue"),
    )
    parties = t.trade_party.select(F.col("name").alias("customer"), "territory")
    scores = trust_scores_df(t).select("customer", "trust_score")
    out = per_customer.join(parties, "customer", "left").join(scores, "customer", "left")
    if territory is not None:
        out = out.where(F.col("territory") == territory)
    return out.select(
        "customer",
        "territory",
        F.col("order_count").cast("bigint").alias("order_count"),
        F.coalesce(F.col("qty"), F.lit(0)).cast(QTY).alias("qty"),
        F.col("revenue").cast(MONEY).alias("revenue"),
        F.coalesce(F.col("trust_score"), F.lit(0)).cast("int").alias("trust_score"),
    ).orderBy(F.desc(sort_by), "customer")


def _top_customers_sql() -> str:
    from marketlens.operators.operations import TRUST_SCORES_CTE

    return f"""
WITH {TRUST_SCORES_CTE},
i AS (
  SELECT customer, count(*) AS n, sum(grand_total) AS revenue,
         sum(coalesce(list_sum(list_transform(items, lambda x: coalesce(x.qty, 0))), 0)) AS qty
  FROM sales_invoice WHERE docstatus = 1 GROUP BY customer
),
tc AS (
  SELECT i.customer, p.territory, i.n::BIGINT AS order_count, i.qty::DECIMAL(18,3) AS qty, i.revenue::DECIMAL(18,2) AS revenue,
         coalesce(s.trust_score, 0)::INTEGER AS trust_score
  FROM i LEFT JOIN trade_party p ON p.name = i.customer LEFT JOIN scores s ON s.customer = i.customer
)
"""


TOP_CUSTOMERS_CTE_SQL = _top_customers_sql()

TOP_CUSTOMERS_SQL = f"{TOP_CUSTOMERS_CTE_SQL} SELECT * FROM tc"

TOP_CUSTOMERS_SERIES_SQL = f"""{TOP_CUSTOMERS_CTE_SQL}
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer) AS INTEGER) AS position, customer AS label,
       'revenue' AS series, revenue::DECIMAL(18,3) AS value
FROM tc QUALIFY position <= 10
"""


def top_customers_series(
    spark: SparkSession, source, from_date=None, to_date=None, territory=None, sort_by="revenue", top=10
) -> DataFrame:
    """Chart data: the leading rows of the top customers report by the chosen measure."""
    if sort_by not in SORT_MEASURES:
        sort_by = "revenue"
    rows = top_customers(spark, source, from_date, to_date, territory, sort_by).limit(top)
    w = Window.orderBy(F.desc(sort_by), "customer")
    return rows.select(
        F.row_number().over(w).cast("int").alias("position"),
        F.col("customer").alias("label"),
        F.lit(sort_by).alias("series"),
        F.col(sort_by).cast(QTY).alias("value"),
    )


def top_suppliers(spark: SparkSession, source, from_date=None, to_date=None, sort_by="revenue") -> DataFrame:
    """Per primary supplier: submitted order count and revenue, with its active listing count."""
    if sort_by not in ("revenue", "order_count"):
        sort_by = "revenue"
    t = tables(spark, source)
    orders = submitted_orders(t, from_date, to_date).where(not_blank("primary_supplier"))
    per_supplier = orders.groupBy("primary_supplier").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("grand_total").alias("revenue")
    )
    listings = t.listing.where(F.col("is_active")).groupBy(F.col("supplier").alias("primary_supplier")).agg(
        F.count(F.lit(1)).alias("active_listings")
    )
    return per_supplier.join(listings, "primary_supplier", "left").select(
        "primary_supplier",
        F.col("order_count").cast("bigint").alias("order_count"),
        F.col("revenue").cast(MONEY).alias("revenue"),
        F.coalesce("active_listings", F.lit(0)).cast("bigint").alias("active_listings"),
    ).orderBy(F.desc(sort_by), "primary_supplier")


TOP_SUPPLIERS_SQL = """
WITH o AS (
  SELECT primary_supplier, count(*) AS order_count, sum(grand_total) AS revenue
  FROM sales_order WHERE docstatus = 1 AND primary_supplier IS NOT NULL AND trim(primary_supplier) <> ''
  GROUP BY 1
), l AS (SELECT supplier, count(*) AS n FROM listing WHERE is_active GROUP BY 1)
SELECT o.primary_supplier, o.order_count::BIGINT AS order_count, o.revenue::DECIMAL(18,2) AS revenue,
       coalesce(l.n, 0)::BIGINT AS active_listings
FROM o LEFT JOIN l ON l.supplier = o.primary_supplier
"""


# --- territory performance -----------------------------------------------------------


def territory_performance(spark: SparkSession, source, from_date=None, to_date=None) -> DataFrame:
    """Per buyer territory: orders and gmv; net commission by invoice territory; pending exceptions.

    Orders are summed per customer before the party lookup, so the join sees one
    row per buyer instead of one per order.
    """
    t = tables(spark, source)
    per_customer = submitted_orders(t, from_date, to_date).groupBy("customer").agg(
        F.count(F.lit(1)).alias("n"), F.sum("grand_total").alias("gmv")
    )
    parties = t.trade_party.select(F.col("name").alias("customer"), F.col("territory"))
    orders = (
        per_customer.join(parties, "customer", "inner")
        .where(not_blank("territory"))
        .groupBy("territory")
        .agg(F.sum("n").alias("order_count"), F.sum("gmv").alias("gmv"))
    )
    net = commissioned_invoices(t, from_date, to_date).groupBy("territory").agg(
        F.sum("net_profit").alias("net_profit")
    )
    pending = t.territory_exception.where(F.col("workflow_state") == "Pending").groupBy(
        F.col("supplier_territory").alias("territory")
    ).agg(F.count(F.lit(1)).alias("open_exceptions"))
    return (
        orders.join(net, "territory", "left")
        .join(pending, "territory", "left")
        .select(
            "territory",
            F.col("order_count").cast("bigint").alias("order_count"),
            F.col("gmv").cast(MONEY).alias("gmv"),
            F.coalesce(F.col("net_profit"), F.lit(0)).cast(MONEY).alias("net_profit"),
            F.coalesce(F.col("open_exceptions"), F.lit(0)).cast("bigint").alias("open_exceptions"),
        )
        .orderBy(F.desc("gmv"), "territory")
    )


TERRITORY_PERFORMANCE_SQL = f"""
WITH {COMMISSION_CTE_SQL},
o AS (
  SELECT p.territory, count(*) AS order_count, sum(s.grand_total) AS gmv
  FROM sales_order s JOIN trade_party p ON p.name = s.customer
  WHERE s.docstatus = 1 AND p.territory IS NOT NULL AND trim(p.territory) <> ''
  GROUP BY 1
),
n AS (SELECT territory, sum(platform_commission - referral_commission) AS net FROM inv GROUP BY 1),
e AS (SELECT supplier_territory, count(*) AS c FROM territory_exception WHERE workflow_state = 'Pending' GROUP BY 1)
SELECT o.territory, o.order_count::BIGINT AS order_count, o.gmv::DECIMAL(18,2) AS gmv,
       coalesce(n.net, 0)::DECIMAL(18,2) AS net_profit, coalesce(e.c, 0)::BIGINT AS open_exceptions
FROM o LEFT JOIN n ON n.territory = o.territory LEFT JOIN e ON e.supplier_territory = o.territory
"""


# --- item-wise sales -------------------------------------------------------------------


def item_wise_sales(
    spark: SparkSession, source, from_date=None, to_date=None, item_code=None, territory=None
) -> DataFrame:
    """Per item over submitted invoice lines: distinct invoices, quantity, revenue, average rate."""
    t = tables(spark, source)
    lines = t.invoice_lines(["item_code", "item_name", "qty", "amount"]).where(
        (F.col("docstatus") == 1) & in_date_range("posting_date", from_date, to_date)
    )
    if item_code is not None:
        lines = lines.where(F.col("item_code") == item_code)
    if territory is not None:
        lines = lines.where(F.col("territory") == territory)
    agg = lines.groupBy("item_code").agg(
        F.min("item_name").alias("item_name"),
        F.countDistinct("parent").alias("order_count"),
        F.sum("qty").alias("qty"),
        F.sum("amount").alias("revenue"),
    )
    return agg.select(
        "item_code",
        "item_name",
        F.col("order_count").cast("bigint").alias("order_count"),
        F.col("qty").cast(QTY).alias("qty"),
        F.col("revenue").cast(MONEY).alias("revenue"),
        half_even_ratio("revenue", "qty", 2).cast(MONEY).alias("avg_rate"),
    ).orderBy(F.desc("revenue"), "item_code")


INVOICE_LINES_CTE_SQL = """
lines AS (
  SELECT i.name AS parent, i.customer, i.territory, i.docstatus, i.posting_date, i.grand_total, i.referral_code,
         l.idx, l.item_code, l.item_name, l.description, l.sales_order, l.qty, l.uom, l.rate, l.amount
  FROM sales_invoice i, unnest(i.items) AS u(l)
)
"""

ITEM_WISE_SALES_SQL = f"""
WITH {INVOICE_LINES_CTE_SQL}
SELECT item_code, min(item_name) AS item_name, count(DISTINCT parent)::BIGINT AS order_count,
       sum(qty)::DECIMAL(18,3) AS qty, sum(amount)::DECIMAL(18,2) AS revenue,
       {half_even_div('sum(amount)', 2, 'sum(qty)', 3, 2)}::DECIMAL(18,2) AS avg_rate
FROM lines WHERE docstatus = 1 GROUP BY item_code
"""


# --- order bookers ---------------------------------------------------------------------


def best_order_bookers(spark: SparkSession, source, from_date=None, to_date=None, booking_channel=None) -> DataFrame:
    """Per (booker, channel): submitted orders with a non-blank booker; revenue descending."""
    t = tables(spark, source)
    orders = submitted_orders(t, from_date, to_date).where(not_blank("booked_by"))
    if booking_channel is not None:
        orders = orders.where(F.col("booking_channel") == booking_channel)
    return (
        orders.groupBy("booked_by", "booking_channel")
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum("grand_total").cast(MONEY).alias("revenue"))
        .orderBy(F.desc("revenue"), "booked_by", "booking_channel")
    )


BEST_ORDER_BOOKERS_SQL = """
SELECT booked_by, booking_channel, count(*)::BIGINT AS order_count, sum(grand_total)::DECIMAL(18,2) AS revenue
FROM sales_order WHERE docstatus = 1 AND booked_by IS NOT NULL AND trim(booked_by) <> ''
GROUP BY booked_by, booking_channel
"""


# --- profitability -----------------------------------------------------------------------


def deal_profitability(spark: SparkSession, source, from_date=None, to_date=None, customer=None) -> DataFrame:
    """One row per submitted invoice with both commissions, net profit and margin; newest first."""
    t = tables(spark, source)
    inv = commissioned_invoices(t, from_date, to_date)
    if customer is not None:
        inv = inv.where(F.col("customer") == customer)
    return inv.select(
        "name",
        "customer",
        "posting_date",
        F.col("grand_total").cast(MONEY).alias("grand_total"),
        "platform_commission",
        "referral_commission",
        "net_profit",
        half_even_ratio("net_profit", "grand_total", 2, times=100).cast(MONEY).alias("margin_pct"),
    ).orderBy(F.desc("posting_date"), "name")


DEAL_PROFITABILITY_SQL = f"""
WITH {COMMISSION_CTE_SQL}
SELECT name, customer, posting_date, grand_total::DECIMAL(18,2) AS grand_total, platform_commission, referral_commission,
       (platform_commission - referral_commission)::DECIMAL(18,2) AS net_profit,
       {half_even_div('100 * (platform_commission - referral_commission)', 2, 'grand_total', 2, 2)}::DECIMAL(18,2) AS margin_pct
FROM inv
"""


def party_profitability(spark: SparkSession, source, from_date=None, to_date=None, territory=None) -> DataFrame:
    """Per buyer: invoices, revenue, commission, referral payout, net profit and margin."""
    t = tables(spark, source)
    inv = commissioned_invoices(t, from_date, to_date)
    if territory is not None:
        inv = inv.where(F.col("territory") == territory)
    agg = inv.groupBy("customer").agg(
        F.min("territory").alias("territory"),
        F.count(F.lit(1)).alias("invoice_count"),
        F.sum("grand_total").alias("revenue"),
        F.sum("platform_commission").alias("commission"),
        F.sum("referral_commission").alias("referral_payout"),
    )
    return _profit_columns(agg, "customer", "territory").orderBy(F.desc("net_profit"), "customer")


def _profit_columns(agg: DataFrame, *keys: str) -> DataFrame:
    net = F.col("commission") - F.col("referral_payout")
    return agg.select(
        *keys,
        F.col("invoice_count").cast("bigint").alias("invoice_count"),
        F.col("revenue").cast(MONEY).alias("revenue"),
        F.col("commission").cast(MONEY).alias("commission"),
        F.col("referral_payout").cast(MONEY).alias("referral_payout"),
        net.cast(MONEY).alias("net_profit"),
        half_even_ratio(net, "revenue", 2, times=100).cast(MONEY).alias("margin_pct"),
    )


PARTY_PROFITABILITY_SQL = f"""
WITH {COMMISSION_CTE_SQL},
p AS (
  SELECT customer, min(territory) AS territory, count(*) AS invoice_count, sum(grand_total) AS revenue,
         sum(platform_commission) AS commission, sum(referral_commission) AS referral_payout
  FROM inv GROUP BY customer
)
SELECT customer, territory, invoice_count::BIGINT AS invoice_count, revenue::DECIMAL(18,2) AS revenue,
       commission::DECIMAL(18,2) AS commission, referral_payout::DECIMAL(18,2) AS referral_payout,
       (commission - referral_payout)::DECIMAL(18,2) AS net_profit,
       {half_even_div('100 * (commission - referral_payout)', 2, 'revenue', 2, 2)}::DECIMAL(18,2) AS margin_pct
FROM p
"""


def party_profitability_totals(
    spark: SparkSession, source, from_date=None, to_date=None, territory=None
) -> DataFrame:
    """The party profitability rows followed by a 'Total' row; ratios are recomputed from the sums."""
    rows = party_profitability(spark, source, from_date, to_date, territory)
    total = rows.agg(
        F.coalesce(F.sum("invoice_count"), F.lit(0)).alias("invoice_count"),
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"),
        F.coalesce(F.sum("commission"), F.lit(0)).alias("commission"),
        F.coalesce(F.sum("referral_payout"), F.lit(0)).alias("referral_payout"),
    ).select(F.lit("Total").alias("customer"), F.lit(None).cast("string").alias("territory"), "*")
    total = _profit_columns(total, "customer", "territory")
    ordered = rows.withColumn("_is_total", F.lit(0)).unionByName(total.withColumn("_is_total", F.lit(1)))
    return ordered.orderBy("_is_total", F.desc("net_profit"), "customer").drop("_is_total")


PARTY_PROFITABILITY_TOTALS_SQL = f"""
WITH rows AS ({PARTY_PROFITABILITY_SQL}),
tot AS (
  SELECT coalesce(sum(invoice_count), 0) AS invoice_count, coalesce(sum(revenue), 0) AS revenue,
         coalesce(sum(commission), 0) AS commission, coalesce(sum(referral_payout), 0) AS referral_payout
  FROM rows
)
SELECT * FROM rows
UNION ALL
SELECT 'Total', CAST(NULL AS VARCHAR), invoice_count::BIGINT, revenue::DECIMAL(18,2), commission::DECIMAL(18,2),
       referral_payout::DECIMAL(18,2), (commission - referral_payout)::DECIMAL(18,2),
       {half_even_div('100 * (commission - referral_payout)', 2, 'revenue', 2, 2)}::DECIMAL(18,2)
FROM tot
"""


def prorated_lines(t: Tables, from_date=None, to_date=None) -> DataFrame:
    """Submitted invoice lines, each with its share of the invoice's net commission.

    share = net x amount / grand_total, half-even to cents per line (0 on a zero
    grand total). grand_total includes charges, so shares need not add up to net.
    """
    inv = commissioned_invoices(t, from_date, to_date).select(
        F.col("name").alias("parent"), "grand_total", "net_profit", "items"
    )
    lines = inv.select(
        "parent", "grand_total", "net_profit", child_fields("items", ["item_code", "item_name", "sales_order", "qty", "amount"])
    )
    share = F.coalesce(
        F.bround(
            (F.col("net_profit") * F.col("amount")).cast("decimal(38,16)")
            / F.when(F.col("grand_total") != 0, F.col("grand_total")),
            2,
        ),
        F.lit(0),
    ).cast(MONEY)
    return lines.withColumn("share", share)


def sku_profitability(spark: SparkSession, source, from_date=None, to_date=None) -> DataFrame:
    """Per item: quantity, revenue and net commission prorated from invoices to lines, with margin."""
    t = tables(spark, source)
    agg = prorated_lines(t, from_date, to_date).groupBy("item_code").agg(
        F.min("item_name").alias("item_name"),
        F.sum("qty").alias("qty"),
        F.sum("amount").alias("revenue"),
        F.sum("share").alias("net_profit"),
    )
    return agg.select(
        "item_code",
        "item_name",
        F.col("qty").cast(QTY).alias("qty"),
        F.col("revenue").cast(MONEY).alias("revenue"),
        F.col("net_profit").cast(MONEY).alias("net_profit"),
        half_even_ratio("net_profit", "revenue", 2, times=100).cast(MONEY).alias("margin_pct"),
    ).orderBy(F.desc("net_profit"), "item_code")


PRORATED_LINES_CTE_SQL = f"""
{COMMISSION_CTE_SQL},
pl AS (
  SELECT i.name AS parent, i.grand_total, l.item_code, l.item_name, l.sales_order, l.qty, l.amount,
         CAST({half_even_div('(i.platform_commission - i.referral_commission) * l.amount', 4, 'i.grand_total', 2, 2)} AS DECIMAL(18,2)) AS share
  FROM inv i, unnest(i.items) AS u(l)
)
"""

SKU_PROFITABILITY_SQL = f"""
WITH {PRORATED_LINES_CTE_SQL}
SELECT item_code, min(item_name) AS item_name, sum(qty)::DECIMAL(18,3) AS qty, sum(amount)::DECIMAL(18,2) AS revenue,
       sum(share)::DECIMAL(18,2) AS net_profit,
       {half_even_div('100 * sum(share)', 2, 'sum(amount)', 2, 2)}::DECIMAL(18,2) AS margin_pct
FROM pl GROUP BY item_code
"""


def supplier_profitability(spark: SparkSession, source, from_date=None, to_date=None) -> DataFrame:
    """Per primary supplier of the ordered goods: distinct orders, revenue and prorated net commission.

    Lines reach their supplier through the sales order they name; the order's
    status is not checked.
    """
    t = tables(spark, source)
    orders = t.sales_order.where(not_blank("primary_supplier")).select(
        F.col("name").alias("sales_order"), F.col("primary_supplier").alias("supplier")
    )
    lines = prorated_lines(t, from_date, to_date).join(orders, "sales_order", "inner")
    agg = lines.groupBy("supplier").agg(
        F.countDistinct("sales_order").alias("order_count"),
        F.sum("amount").alias("revenue"),
        F.sum("share").alias("net_profit"),
    )
    return agg.select(
        "supplier",
        F.col("order_count").cast("bigint").alias("order_count"),
        F.col("revenue").cast(MONEY).alias("revenue"),
        F.col("net_profit").cast(MONEY).alias("net_profit"),
        half_even_ratio("net_profit", "revenue", 2, times=100).cast(MONEY).alias("margin_pct"),
    ).orderBy(F.desc("net_profit"), "supplier")


SUPPLIER_PROFITABILITY_SQL = f"""
WITH {PRORATED_LINES_CTE_SQL}
SELECT s.primary_supplier AS supplier, count(DISTINCT pl.sales_order)::BIGINT AS order_count,
       sum(pl.amount)::DECIMAL(18,2) AS revenue, sum(pl.share)::DECIMAL(18,2) AS net_profit,
       {half_even_div('100 * sum(pl.share)', 2, 'sum(pl.amount)', 2, 2)}::DECIMAL(18,2) AS margin_pct
FROM pl JOIN sales_order s ON s.name = pl.sales_order
WHERE s.primary_supplier IS NOT NULL AND trim(s.primary_supplier) <> ''
GROUP BY s.primary_supplier
"""


# --- listings ------------------------------------------------------------------------------


def listing_price_comparison(spark: SparkSession, source, item=None, territory=None, supplier=None) -> DataFrame:
    """Active listings by item then rate; the territory filter also keeps blanket listings.

    Validity dates are deliberately not checked: this compares standing offers.
    """
    t = tables(spark, source)
    listings = t.listing.where(F.col("is_active"))
    if item is not None:
        listings = listings.where(F.col("item") == item)
    if supplier is not None:
        listings = listings.where(F.col("supplier") == supplier)
    if territory is not None:
        listings = listings.where((F.col("territory") == territory) | ~not_blank("territory"))
    products = t.product.select(F.col("name").alias("item"), "item_name")
    return listings.join(products, "item", "left").select(
        "name",
        "item",
        "item_name",
        "supplier",
        blank_as_null("territory").alias("territory"),
        F.col("rate").cast(MONEY).alias("rate"),
        "currency",
        "uom",
        "stock_status",
        F.col("min_order_qty").cast(QTY).alias("min_order_qty"),
        "valid_upto",
    ).orderBy("item", "rate", "name")


LISTING_PRICE_COMPARISON_SQL = """
SELECT l.name, l.item, p.item_name, l.supplier,
       CASE WHEN l.territory IS NOT NULL AND trim(l.territory) <> '' THEN l.territory END AS territory,
       l.rate::DECIMAL(18,2) AS rate, l.currency, l.uom, l.stock_status, l.min_order_qty::DECIMAL(18,3) AS min_order_qty,
       l.valid_upto
FROM listing l LEFT JOIN product p ON p.name = l.item
WHERE l.is_active
"""


# --- referral leaderboard -----------------------------------------------------------------


def referral_leaderboard(spark: SparkSession, source, referrer_type=None) -> DataFrame:
    """Every referral code, inactive ones too, with referrer, uses and earnings; highest earnings first."""
    t = tables(spark, source)
    codes = t.referral_code
    if referrer_type is not None:
        codes = codes.where(F.col("referrer_type") == referrer_type)
    counters = referral_counters_df(t)
    return codes.join(counters, "code", "left").select(
        "code",
        "referrer_type",
        F.coalesce(blank_as_null("sales_person"), F.col("sales_partner")).alias("referrer"),
        F.coalesce("times_used", F.lit(0)).cast("bigint").alias("times_used"),
        F.coalesce("total_commission_earned", F.lit(0)).cast(MONEY).alias("total_commission_earned"),
    ).orderBy(F.desc("total_commission_earned"), "code")


REFERRAL_LEADERBOARD_SQL = f"""
WITH {REFERRAL_COUNTERS_CTE_SQL}
SELECT r.code, r.referrer_type,
       coalesce(CASE WHEN r.sales_person IS NOT NULL AND trim(r.sales_person) <> '' THEN r.sales_person END, r.sales_partner) AS referrer,
       coalesce(c.times_used, 0)::BIGINT AS times_used,
       coalesce(c.total_commission_earned, 0)::DECIMAL(18,2) AS total_commission_earned
FROM referral_code r LEFT JOIN counters c USING (code)
"""


# --- field visits --------------------------------------------------------------------------


def visit_compliance(spark: SparkSession, source, from_date=None, to_date=None, sales_person=None) -> DataFrame:
    """Per field officer: planned, completed (incl. checked in) and missed visits, and compliance %."""
    t = tables(spark, source)
    visits = t.visit.where(in_date_range("visit_date", from_date, to_date))
    if sales_person is not None:
        visits = visits.where(F.col("sales_person") == sales_person)
    agg = visits.groupBy("sales_person").agg(
        F.count(F.lit(1)).alias("planned"),
        F.count_if(F.col("status").isin("Completed", "Checked In")).alias("completed"),
        F.count_if(F.col("status") == "Missed").alias("missed"),
    )
    return agg.select(
        "sales_person",
        F.col("planned").cast("bigint").alias("planned"),
        F.col("completed").cast("bigint").alias("completed"),
        F.col("missed").cast("bigint").alias("missed"),
        half_even_ratio("completed", "planned", 1, times=100).cast("decimal(5,1)").alias("compliance"),
    ).orderBy(F.desc("compliance"), "sales_person")


VISIT_COMPLIANCE_SQL = f"""
SELECT sales_person, count(*)::BIGINT AS planned,
       count(*) FILTER (WHERE status IN ('Completed', 'Checked In'))::BIGINT AS completed,
       count(*) FILTER (WHERE status = 'Missed')::BIGINT AS missed,
       {half_even_div("100 * count(*) FILTER (WHERE status IN ('Completed', 'Checked In'))", 0, 'count(*)', 0, 1)}::DECIMAL(5,1) AS compliance
FROM visit GROUP BY sales_person
"""


# --- lifecycle funnel ----------------------------------------------------------------------


def lifecycle_funnel(spark: SparkSession, source, territory=None) -> DataFrame:
    """Registered versus productive parties per role, with the conversion percentage.

    Suppliers are placed by their primary Supplier coverage (they carry no
    territory of their own) and count as productive when they are the primary
    supplier of a submitted order, standing in for purchase orders.
    """
    t = tables(spark, source)
    orders = t.sales_order.where(F.col("docstatus") == 1)
    buyers = orders.select(F.col("customer").alias("party")).distinct().withColumn("productive", F.lit(True))
    sellers = (
        orders.where(not_blank("primary_supplier"))
        .select(F.col("primary_supplier").alias("party"))
        .distinct()
        .withColumn("productive", F.lit(True))
    )
    customers = t.trade_party.select(F.col("name").alias("party"), "territory")
    if territory is not None:
        customers = customers.where(F.col("territory") == territory)
    else:
        customers = customers.select("party")
    cov = t.coverage().where((F.col("party_type") == "Supplier") & F.col("is_primary"))
    if territory is not None:
        suppliers = cov.where(F.col("territory") == territory).select("party").distinct()
    else:
        suppliers = t.trade_party.select(F.col("name").alias("party"))

    def funnel(parties: DataFrame, productive: DataFrame, role: str) -> DataFrame:
        flagged = parties.select("party").join(productive, "party", "left")
        return flagged.agg(
            F.count_if(F.col("productive").isNull()).alias("registered"),
            F.count_if(F.col("productive").isNotNull()).alias("productive"),
        ).select(F.lit(role).alias("party_type"), "*")

    rows = funnel(customers, buyers, "Customer").unionByName(funnel(suppliers, sellers, "Supplier"))
    return rows.select(
        "party_type",
        F.col("registered").cast("bigint").alias("registered"),
        F.col("productive").cast("bigint").alias("productive"),
        half_even_ratio("productive", F.col("registered") + F.col("productive"), 1, times=100)
        .cast("decimal(5,1)")
        .alias("conversion"),
    )


LIFECYCLE_FUNNEL_SQL = f"""
WITH o AS (SELECT * FROM sales_order WHERE docstatus = 1),
c AS (
  SELECT count(*) FILTER (WHERE name NOT IN (SELECT customer FROM o)) AS registered,
         count(*) FILTER (WHERE name IN (SELECT customer FROM o)) AS productive
  FROM trade_party
),
s AS (
  SELECT count(*) FILTER (WHERE name NOT IN (SELECT primary_supplier FROM o WHERE primary_supplier IS NOT NULL AND trim(primary_supplier) <> '')) AS registered,
         count(*) FILTER (WHERE name IN (SELECT primary_supplier FROM o WHERE primary_supplier IS NOT NULL AND trim(primary_supplier) <> '')) AS productive
  FROM trade_party
),
u AS (SELECT 'Customer' AS party_type, * FROM c UNION ALL SELECT 'Supplier', * FROM s)
SELECT party_type, registered::BIGINT AS registered, productive::BIGINT AS productive,
       {half_even_div('100 * productive', 0, 'registered + productive', 0, 1)}::DECIMAL(5,1) AS conversion
FROM u
"""
