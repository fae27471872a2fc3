"""Headline summaries, chart series and grand-total rows for every report.

Each is a second pass over a report's (already aggregated, small) rows: a
global aggregate for the summary, an ordered limit for the series, a union
with a global aggregate for the totals row. Ratios in totals and summaries are
recomputed from the summed parts, never summed themselves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.exprs import half_even_ratio
from marketlens.functions.sqltext import half_even_div
from marketlens.operators import fulfilment, reports
from marketlens.sources.tables import tables


def _count() -> Column:
    return F.count(F.lit(1))


def _pct(num: str, den: str, scale: int = 1) -> Column:
    return half_even_ratio(F.sum(num), F.sum(den), scale, times=100)


# report -> (query, summary metrics as column builders, series (measure or several drawn side by side, label, top k or None
# for all rows, and an order other than the highest first measure first))
REPORTS = {
    "gmv_commission_summary": (
        reports.gmv_commission_summary,
        {
            "invoices": lambda: F.sum("invoice_count"),
            "gmv": lambda: F.sum("gmv"),
            "platform_commission": lambda: F.sum("platform_commission"),
            "referral_commission": lambda: F.sum("referral_commission"),
        },
        ("gmv", "company", None),
    ),
    "top_customers": (
        reports.top_customers,
        {
            "customers": lambda: _count(),
            "revenue": lambda: F.sum("revenue"),
            "orders": lambda: F.sum("order_count"),
        },
        ("revenue", "customer", 10),
    ),
    "top_suppliers": (
        reports.top_suppliers,
        {
            "suppliers": lambda: _count(),
            "revenue": lambda: F.sum("revenue"),
            "orders": lambda: F.sum("order_count"),
        },
        ("revenue", "primary_supplier", 10),
    ),
    "territory_performance": (
        reports.territory_performance,
        {
            "territories": lambda: _count(),
            "gmv": lambda: F.sum("gmv"),
            "net_profit": lambda: F.sum("net_profit"),
            "open_exceptions": lambda: F.sum("open_exceptions"),
        },
        ("gmv", "territory", 10),
    ),
    "item_wise_sales": (
        reports.item_wise_sales,
        {
            "items": lambda: _count(),
            "qty": lambda: F.sum("qty"),
            "revenue": lambda: F.sum("revenue"),
        },
        ("revenue", lambda: F.coalesce(F.col("item_name"), F.col("item_code")), 10),
    ),
    "best_order_bookers": (
        reports.best_order_bookers,
        {
            "pairs": lambda: _count(),
            "orders": lambda: F.sum("order_count"),
            "revenue": lambda: F.sum("revenue"),
        },
        ("revenue", "booked_by", 10),
    ),
    "deal_profitability": (
        reports.deal_profitability,
        {
            "deal_value": lambda: F.sum("grand_total"),
            "commission": lambda: F.sum("platform_commission"),
            "payout": lambda: F.sum("referral_commission"),
            "net_profit": lambda: F.sum("net_profit"),
        },
        ("net_profit", "name", 15, lambda: [F.desc("posting_date"), F.col("name")]),
    ),
    "party_profitability": (
        reports.party_profitability,
        {
            "customers": lambda: _count(),
            "revenue": lambda: F.sum("revenue"),
            "net_profit": lambda: F.sum("net_profit"),
        },
        ("net_profit", "customer", 10),
    ),
    "sku_profitability": (
        reports.sku_profitability,
        {
            "items": lambda: _count(),
            "revenue": lambda: F.sum("revenue"),
            "net_profit": lambda: F.sum("net_profit"),
        },
        ("net_profit", "item_code", 10),
    ),
    "supplier_profitability": (
        reports.supplier_profitability,
        {
            "suppliers": lambda: _count(),
            "revenue": lambda: F.sum("revenue"),
            "net_profit": lambda: F.sum("net_profit"),
        },
        ("net_profit", "supplier", 10),
    ),
    "listing_price_comparison": (
        reports.listing_price_comparison,
        {
            "listings": lambda: _count(),
            "items": lambda: F.countDistinct("item"),
            "suppliers": lambda: F.countDistinct("supplier"),
        },
        ("listings", "supplier", 10),
    ),
    "referral_leaderboard": (
        reports.referral_leaderboard,
        {
            "codes": lambda: _count(),
            "uses": lambda: F.sum("times_used"),
            "commission": lambda: F.sum("total_commission_earned"),
        },
        ("total_commission_earned", lambda: F.coalesce(F.col("referrer"), F.col("code")), 10),
    ),
    "visit_compliance": (
        reports.visit_compliance,
        {
            "planned": lambda: F.sum("planned"),
            "completed": lambda: F.sum("completed"),
            "missed": lambda: F.sum("missed"),
            "compliance": lambda: _pct("completed", "planned"),
        },
        ("compliance", "sales_person", 10),
    ),
    "lifecycle_funnel": (
        reports.lifecycle_funnel,
        {
            "registered": lambda: F.sum("registered"),
            "productive": lambda: F.sum("productive"),
            "conversion": lambda: half_even_ratio(F.sum("productive"), F.sum("registered") + F.sum("productive"), 1, times=100),
        },
        (("productive", "registered"), "party_type", None),
    ),
    "sales_trend": (
        reports.sales_trend,
        {
            "gmv": lambda: F.sum("gmv"),
            "invoices": lambda: F.sum("invoice_count"),
        },
        ("gmv", "period", None, lambda: [F.col("period")]),
    ),
}


# Reports whose chart shows groups of their rows.
CHART_ROWS = {
    "listing_price_comparison": lambda rows: rows.groupBy("supplier").agg(_count().alias("listings")),
}


def report_summary_df(name: str, rows: DataFrame) -> DataFrame:
    """One row per headline value of a report: (report, metric, value)."""
    metrics = REPORTS[name][1]
    agg = rows.agg(*[expr().alias(m) for m, expr in metrics.items()])
    return agg.select(
        F.inline(F.array(*[
            F.struct(F.lit(name).alias("report"), F.lit(m).alias("metric"), F.col(m).cast("decimal(20,3)").alias("value"))
            for m in metrics
        ]))
    )


def report_series_df(name: str, rows: DataFrame) -> DataFrame:
    """Chart data: a report's first rows in its chart's order, as (report, position, label, series, value)."""
    measures, label, top, *order = REPORTS[name][2]
    measures = [measures] if isinstance(measures, str) else measures
    label_col = F.col(label) if isinstance(label, str) else label()
    ordered = CHART_ROWS.get(name, lambda r: r)(rows).withColumn("_label", label_col.cast("string"))
    w = Window.orderBy(*(order[0]() if order else [F.desc(measures[0]), F.col("_label")]))
    ranked = ordered.withColumn("position", F.row_number().over(w).cast("int"))
    if top is not None:
        ranked = ranked.where(F.col("position") <= top)
    values = [F.struct(F.lit(m).alias("series"), F.col(m).cast("decimal(20,3)").alias("value")) for m in measures]
    return ranked.select(F.lit(name).alias("report"), "position", F.col("_label").alias("label"), F.inline(F.array(*values)))


def report_summary(spark: SparkSession, source) -> DataFrame:
    """Headline values of every report at its default parameters, one row per (report, metric)."""
    t = tables(spark, source)
    out = None
    for name, (query, _, _) in REPORTS.items():
        part = report_summary_df(name, query(spark, t))
        out = part if out is None else out.unionByName(part)
    return out


def report_series(spark: SparkSession, source) -> DataFrame:
    """Chart series of every report at its default parameters."""
    t = tables(spark, source)
    out = None
    for name, (query, _, _) in REPORTS.items():
        part = report_series_df(name, query(spark, t))
        out = part if out is None else out.unionByName(part)
    return out


def with_total_row(
    rows: DataFrame, key: str, additive: list[str], ratios: dict[str, Column] | None = None, counted: DataFrame | None = None,
    order: list[Column] | None = None,
) -> DataFrame:
    """Appends a 'Total' row: additive columns summed, ratio columns recomputed from the sums, other columns NULL.

    ``counted`` is a one-row frame of totals that are not sums, such as distinct
    counts. Rows come in ``order`` (by ``key`` when omitted), the total last.
    """
    ratios = ratios or {}
    sums = rows.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(rows.schema[c].dataType).alias(c) for c in additive])
    given = list(additive)
    if counted is not None:
        sums, given = sums.crossJoin(counted), given + counted.columns
    total_cols = []
    for field in rows.schema.fields:
        c = field.name
        if c == key:
            total_cols.append(F.lit("Total").alias(c))
        elif c in given:
            total_cols.append(F.col(c).cast(field.dataType).alias(c))
        elif c in ratios:
            total_cols.append(ratios[c].cast(field.dataType).alias(c))
        else:
            total_cols.append(F.lit(None).cast(field.dataType).alias(c))
    total = sums.select(*total_cols)
    both = rows.withColumn("_total", F.lit(0)).unionByName(total.withColumn("_total", F.lit(1)))
    return both.orderBy("_total", *(order or [F.col(key)])).drop("_total")


def visit_compliance_totals(spark: SparkSession, source) -> DataFrame:
    """The visit compliance report with its total row; overall compliance is taken from the totals."""
    rows = reports.visit_compliance(spark, source)
    return with_total_row(rows, "sales_person", ["planned", "completed", "missed"],
                          {"compliance": half_even_ratio("completed", "planned", 1, times=100)})


def item_wise_sales_totals(spark: SparkSession, source) -> DataFrame:
    """The item-wise sales report with its total row; the average rate is recomputed from total revenue and quantity.

    An invoice with several items counts once in the total.
    """
    t = tables(spark, source)
    invoices = t.sales_invoice.where((F.col("docstatus") == 1) & (F.size("items") > 0)).agg(F.countDistinct("name").alias("order_count"))
    return with_total_row(reports.item_wise_sales(spark, t), "item_code", ["qty", "revenue"], {"avg_rate": half_even_ratio("revenue", "qty", 2)},
                          invoices, [F.desc("revenue"), F.col("item_code")])


# Reports with a line of grand totals: their query, the columns that add up, and the ratios recomputed from the
# totals as (100 or 1 times) one total by another, rounded to some decimals.
TOTALLED = {
    "gmv_commission_summary": (reports.gmv_commission_summary, ("invoice_count", "gmv", "platform_commission", "referral_commission"), {}),
    "sales_trend": (reports.sales_trend, ("invoice_count", "gmv"), {"avg_value": (1, "gmv", "invoice_count", 2)}),
    "top_customers": (reports.top_customers, ("order_count", "qty", "revenue"), {}),
    "top_suppliers": (reports.top_suppliers, ("order_count", "revenue", "active_listings"), {}),
    "territory_performance": (reports.territory_performance, ("order_count", "gmv", "net_profit", "open_exceptions"), {}),
    "best_order_bookers": (reports.best_order_bookers, ("order_count", "revenue"), {}),
    "deal_profitability": (
        reports.deal_profitability, ("grand_total", "platform_commission", "referral_commission", "net_profit"), {"margin_pct": (100, "net_profit", "grand_total", 2)},
    ),
    "sku_profitability": (reports.sku_profitability, ("qty", "revenue", "net_profit"), {"margin_pct": (100, "net_profit", "revenue", 2)}),
    "supplier_profitability": (reports.supplier_profitability, ("order_count", "revenue", "net_profit"), {"margin_pct": (100, "net_profit", "revenue", 2)}),
    "referral_leaderboard": (reports.referral_leaderboard, ("times_used", "total_commission_earned"), {}),
    "courier_performance": (fulfilment.courier_outcomes, ("bookings", "delivered", "failed", "returned"), {"delivered_pct": (100, "delivered", "bookings", 1)}),
}


def report_totals(spark: SparkSession, source) -> DataFrame:
    """The grand totals of every report in ``TOTALLED``, one row per report and column; 0 where a report has no rows."""
    t = tables(spark, source)
    parts = []
    for name, (query, sums, ratios) in TOTALLED.items():
        totals = query(spark, t).agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums))
        values = {c: F.col(c) for c in sums} | {c: half_even_ratio(num, den, scale, times=times) for c, (times, num, den, scale) in ratios.items()}
        rows = F.array(*(F.struct(F.lit(c).alias("measure"), v.cast("decimal(18,3)").alias("value")) for c, v in values.items()))
        parts.append(totals.select(F.lit(name).alias("report"), F.inline(rows)))
    return reduce(DataFrame.union, parts)


def _report_totals_sql() -> str:
    couriers = """SELECT count(*) AS bookings, count(*) FILTER (b.status = 'Delivered') AS delivered, count(*) FILTER (b.status = 'Failed') AS failed,
                  count(*) FILTER (b.status = 'Returned') AS returned FROM delivery_note d, unnest(d.bookings) AS u(b)"""
    parts = []
    for name, (_, sums, ratios) in TOTALLED.items():
        rows = couriers if name == "courier_performance" else getattr(reports, f"{name.upper()}_SQL")
        scale = lambda c: 0 if c in ("invoice_count", "bookings", "delivered") else 2
        values = {c: f"coalesce(sum({c}), 0)" for c in sums}
        values |= {c: half_even_div(f"{times} * sum({num})", scale(num), f"sum({den})", scale(den), digits) for c, (times, num, den, digits) in ratios.items()}
        cells = ", ".join(f"{{'measure': '{c}', 'value': ({v})::DECIMAL(18,3)}}" for c, v in values.items())
        parts.append(f"SELECT '{name}' AS report, m.measure, m.value FROM (SELECT unnest([{cells}]) AS m FROM ({rows}))")
    return " UNION ALL ".join(parts)


REPORT_TOTALS_SQL = _report_totals_sql()


def operations_charts(spark: SparkSession, source) -> DataFrame:
    """Chart points of the listing, courier and lifecycle reports: listings per leading supplier, delivery rates, and registered against productive parties."""
    t = tables(spark, source)
    ranked = lambda label: F.row_number().over(Window.orderBy(F.desc("value"), F.asc_nulls_last(label)))
    point = lambda report, series, position, label: [F.lit(report).alias("report"), F.lit(series).alias("series"), position.cast("int").alias("position"), F.col(label).alias("label"), F.col("value").cast("decimal(18,3)").alias("value")]
    offers = t.listing.where("is_active").groupBy("supplier").agg(_count().alias("value")).orderBy(F.desc("value"), "supplier").limit(10)
    couriers = fulfilment.courier_outcomes(spark, t).withColumn("value", F.col("delivered_pct"))
    funnel = reports.lifecycle_funnel(spark, t)
    role = F.when(F.col("party_type") == "Customer", 1).otherwise(2)
    parts = [
        offers.select(*point("listing_price_comparison", "listings", ranked("supplier"), "supplier")),
        couriers.select(*point("courier_performance", "delivered_pct", ranked("courier_partner"), "courier_partner")),
        *(funnel.withColumn("value", F.col(c)).select(*point("lifecycle_funnel", c, role, "party_type")) for c in ("registered", "productive")),
    ]
    return reduce(DataFrame.union, parts)


OPERATIONS_CHARTS_SQL = f"""
WITH l AS (SELECT supplier, count(*) AS n FROM listing WHERE is_active GROUP BY 1 ORDER BY n DESC, supplier LIMIT 10),
c AS (
  SELECT b.courier_partner AS courier, {half_even_div("100 * count(*) FILTER (b.status = 'Delivered')", 0, "count(*)", 0, 1)} AS pct
  FROM delivery_note d, unnest(d.bookings) AS u(b) GROUP BY 1
),
f AS ({reports.LIFECYCLE_FUNNEL_SQL})
SELECT 'listing_price_comparison' AS report, 'listings' AS series, row_number() OVER (ORDER BY n DESC, supplier)::INTEGER AS position, supplier AS label, n::DECIMAL(18,3) AS value FROM l
UNION ALL SELECT 'courier_performance', 'delivered_pct', row_number() OVER (ORDER BY pct DESC, courier NULLS LAST), courier, pct FROM c
UNION ALL SELECT 'lifecycle_funnel', 'registered', CASE party_type WHEN 'Customer' THEN 1 ELSE 2 END, party_type, registered FROM f
UNION ALL SELECT 'lifecycle_funnel', 'productive', CASE party_type WHEN 'Customer' THEN 1 ELSE 2 END, party_type, productive FROM f
"""
