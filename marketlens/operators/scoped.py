"""The portal dashboard of every restricted user, limited to the companies and customers granted to them.

Invoices and orders are summed once per company, customer and day. Users whose
grants name only companies or only customers meet sums over just those, so no
user is paired with single invoices, and many users may see the same rows.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens import params
from marketlens.functions.exprs import MONEY, day_calendar, money_or_zero, not_blank
from marketlens.operators.dashboards import PERIOD_DAYS
from marketlens.sources.store import new_run_dir, stage, write_snapshot
from marketlens.sources.tables import child_fields, tables

# What a user's grants name, and the columns their rows must then match.
SCOPES = {"company": ["company"], "customer": ["customer"], "both": ["company", "customer"]}


def user_scopes(portal_users: DataFrame) -> DataFrame:
    """``user``, ``scope`` and the ``company`` and ``customer`` pairs that the user may see; NULL where any will do.

    Only enabled users with a company or customer granted are restricted this
    way. Repeated grants count once, grants without a value not at all.
    """

    def granted(kind: str) -> Column:
        values = F.collect_set(F.when((F.col("allow") == kind) & not_blank("for_value"), F.col("for_value")))
        return F.when(F.size(values) > 0, values)

    grants = portal_users.where("enabled").select(F.col("name").alias("user"), child_fields("grants", ["allow", "for_value"]))
    users = grants.groupBy("user").agg(granted("Company").alias("companies"), granted("Customer").alias("customers"))
    scope = F.when(F.col("customers").isNull(), "company").when(F.col("companies").isNull(), "customer").otherwise("both")
    restricted = users.where("companies IS NOT NULL OR customers IS NOT NULL").withColumn("scope", scope)
    per_company = restricted.select("user", "scope", "customers", F.explode_outer("companies").alias("company"))
    return per_company.select("user", "scope", "company", F.explode_outer("customers").alias("customer"))


def seen_sums(facts: DataFrame, scopes: DataFrame, by: list[str], measures: list[str]) -> DataFrame:
    """The sums of ``measures`` that each user sees, per value of the columns ``by``."""
    sums = [F.sum(m).alias(m) for m in measures]
    parts = [
        facts.groupBy(*keys, *by).agg(*sums).join(scopes.where(F.col("scope") == scope).select("user", *keys), keys).select("user", *by, *measures)
        for scope, keys in SCOPES.items()
    ]
    return parts[0].union(parts[1]).union(parts[2]).groupBy("user", *by).agg(*sums)


def seen_payments(payments: DataFrame, invoices: DataFrame, scopes: DataFrame) -> DataFrame:
    """``received`` by each user: a payment counts once, however many of its references name a granted company.

    Payments are summed by the set of companies whose invoices they name, of
    which there are few, and each user takes every set with a granted company.
    """
    named = payments.select(F.col("name").alias("payment"), child_fields("references", ["reference_doctype", "reference_name"]))
    named = named.where(F.col("reference_doctype") == "Sales Invoice").join(invoices.select(F.col("name").alias("reference_name"), "company"), "reference_name")
    companies = named.groupBy("payment").agg(F.array_sort(F.collect_set("company")).alias("companies"))
    facts = payments.select(F.col("name").alias("payment"), F.col("party").alias("customer"), F.col("received_amount").alias("received"))
    by_set = facts.join(companies, "payment").groupBy("companies", "customer").agg(F.sum("received").alias("received"))
    parts = [facts.groupBy("customer").agg(F.sum("received").alias("received")).join(scopes.where("scope = 'customer'"), "customer").select("user", "received")]
    for scope, keys in (("company", []), ("both", ["customer"])):
        sets = by_set.groupBy("companies", *keys).agg(F.sum("received").alias("received"))
        met = sets.withColumn("company", F.explode("companies")).join(scopes.where(F.col("scope") == scope).select("user", "company", *keys), ["company", *keys])
        parts.append(met.dropDuplicates(["user", "companies", *keys]).select("user", "received"))
    return parts[0].union(parts[1]).union(parts[2]).groupBy("user").agg(F.sum("received").alias("received"))


def top_seen(sums: DataFrame, name: str, top: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("user").orderBy(F.desc("total"), name)).cast("int")
    return sums.withColumn("rank", rank).where(F.col("rank") <= top)


def seen_invoices(invoices: DataFrame, scopes: DataFrame, top: int) -> DataFrame:
    """Each user's ``top`` newest invoices: the newest of each company, customer or pair first, then of the user."""
    newest = [F.desc("posting_date"), F.col("name")]
    parts = []
    for scope, keys in SCOPES.items():
        first = invoices.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*newest))).where(F.col("rank") <= top)
        held = scopes.where(F.col("scope") == scope).select("user", *(F.col(k).alias(f"granted_{k}") for k in keys))
        match = [F.col(k) == F.col(f"granted_{k}") for k in keys]
        parts.append(first.join(held, match).select("user", *invoices.columns))
    whole = parts[0].union(parts[1]).union(parts[2])
    rank = F.row_number().over(Window.partitionBy("user").orderBy(*newest)).cast("int")
    return whole.withColumn("rank", rank).where(F.col("rank") <= top)


def scoped_dashboards(spark: SparkSession, source, as_of=params.AS_OF, range_="30d", out_dir: str | None = None) -> DataFrame:
    """Sales, orders, payments received and outstanding since the range's start, as each restricted user sees them.

    The figures are those of ``dashboards.period_kpis`` over the rows the user
    may see. The other parts of the dashboard, limited the same way, are written
    beside them: ``daily_sales``, ``top_territories``, ``top_distributors`` and
    ``recent_invoices`` under ``out_dir``, by default a fresh run folder.
    """
    t = tables(spark, source)
    days = PERIOD_DAYS.get(range_, 30)
    start = as_of - timedelta(days=days)
    work = new_run_dir(spark, "scoped_dashboards")
    out_dir = out_dir or f"{work}/result"
    scopes = stage(spark, user_scopes(t.portal_user), work)
    users = scopes.select("user").distinct()

    submitted = t.sales_invoice.where(F.col("docstatus") == 1)
    invoices = submitted.where(F.col("posting_date") >= F.lit(start)).groupBy("company", "customer", F.col("posting_date").alias("day"))
    invoices = stage(spark, invoices.agg(F.sum("grand_total").alias("total"), F.sum("outstanding_amount").alias("outstanding")), work)
    orders = t.sales_order.where((F.col("docstatus") == 1) & (F.col("transaction_date") >= F.lit(start))).groupBy("company", "customer")
    orders = stage(spark, orders.agg(F.sum("grand_total").alias("total"), F.count(F.lit(1)).alias("orders")), work)
    payments = t.payment.where((F.col("payment_type") == "Receive") & (F.col("docstatus") == 1) & (F.col("posting_date") >= F.lit(start)))

    daily = seen_sums(invoices.where(F.col("day") > F.lit(start)).where(F.col("day") <= F.lit(as_of)), scopes, ["day"], ["total"])
    every_day = users.crossJoin(F.broadcast(day_calendar(spark, start + timedelta(days=1), as_of)))
    daily = every_day.join(daily, ["user", "day"], "left").select("user", "day", F.date_format("day", "dd MMM").alias("label"), money_or_zero("total").alias("total"))
    write_snapshot(daily, f"{out_dir}/daily_sales")

    homes = t.trade_party.where(not_blank("territory")).select(F.col("name").alias("customer"), "territory")
    territories = top_seen(seen_sums(invoices.join(homes, "customer"), scopes, ["territory"], ["total"]), "territory", 5)
    write_snapshot(territories.select("user", "rank", "territory", F.col("total").cast(MONEY).alias("total")), f"{out_dir}/top_territories")
    sellers = top_seen(seen_sums(orders.withColumn("seller", F.col("company")), scopes, ["seller"], ["total", "orders"]), "seller", 5)
    write_snapshot(sellers.select("user", "rank", F.col("seller").alias("company"), F.col("total").cast(MONEY).alias("total"), "orders"), f"{out_dir}/top_distributors")
    columns = ["name", "customer", "posting_date", "grand_total", "outstanding_amount", "status"]
    write_snapshot(seen_invoices(submitted.select("company", *columns), scopes, 20).select("user", "rank", *columns), f"{out_dir}/recent_invoices")

    figures = users.join(seen_sums(invoices, scopes, [], ["total", "outstanding"]), "user", "left")
    figures = figures.join(seen_sums(orders, scopes, [], ["orders"]), "user", "left").join(seen_payments(payments, t.sales_invoice, scopes), "user", "left")
    return write_snapshot(
        figures.select(
            "user", money_or_zero("total").alias("sales"), F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
            money_or_zero("received").alias("received"), money_or_zero("outstanding").alias("outstanding"),
        ),
        f"{out_dir}/figures",
    )


def _granted(kind: str) -> str:
    return f"list_distinct(flatten(list(list_transform(list_filter(grants, lambda g: g.allow = '{kind}' AND trim(g.for_value) <> ''), lambda g: g.for_value))))"


_SEES = "(len(u.companies) = 0 OR list_contains(u.companies, {0}.company)) AND (len(u.customers) = 0 OR list_contains(u.customers, {0}.customer))"

SCOPED_DASHBOARDS_SQL = f"""
WITH u AS (
  SELECT name, {_granted('Company')} AS companies, {_granted('Customer')} AS customers
  FROM portal_user WHERE enabled GROUP BY name HAVING len(companies) + len(customers) > 0
),
i AS (
  SELECT u.name, sum(i.grand_total) AS sales, sum(i.outstanding_amount) AS outstanding FROM u JOIN sales_invoice i ON {_SEES.format('i')}
  WHERE i.docstatus = 1 AND i.posting_date >= DATE '2025-12-01' GROUP BY 1
),
o AS (
  SELECT u.name, count(*) AS orders FROM u JOIN sales_order o ON {_SEES.format('o')}
  WHERE o.docstatus = 1 AND o.transaction_date >= DATE '2025-12-01' GROUP BY 1
),
r AS (SELECT name, unnest("references") AS ref FROM payment),
c AS (SELECT r.name, list(DISTINCT i.company) AS companies FROM r JOIN sales_invoice i ON i.name = r.ref.reference_name WHERE r.ref.reference_doctype = 'Sales Invoice' GROUP BY 1),
p AS (
  SELECT u.name, sum(p.received_amount) AS received FROM u CROSS JOIN payment p LEFT JOIN c ON c.name = p.name
  WHERE p.docstatus = 1 AND p.payment_type = 'Receive' AND p.posting_date >= DATE '2025-12-01'
    AND (len(u.customers) = 0 OR list_contains(u.customers, p.party)) AND (len(u.companies) = 0 OR list_has_any(u.companies, c.companies))
  GROUP BY 1
)
SELECT u.name AS "user", coalesce(i.sales, 0)::DECIMAL(18,2) AS sales, coalesce(o.orders, 0)::BIGINT AS orders,
       coalesce(p.received, 0)::DECIMAL(18,2) AS received, coalesce(i.outstanding, 0)::DECIMAL(18,2) AS outstanding
FROM u LEFT JOIN i USING (name) LEFT JOIN o USING (name) LEFT JOIN p USING (name)
"""
