"""Order to cash: invoice submitted orders, assign follow-ups, accrue commissions and post the journal.

A submitted order qualifies once it no longer awaits a supplier and no draft or
submitted invoice line names it. New invoices are appended to the invoice
target keyed by sales order, and journal legs to the ledger keyed by (voucher,
leg), so a rerun (or a replayed order) writes nothing twice. Each call returns
the invoices it newly wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import params
from marketlens.functions.exprs import MONEY, blank_as_null
from marketlens.operators.finance import commission_legs, journal_accounts, with_commissions
from marketlens.operators.territory import TERRITORY_COORDINATOR_CTE_SQL, territory_coordinator_df
from marketlens.sources.store import append_if_absent, append_with_dependents, new_run_dir
from marketlens.sources.tables import Tables, tables

INVOICE_KEY = ["sales_order"]


def invoiced_orders(invoices: DataFrame) -> DataFrame:
    """Sales orders named by a line of a draft or submitted invoice."""
    return (
        invoices.where(F.col("docstatus").isin(0, 1))
        .select(F.explode(F.col("items.sales_order")).alias("sales_order"))
        .where(F.col("sales_order").isNotNull())
        .distinct()
    )


def invoices_to_create(orders: DataFrame, invoices: DataFrame) -> DataFrame:
    """One invoice row per qualifying order: party, company, code, date, total and the order's lines."""
    qualifying = orders.where((F.col("docstatus") == 1) & ~F.col("needs_supplier_assignment"))
    fresh = qualifying.join(invoiced_orders(invoices), qualifying["name"] == F.col("sales_order"), "left_anti")
    return fresh.select(
        F.col("name").alias("sales_order"),
        F.concat(F.lit("SINV-"), F.col("name")).alias("invoice"),
        "customer",
        "company",
        blank_as_null("referral_code").alias("referral_code"),
        F.col("transaction_date").alias("posting_date"),
        F.col("grand_total").cast(MONEY).alias("grand_total"),
        F.size("items").cast("int").alias("line_count"),
        F.lit(1).alias("docstatus"),
        "items",
    )


AUTO_INVOICE_COLUMNS = ["sales_order", "customer", "company", "referral_code", "posting_date", "grand_total", "line_count"]


def auto_invoices(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Create one submitted invoice per qualifying order, with the order's lines; returns the invoices written."""
    t = tables(spark, source)
    out_dir = out_dir or new_run_dir(spark, "auto_invoices")
    new = invoices_to_create(t.sales_order, t.sales_invoice)
    written = append_if_absent(spark, new, f"{out_dir}/invoices", INVOICE_KEY)
    return written.select(*AUTO_INVOICE_COLUMNS)


QUALIFYING_ORDERS_CTE_SQL = """
qo AS (
  SELECT s.* FROM sales_order s
  WHERE s.docstatus = 1 AND NOT s.needs_supplier_assignment
    AND s.name NOT IN (SELECT x.sales_order FROM sales_invoice i, unnest(i.items) AS u(x)
                       WHERE i.docstatus IN (0, 1) AND x.sales_order IS NOT NULL)
)
"""

AUTO_INVOICES_SQL = f"""
WITH {QUALIFYING_ORDERS_CTE_SQL}
SELECT name AS sales_order, customer, company, CASE WHEN trim(referral_code) <> '' THEN referral_code END AS referral_code,
       transaction_date AS posting_date, grand_total::DECIMAL(18,2) AS grand_total, len(items)::INTEGER AS line_count
FROM qo
"""


def followup_tasks(new_invoices: DataFrame, coordinators: DataFrame) -> DataFrame:
    return new_invoices.select("sales_order", "customer").join(
        coordinators.select("customer", F.col("coordinator").alias("assignee")), "customer", "left"
    ).select(
        "sales_order",
        "customer",
        "assignee",
        F.lit("Medium").alias("priority"),
        F.when(F.col("assignee").isNull(), F.lit("no territory coordinator")).alias("warning"),
    )


def invoice_followup_tasks(spark: SparkSession, source) -> DataFrame:
    """A Medium-priority follow-up per new auto-invoice for the buyer's territory coordinator, or a warning."""
    t = tables(spark, source)
    new = invoices_to_create(t.sales_order, t.sales_invoice)
    return followup_tasks(new, territory_coordinator_df(t))


INVOICE_FOLLOWUP_TASKS_SQL = f"""
WITH {QUALIFYING_ORDERS_CTE_SQL}, {TERRITORY_COORDINATOR_CTE_SQL}
SELECT qo.name AS sales_order, qo.customer, tc.coordinator AS assignee, 'Medium' AS priority,
       CASE WHEN tc.coordinator IS NULL THEN 'no territory coordinator' END AS warning
FROM qo LEFT JOIN tc ON tc.customer = qo.customer
"""


ORDER_TO_CASH_COLUMNS = [
    "sales_order", "customer", "company", "posting_date", "grand_total", "platform_commission", "referral_commission",
]


def commissioned_new_invoices(t: Tables, orders: DataFrame, invoices: DataFrame, rate=params.PLATFORM_RATE) -> DataFrame:
    return with_commissions(invoices_to_create(orders, invoices), t.referral_code, rate)


def post_order_to_cash(spark: SparkSession, t: Tables, new: DataFrame, out_dir: str) -> DataFrame:
    """Appends invoices and their commission legs; returns the invoices newly written."""

    def legs(fresh: DataFrame) -> DataFrame:
        # A company's first invoices have accounts too.
        return commission_legs(fresh.withColumnRenamed("invoice", "name"), journal_accounts(spark, fresh))

    return append_with_dependents(spark, new, f"{out_dir}/invoices", INVOICE_KEY, [(legs, f"{out_dir}/journal", ["voucher", "leg"])])


def order_to_cash(spark: SparkSession, source, out_dir: str | None = None, rate=params.PLATFORM_RATE) -> DataFrame:
    """Invoice every qualifying order, accrue platform and referral commission and post the journal.

    Writes ``<out_dir>/invoices`` (with the order's lines) and
    ``<out_dir>/journal``; returns the invoices newly written, so a rerun on
    the same folder returns no rows.
    """
    t = tables(spark, source)
    out_dir = out_dir or new_run_dir(spark, "order_to_cash")
    new = commissioned_new_invoices(t, t.sales_order, t.sales_invoice, rate)
    return post_order_to_cash(spark, t, new, out_dir).select(*ORDER_TO_CASH_COLUMNS)


def _order_to_cash_sql() -> str:
    from marketlens.operators.finance import COMMISSION_CTE_SQL

    rates = COMMISSION_CTE_SQL.split("inv AS (")[0].rstrip().rstrip(",")
    return f"""
WITH {QUALIFYING_ORDERS_CTE_SQL}, {rates}
SELECT qo.name AS sales_order, qo.customer, qo.company, qo.transaction_date AS posting_date, qo.grand_total::DECIMAL(18,2) AS grand_total,
       CAST(round_even(qo.grand_total * CAST(2 AS DECIMAL(9,4)) * 0.01, 2) AS DECIMAL(18,2)) AS platform_commission,
       CAST(round_even(qo.grand_total * CAST(coalesce(r.rate, 0) AS DECIMAL(9,4)) * 0.01, 2) AS DECIMAL(18,2)) AS referral_commission
FROM qo LEFT JOIN rates r ON r.code = CASE WHEN trim(qo.referral_code) <> '' THEN qo.referral_code END
"""


ORDER_TO_CASH_SQL = _order_to_cash_sql()
