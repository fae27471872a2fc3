"""What buyers owe: statements of account, receipts matched with open invoices, stored balances checked, and overdue amounts by age."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens import params
from marketlens.functions.exprs import MONEY, as_date, money_or_zero, not_blank
from marketlens.operators.documents import vouchers
from marketlens.sources.store import new_run_dir, stage, write_once, write_snapshot
from marketlens.sources.tables import Tables, child_fields, tables

AGES = {"not_due": (None, 0), "days_1_30": (1, 30), "days_31_60": (31, 60), "days_61_90": (61, 90), "days_over_90": (91, None)}


def invoice_allocations(payments: DataFrame) -> DataFrame:
    """``payment``, ``invoice`` and the signed ``amount`` of every allocation: receipts add, refunds take away."""
    sign = F.when(F.col("payment_type") == "Receive", 1).when(F.col("payment_type") == "Pay", -1)
    counted = payments.where(F.col("docstatus") == 1).where(sign.isNotNull())
    refs = counted.select(F.col("name").alias("payment"), sign.alias("sign"), child_fields("references", ["reference_doctype", "reference_name", "allocated_amount"]))
    return refs.where(F.col("reference_doctype") == "Sales Invoice").select(
        "payment", F.col("reference_name").alias("invoice"), (F.coalesce("allocated_amount", F.lit(0)) * F.col("sign")).cast(MONEY).alias("amount")
    )


def reconcile_payments(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Each submitted invoice's stored outstanding amount against what its payments leave open.

    Allocations that name no submitted invoice are written to
    ``unmatched_allocations`` under ``out_dir``, a fresh run folder by default.
    """
    t = tables(spark, source)
    out_dir = out_dir or new_run_dir(spark, "reconcile_payments")
    allocations = stage(spark, invoice_allocations(t.payment), f"{out_dir}/_allocations")
    invoices = t.sales_invoice.where(F.col("docstatus") == 1).select(F.col("name").alias("invoice"), "customer", F.col("grand_total").cast(MONEY).alias("grand_total"), "outstanding_amount")
    write_snapshot(allocations.join(invoices.select("invoice"), "invoice", "left_anti"), f"{out_dir}/unmatched_allocations")
    paid = allocations.groupBy("invoice").agg(F.sum("amount").alias("paid"))
    rows = invoices.join(paid, "invoice", "left").withColumn("paid", money_or_zero("paid")).withColumn("expected", (F.col("grand_total") - F.col("paid")).cast(MONEY))
    difference = (F.coalesce("outstanding_amount", F.lit(0)) - F.col("expected")).cast(MONEY)
    status = F.when(F.col("outstanding_amount").isNull(), "unrecorded").when(difference == 0, "matched").otherwise("mismatch")
    return rows.select(
        "invoice", "customer", "grand_total", "paid", "expected", F.col("outstanding_amount").cast(MONEY).alias("outstanding"),
        difference.alias("difference"), status.alias("status"),
    )


RECONCILE_PAYMENTS_SQL = """
WITH a AS (
  SELECT r.reference_name AS invoice, sum(CASE p.payment_type WHEN 'Receive' THEN 1 ELSE -1 END * coalesce(r.allocated_amount, 0)) AS paid
  FROM payment p, unnest(p."references") AS u(r)
  WHERE p.docstatus = 1 AND p.payment_type IN ('Receive', 'Pay') AND r.reference_doctype = 'Sales Invoice' GROUP BY 1
),
i AS (SELECT i.*, coalesce(a.paid, 0) AS paid, i.grand_total - coalesce(a.paid, 0) AS expected FROM sales_invoice i LEFT JOIN a ON a.invoice = i.name WHERE docstatus = 1)
SELECT name AS invoice, customer, grand_total::DECIMAL(18,2) AS grand_total, paid::DECIMAL(18,2) AS paid, expected::DECIMAL(18,2) AS expected,
       outstanding_amount::DECIMAL(18,2) AS outstanding, (coalesce(outstanding_amount, 0) - expected)::DECIMAL(18,2) AS difference,
       CASE WHEN outstanding_amount IS NULL THEN 'unrecorded' WHEN outstanding_amount = expected THEN 'matched' ELSE 'mismatch' END AS status
FROM i
"""


def receivables_aging(spark: SparkSession, source, as_of=params.AS_OF) -> DataFrame:
    """Per buyer, unpaid amounts of invoices posted by ``as_of``, split by days overdue; credits reduce the sums."""
    unpaid = tables(spark, source).sales_invoice.where((F.col("docstatus") == 1) & (F.col("posting_date") <= F.lit(as_of)) & (F.col("outstanding_amount") != 0))
    age = F.datediff(F.lit(as_of), F.coalesce("due_date", "posting_date"))

    def aged(low: int | None, high: int | None) -> F.Column:
        inside = (F.lit(True) if low is None else age >= low) & (F.lit(True) if high is None else age <= high)
        return F.coalesce(F.sum(F.when(inside, F.col("outstanding_amount"))), F.lit(0)).cast(MONEY)

    return unpaid.groupBy("customer").agg(*(aged(*days).alias(name) for name, days in AGES.items()), F.sum("outstanding_amount").cast(MONEY).alias("total"))


RECEIVABLES_AGING_SQL = """
WITH i AS (
  SELECT customer, outstanding_amount AS o, DATE '2025-12-31' - coalesce(due_date, posting_date) AS age
  FROM sales_invoice WHERE docstatus = 1 AND posting_date <= DATE '2025-12-31' AND coalesce(outstanding_amount, 0) <> 0
)
SELECT customer, coalesce(sum(o) FILTER (age <= 0), 0)::DECIMAL(18,2) AS not_due,
       coalesce(sum(o) FILTER (age BETWEEN 1 AND 30), 0)::DECIMAL(18,2) AS days_1_30,
       coalesce(sum(o) FILTER (age BETWEEN 31 AND 60), 0)::DECIMAL(18,2) AS days_31_60,
       coalesce(sum(o) FILTER (age BETWEEN 61 AND 90), 0)::DECIMAL(18,2) AS days_61_90,
       coalesce(sum(o) FILTER (age > 90), 0)::DECIMAL(18,2) AS days_over_90, sum(o)::DECIMAL(18,2) AS total
FROM i GROUP BY customer
"""


def running_totals(entries: DataFrame, day: str, order: list[str]) -> DataFrame:
    """``entries`` with ``upto``, the sum of ``amount`` over the customer's entries up to each one, and its ``position`` from 1.

    Entries are taken by ``day``, then by ``order``. Whole days are summed first,
    so a customer's entries are spread over as many groups as it has days.
    """
    days = entries.groupBy("customer", day).agg(F.sum("amount").alias("of_day"), F.count(F.lit(1)).alias("entries_of_day"))
    earlier = Window.partitionBy("customer").orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    before = days.select(
        "customer", day, F.coalesce(F.sum("of_day").over(earlier), F.lit(0)).alias("before"), F.coalesce(F.sum("entries_of_day").over(earlier), F.lit(0)).alias("entries_before")
    )
    inside = Window.partitionBy("customer", day).orderBy(*order)
    upto = F.col("before") + F.sum("amount").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    position = F.col("entries_before") + F.row_number().over(inside)
    return entries.join(before, ["customer", day]).withColumns({"upto": upto.cast("decimal(28,2)"), "position": position.cast("int")}).drop("before", "entries_before")


def account_entries(t: Tables) -> DataFrame:
    """What changes buyers' balances: submitted invoices, and payments from (negative) and to them. ``kind`` puts invoices first."""
    invoices = t.sales_invoice.where(F.col("docstatus") == 1).select(
        "customer", "posting_date", "modified", F.lit(0).alias("kind"), F.lit("Sales Invoice").alias("doctype"), F.col("name").alias("document"), money_or_zero("grand_total").alias("amount")
    )
    amount = F.when(F.col("payment_type") == "Receive", -money_or_zero("received_amount")).when(F.col("payment_type") == "Pay", money_or_zero("paid_amount"))
    payments = t.payment.where((F.col("docstatus") == 1) & (F.col("party_type") == "Customer") & not_blank("party") & F.col("payment_type").isin("Receive", "Pay"))
    return invoices.union(payments.select(
        F.col("party").alias("customer"), "posting_date", "modified", F.lit(1).alias("kind"), F.lit("Payment Entry").alias("doctype"), F.col("name").alias("document"), amount.cast(MONEY)
    ))


def buyer_statements(spark: SparkSession, source, from_date=date(2025, 1, 1), to_date=params.AS_OF) -> DataFrame:
    """Every buyer's statement of account: the opening balance at position 0, then each entry of the period and the balance after it."""
    first = F.lit(as_date(from_date))
    entries = account_entries(tables(spark, source)).where(F.col("posting_date") <= F.lit(as_date(to_date)))
    opening = entries.groupBy("customer").agg(F.coalesce(F.sum(F.when(F.col("posting_date") < first, F.col("amount"))), F.lit(0)).cast("decimal(28,2)").alias("opening"))
    moved = running_totals(entries.where(F.col("posting_date") >= first), "posting_date", ["kind", "document"]).join(opening, "customer")
    columns = ["customer", "position", "posting_date", "doctype", "document"]
    rows = moved.select(*columns, F.col("amount").cast(MONEY).alias("amount"), (F.col("opening") + F.col("upto")).cast(MONEY).alias("balance"))
    carried = F.col("opening").cast(MONEY)
    return opening.select("customer", F.lit(0), first, F.lit("Opening"), F.lit(None).cast("string"), carried, carried).toDF(*rows.columns).union(rows)


BUYER_STATEMENTS_SQL = """
WITH e AS (
  SELECT customer, posting_date, 0 AS kind, 'Sales Invoice' AS doctype, name AS document, grand_total AS amount FROM sales_invoice WHERE docstatus = 1
  UNION ALL
  SELECT party, posting_date, 1, 'Payment Entry', name, CASE payment_type WHEN 'Receive' THEN -received_amount ELSE paid_amount END
  FROM payment WHERE docstatus = 1 AND party_type = 'Customer' AND trim(party) <> '' AND payment_type IN ('Receive', 'Pay')
),
s AS (
  SELECT customer, DATE '2025-01-01' AS posting_date, -1 AS kind, 'Opening' AS doctype, NULL AS document,
         coalesce(sum(amount) FILTER (posting_date < DATE '2025-01-01'), 0) AS amount
  FROM e WHERE posting_date <= DATE '2025-12-31' GROUP BY customer
  UNION ALL SELECT * FROM e WHERE posting_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
)
SELECT customer, (row_number() OVER w - 1)::INTEGER AS position, posting_date, doctype, document, amount::DECIMAL(18,2) AS amount,
       (sum(amount) OVER w)::DECIMAL(18,2) AS balance
FROM s WINDOW w AS (PARTITION BY customer ORDER BY kind >= 0, posting_date, kind, document ROWS UNBOUNDED PRECEDING)
"""

#: About as many ends of receipts and invoices are matched in one group.
MATCHED_TOGETHER = 50_000


def matched_amounts(receipts: DataFrame, invoices: DataFrame) -> DataFrame:
    """``payment``, ``invoice``, ``customer`` and ``amount`` where receipts fill invoices one after the other.

    Both have ``customer``, ``document`` and ``upto``, the running total at which
    each ends. Between two neighbouring ends, money flows from one receipt to
    one invoice: the next of each kind to end. A customer's ends are split into
    ranges of money, so that many of them don't meet in one task.
    """
    name = lambda kind: F.max(F.when(F.col("kind") == kind, F.col("document"))).alias(kind)
    ends = receipts.select("customer", "upto", "document", F.lit("payment").alias("kind")).union(invoices.select("customer", "upto", "document", F.lit("invoice")))
    ends = ends.groupBy("customer", "upto").agg(name("payment"), name("invoice"))
    sizes = ends.groupBy("customer").agg(F.max("upto").alias("most"), F.ceil(F.count(F.lit(1)) / MATCHED_TOGETHER).alias("ranges"))
    ends = ends.join(sizes, "customer").withColumn("range", F.floor(F.col("upto").cast("double") / F.col("most").cast("double") * F.col("ranges"))).drop("most", "ranges")
    first = lambda kind: F.min_by(kind, F.when(F.col(kind).isNotNull(), F.col("upto"))).alias(kind)
    ranges = ends.groupBy("customer", "range").agg(F.max("upto").alias("last"), first("payment"), first("invoice"))
    by_range = Window.partitionBy("customer").orderBy("range")
    later = by_range.rowsBetween(1, Window.unboundedFollowing)
    around = ranges.select(
        "customer", "range", F.coalesce(F.lag("last").over(by_range), F.lit(0)).alias("range_from"),
        *(F.first(kind, ignorenulls=True).over(later).alias(f"next_{kind}") for kind in ("payment", "invoice")),
    )
    inside = Window.partitionBy("customer", "range").orderBy("upto")
    onward = inside.rowsBetween(0, Window.unboundedFollowing)
    rows = ends.join(around, ["customer", "range"]).select(
        *(F.coalesce(F.first(kind, ignorenulls=True).over(onward), F.col(f"next_{kind}")).alias(kind) for kind in ("payment", "invoice")),
        "customer", (F.col("upto") - F.coalesce(F.lag("upto").over(inside), F.col("range_from"))).cast(MONEY).alias("amount"),
    )
    return rows.where("payment IS NOT NULL AND invoice IS NOT NULL")


def allocate_receipts(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Apply each buyer's unallocated receipts, oldest first, to its open invoices, those due first.

    ``out_dir``, a fresh run folder by default, gets ``allocations`` (also
    returned), and ``payment.parquet`` and ``sales_invoice.parquet`` with the new
    references and outstanding amounts. A stopped run is completed by calling it
    again with the same folder; over the written tables nothing is left to allocate.
    """
    t = tables(spark, source)
    out_dir = out_dir or new_run_dir(spark, "allocate_receipts")
    received = t.payment.where((F.col("payment_type") == "Receive") & (F.col("party_type") == "Customer") & (F.col("docstatus") == 1) & not_blank("party"))
    receipts = vouchers(received).where("unallocated > 0").select(F.col("party").alias("customer"), F.col("name").alias("document"), "posting_date", F.col("unallocated").alias("amount"))
    open_invoices = t.sales_invoice.where((F.col("docstatus") == 1) & (F.col("outstanding_amount") > 0)).select(
        "customer", F.col("name").alias("document"), F.coalesce("due_date", "posting_date").alias("due"), F.col("outstanding_amount").alias("amount")
    )
    matched = matched_amounts(running_totals(receipts, "posting_date", ["document"]), running_totals(open_invoices, "due", ["document"]))
    allocations = write_once(matched, f"{out_dir}/allocations")

    reference = F.struct("invoice", "amount")
    added = allocations.groupBy(F.col("payment").alias("name")).agg(F.sort_array(F.collect_list(reference)).alias("added"))
    kind = t.payment.schema["references"].dataType.simpleString()
    last = F.coalesce(F.array_max("references.idx"), F.lit(0))
    fresh = F.transform("added", lambda a, k: F.struct(last + k + 1, F.lit("Sales Invoice"), a["invoice"], a["amount"])).cast(kind)
    references = F.when(F.col("added").isNull(), F.col("references")).otherwise(F.concat(F.coalesce("references", F.array().cast(kind)), fresh))
    write_once(t.payment.join(added, "name", "left").withColumn("references", references).select(*t.payment.columns), f"{out_dir}/payment.parquet")
    paid = allocations.groupBy(F.col("invoice").alias("name")).agg(F.sum("amount").alias("paid"))
    outstanding = F.when(F.col("paid").isNull(), F.col("outstanding_amount")).otherwise(F.col("outstanding_amount") - F.col("paid")).cast(MONEY)
    write_once(t.sales_invoice.join(paid, "name", "left").withColumn("outstanding_amount", outstanding).select(*t.sales_invoice.columns), f"{out_dir}/sales_invoice.parquet")
    return allocations


ALLOCATE_RECEIPTS_SQL = """
WITH p AS (
  SELECT name, party AS customer, posting_date, received_amount - coalesce(list_sum(list_transform("references", lambda r: coalesce(r.allocated_amount, 0))), 0) AS amount
  FROM payment WHERE payment_type = 'Receive' AND party_type = 'Customer' AND docstatus = 1 AND trim(party) <> ''
),
r AS (SELECT *, sum(amount) OVER (PARTITION BY customer ORDER BY posting_date, name ROWS UNBOUNDED PRECEDING) AS upto FROM p WHERE amount > 0),
i AS (
  SELECT name, customer, outstanding_amount AS amount,
         sum(outstanding_amount) OVER (PARTITION BY customer ORDER BY coalesce(due_date, posting_date), name ROWS UNBOUNDED PRECEDING) AS upto
  FROM sales_invoice WHERE docstatus = 1 AND outstanding_amount > 0
)
SELECT r.name AS payment, i.name AS invoice, r.customer, (least(r.upto, i.upto) - greatest(r.upto - r.amount, i.upto - i.amount))::DECIMAL(18,2) AS amount
FROM r JOIN i ON r.customer = i.customer AND r.upto > i.upto - i.amount AND i.upto > r.upto - r.amount
"""
