"""Commissions and their accounting.

Platform commission is a fixed percentage of an invoice's grand total; referral
commission uses the referral code's own rate, else its affiliate partner's. Both
are exact decimals rounded half-even to cents. The journal turns each non-zero
commission into a balanced pair of legs, and referral settlement books each
invoice's whole referral amount on the first payment received against it.

Fact tables are never broadcast; the referral code table is a fixed-size
dimension that Spark broadcasts on its own size estimate.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import params
from marketlens.functions.exprs import MONEY, RATE, blank_as_null, in_date_range, not_blank
from marketlens.sources.tables import Tables, child_fields, tables

CENT = Decimal("0.01")


def percent_of(amount: Column, rate: Column) -> Column:
    """``amount x rate / 100``, exact, rounded half-even to cents."""
    return F.bround(amount * rate.cast(RATE) * F.lit(CENT), 2).cast(MONEY)


def rate_literal(rate) -> Column:
    return F.lit(Decimal(str(rate))).cast(RATE)


def referral_rates(codes: DataFrame) -> DataFrame:
    """Effective rate per referral code: its own when set, else an affiliate partner's, else 0."""
    own = F.coalesce(F.col("commission_rate"), F.lit(0))
    partner = F.coalesce(F.col("partner_commission_rate"), F.lit(0))
    rate = (
        F.when(own != 0, F.col("commission_rate"))
        .when((F.col("referrer_type") == "External Affiliate") & (partner != 0), F.col("partner_commission_rate"))
        .otherwise(F.lit(0))
    )
    return codes.select(F.col("code"), rate.cast(RATE).alias("referral_rate"))


def with_commissions(invoices: DataFrame, codes: DataFrame, rate=params.PLATFORM_RATE) -> DataFrame:
    """Adds platform_commission, referral_rate and referral_commission to invoice rows."""
    rates = referral_rates(codes)
    joined = invoices.join(rates, invoices["referral_code"] == rates["code"], "left").drop("code")
    referral_rate = F.coalesce(F.col("referral_rate"), F.lit(0)).cast(RATE)
    return joined.withColumns(
        {
            "platform_commission": percent_of(F.col("grand_total"), rate_literal(rate)),
            "referral_rate": referral_rate,
            "referral_commission": percent_of(F.col("grand_total"), referral_rate),
        }
    )


def submitted_invoices(t: Tables, from_date=None, to_date=None) -> DataFrame:
    return t.sales_invoice.where(
        (F.col("docstatus") == 1) & in_date_range("posting_date", from_date, to_date)
    )


def commissioned_invoices(t: Tables, from_date=None, to_date=None, rate=params.PLATFORM_RATE) -> DataFrame:
    """Submitted invoices in a posting-date range with both commissions and net profit."""
    inv = with_commissions(submitted_invoices(t, from_date, to_date), t.referral_code, rate)
    return inv.withColumn(
        "net_profit", (F.col("platform_commission") - F.col("referral_commission")).cast(MONEY)
    )


# --- queries -----------------------------------------------------------------


def platform_commission(spark: SparkSession, source, rate=params.PLATFORM_RATE) -> DataFrame:
    """Platform commission accrued on every submitted invoice (returns give negative amounts)."""
    t = tables(spark, source)
    inv = submitted_invoices(t)
    return inv.select(
        F.col("name").alias("invoice"),
        percent_of(F.col("grand_total"), rate_literal(rate)).alias("amount"),
    )


PLATFORM_COMMISSION_SQL = """
SELECT name AS invoice, CAST(round_even(grand_total * CAST(2 AS DECIMAL(9,4)) * 0.01, 2) AS DECIMAL(18,2)) AS amount
FROM sales_invoice WHERE docstatus = 1
"""


def referral_commission(spark: SparkSession, source) -> DataFrame:
    """Referral commission on each submitted invoice; blank or unknown codes earn 0."""
    t = tables(spark, source)
    inv = with_commissions(submitted_invoices(t), t.referral_code)
    return inv.select(
        F.col("name").alias("invoice"),
        blank_as_null("referral_code").alias("referral_code"),
        F.col("referral_rate").alias("rate"),
        F.col("referral_commission").alias("amount"),
    )


# Effective referral rate per code and the commissioned submitted invoices,
# shared by the statements below.
COMMISSION_CTE_SQL = """
rates AS (
  SELECT code,
         CAST(CASE WHEN coalesce(commission_rate, 0) <> 0 THEN commission_rate
                   WHEN referrer_type = 'External Affiliate' AND coalesce(partner_commission_rate, 0) <> 0
                   THEN partner_commission_rate ELSE 0 END AS DECIMAL(9,4)) AS rate
  FROM referral_code
),
inv AS (
  SELECT i.*,
         CAST(round_even(i.grand_total * CAST(2 AS DECIMAL(9,4)) * 0.01, 2) AS DECIMAL(18,2)) AS platform_commission,
         CAST(coalesce(r.rate, 0) AS DECIMAL(9,4)) AS referral_rate,
         CAST(round_even(i.grand_total * CAST(coalesce(r.rate, 0) AS DECIMAL(9,4)) * 0.01, 2) AS DECIMAL(18,2)) AS referral_commission
  FROM sales_invoice i LEFT JOIN rates r ON i.referral_code = r.code
  WHERE i.docstatus = 1
)
"""

REFERRAL_COMMISSION_SQL = f"""
WITH {COMMISSION_CTE_SQL}
SELECT name AS invoice,
       CASE WHEN referral_code IS NOT NULL AND trim(referral_code) <> '' THEN referral_code END AS referral_code,
       referral_rate AS rate, referral_commission AS amount
FROM inv
"""


def journal_accounts(spark: SparkSession, companies: DataFrame) -> DataFrame:
    """Default receivable and commission income account per company, named ``<kind> - <abbr>``.

    The abbreviation is the upper-cased initials of the company name's words.
    """
    abbr = F.upper(
        F.array_join(
            F.transform(F.split(F.trim(F.col("company")), r"\s+"), lambda w: F.substring(w, 1, 1)),
            "",
        )
    )
    return companies.select("company").distinct().select(
        "company",
        F.concat(F.lit("Debtors - "), abbr).alias("receivable_account"),
        F.concat(F.lit("Commission Income - "), abbr).alias("income_account"),
    )


def commission_legs(invoices: DataFrame, accounts: DataFrame) -> DataFrame:
    """Two balanced legs per invoice with a non-zero platform commission.

    ``invoices`` carries name, customer, company, posting_date and
    platform_commission; companies missing either account are skipped.
    """
    usable = accounts.where(
        not_blank("receivable_account") & not_blank("income_account")
    )
    base = invoices.where(F.col("platform_commission") != 0).join(usable, "company", "inner")
    zero = F.lit(0).cast(MONEY)
    legs = F.array(
        F.struct(
            F.lit("receivable").alias("leg"),
            F.col("receivable_account").alias("account"),
            F.col("customer").alias("party"),
            F.col("platform_commission").alias("debit"),
            zero.alias("credit"),
        ),
        F.struct(
            F.lit("income").alias("leg"),
            F.col("income_account").alias("account"),
            F.lit(None).cast("string").alias("party"),
            zero.alias("debit"),
            F.col("platform_commission").alias("credit"),
        ),
    )
    return base.select(
        F.col("name").alias("voucher"), "company", "posting_date", F.inline(legs)
    ).select("voucher", "leg", "company", "posting_date", "account", "party", "debit", "credit")


def commission_journal(
    spark: SparkSession,
    source,
    rate=params.PLATFORM_RATE,
    accounts: DataFrame | None = None,
    ledger: str | None = None,
) -> DataFrame:
    """Journal legs for platform commission on submitted invoices.

    ``accounts`` maps company to receivable_account and income_account; by
    default every company gets its standard accounts. Legs are appended to the
    ``ledger`` folder (a fresh one when omitted) once per voucher, so reruns add
    nothing; the call returns the legs newly written.
    """
    t = tables(spark, source)
    inv = with_commissions(submitted_invoices(t), t.referral_code, rate)
    if accounts is None:
        accounts = journal_accounts(spark, t.sales_invoice)
    legs = commission_legs(inv, accounts)
    from marketlens.sources.store import append_if_absent, new_run_dir

    ledger = ledger or new_run_dir(spark, "commission_journal")
    return append_if_absent(spark, legs, ledger, ["voucher", "leg"])


COMMISSION_JOURNAL_SQL = f"""
WITH {COMMISSION_CTE_SQL},
acc AS (
  SELECT company,
         'Debtors - ' || upper(array_to_string(list_transform(regexp_split_to_array(trim(company), '\\s+'), lambda w: substr(w, 1, 1)), '')) AS receivable_account,
         'Commission Income - ' || upper(array_to_string(list_transform(regexp_split_to_array(trim(company), '\\s+'), lambda w: substr(w, 1, 1)), '')) AS income_account
  FROM (SELECT DISTINCT company FROM sales_invoice)
)
SELECT i.name AS voucher, 'receivable' AS leg, i.company, i.posting_date, a.receivable_account AS account,
       i.customer AS party, i.platform_commission AS debit, CAST(0 AS DECIMAL(18,2)) AS credit
FROM inv i JOIN acc a USING (company) WHERE i.platform_commission <> 0
UNION ALL
SELECT i.name, 'income', i.company, i.posting_date, a.income_account, CAST(NULL AS VARCHAR),
       CAST(0 AS DECIMAL(18,2)), i.platform_commission
FROM inv i JOIN acc a USING (company) WHERE i.platform_commission <> 0
"""


def first_receipts(payments: DataFrame, arrival: str = "posting_date") -> DataFrame:
    """Per invoice, the first submitted Receive payment referencing it, by the column ``arrival``, then name."""
    refs = payments.select(
        F.col("name").alias("payment"), "payment_type", "docstatus", "posting_date", F.col(arrival).alias("arrival"),
        child_fields("references", ["reference_doctype", "reference_name"]),
    ).where(
        (F.col("payment_type") == "Receive")
        & (F.col("docstatus") == 1)
        & (F.col("reference_doctype") == "Sales Invoice")
    )
    return refs.groupBy(F.col("reference_name").alias("invoice")).agg(
        F.min(F.struct("arrival", "payment", "posting_date")).alias("first")
    ).select("invoice", F.col("first.payment").alias("payment"), F.col("first.posting_date").alias("posting_date"))


def referral_settlement_rows_for(t: Tables, payments: DataFrame, arrival: str = "posting_date") -> DataFrame:
    """Settlements of eligible invoices (submitted, with a code and a non-zero referral amount) by ``payments``."""
    inv = with_commissions(submitted_invoices(t), t.referral_code).where(
        not_blank("referral_code") & (F.col("referral_commission") != 0)
    )
    first = first_receipts(payments, arrival)
    eligible = inv.select(F.col("name").alias("invoice"), F.col("referral_commission").alias("amount"))
    return eligible.join(first, "invoice", "inner").select("invoice", "payment", "posting_date", "amount")


def referral_settlement_rows(t: Tables) -> DataFrame:
    return referral_settlement_rows_for(t, t.payment)


def referral_journal_legs(settled: DataFrame) -> DataFrame:
    """Debit referral expense, credit referral payable, for each settled invoice."""
    legs = F.array(
        F.struct(F.lit("expense").alias("leg"), F.col("amount").alias("debit"), F.lit(0).cast(MONEY).alias("credit")),
        F.struct(F.lit("payable").alias("leg"), F.lit(0).cast(MONEY).alias("debit"), F.col("amount").alias("credit")),
    )
    return settled.select(F.col("invoice").alias("voucher"), "payment", "posting_date", F.inline(legs))


def settlement_dependents(ledger: str) -> list[tuple]:
    """What is written with settlements: their journal legs and the invoices' settled flags."""
    flags = lambda settled: settled.select("invoice", F.lit(True).alias("referral_payable_posted"))
    return [
        (referral_journal_legs, f"{ledger}/journal", ["voucher", "leg"]),
        (flags, f"{ledger}/invoice_flags", ["invoice"]),
    ]


def referral_settlement(spark: SparkSession, source, ledger: str | None = None) -> DataFrame:
    """Each eligible invoice's whole referral commission, settled on its first receipt.

    Settlements are appended to ``<ledger>/settlements`` keyed by invoice, with
    their journal legs (debit referral expense, credit referral payable) and the
    invoice's settled flag beside them, so an invoice is never settled twice
    across runs. The ledger is a fresh folder when omitted; the call returns the
    settlements newly written.
    """
    from marketlens.sources.store import append_with_dependents, new_run_dir

    t = tables(spark, source)
    ledger = ledger or new_run_dir(spark, "referral_settlement")
    settled = referral_settlement_rows(t)
    return append_with_dependents(spark, settled, f"{ledger}/settlements", ["invoice"], settlement_dependents(ledger))


FIRST_RECEIPT_CTE_SQL = """
refs AS (
  SELECT p.name AS payment, p.posting_date, r.reference_name AS invoice
  FROM payment p, unnest(p."references") AS u(r)
  WHERE p.payment_type = 'Receive' AND p.docstatus = 1 AND r.reference_doctype = 'Sales Invoice'
),
firstpay AS (
  SELECT invoice, arg_min(payment, (posting_date, payment)) AS payment, min(posting_date) AS posting_date
  FROM refs GROUP BY invoice
)
"""

REFERRAL_SETTLEMENT_SQL = f"""
WITH {COMMISSION_CTE_SQL}, {FIRST_RECEIPT_CTE_SQL}
SELECT i.name AS invoice, f.payment, f.posting_date, i.referral_commission AS amount
FROM inv i JOIN firstpay f ON f.invoice = i.name
WHERE i.referral_code IS NOT NULL AND trim(i.referral_code) <> '' AND i.referral_commission <> 0
"""


STREAMED_SETTLEMENT_SQL = f"""
WITH {COMMISSION_CTE_SQL},
firstpay AS (
  SELECT r.reference_name AS invoice, arg_min((p.name, p.posting_date), (p.modified, p.name)) AS first
  FROM payment p, unnest(p."references") AS u(r)
  WHERE p.payment_type = 'Receive' AND p.docstatus = 1 AND r.reference_doctype = 'Sales Invoice' GROUP BY 1
)
SELECT i.name AS invoice, f.first[1] AS payment, f.first[2] AS posting_date, i.referral_commission AS amount
FROM inv i JOIN firstpay f ON f.invoice = i.name
WHERE i.referral_code IS NOT NULL AND trim(i.referral_code) <> '' AND i.referral_commission <> 0
"""


def referral_counters_df(t: Tables) -> DataFrame:
    codes = t.referral_code.select("code")
    registrations = t.trade_party.groupBy(F.col("referral_code_used").alias("code")).agg(
        F.count(F.lit(1)).alias("registrations")
    )
    inv = with_commissions(submitted_invoices(t), t.referral_code)
    uses = inv.where(F.col("referral_rate") != 0).groupBy(F.col("referral_code").alias("code")).agg(
        F.count(F.lit(1)).alias("invoice_uses")
    )
    settled = referral_settlement_rows(t).join(
        inv.select(F.col("name").alias("invoice"), F.col("referral_code").alias("code")), "invoice"
    )
    earned = settled.groupBy("code").agg(F.sum("amount").alias("earned"))
    return (
        codes.join(registrations, "code", "left")
        .join(uses, "code", "left")
        .join(earned, "code", "left")
        .select(
            "code",
            (F.coalesce("registrations", F.lit(0)) + F.coalesce("invoice_uses", F.lit(0))).cast("bigint").alias("times_used"),
            F.coalesce(F.col("earned"), F.lit(0)).cast(MONEY).alias("total_commission_earned"),
        )
    )


def referral_counters(spark: SparkSession, source) -> DataFrame:
    """Per referral code: registrations citing it plus commissioned invoices, and settled earnings."""
    return referral_counters_df(tables(spark, source))


REFERRAL_COUNTERS_CTE_SQL = f"""
{COMMISSION_CTE_SQL}, {FIRST_RECEIPT_CTE_SQL},
settled AS (
  SELECT i.referral_code AS code, i.referral_commission AS amount
  FROM inv i JOIN firstpay f ON f.invoice = i.name
  WHERE i.referral_code IS NOT NULL AND trim(i.referral_code) <> '' AND i.referral_commission <> 0
),
counters AS (
  SELECT c.code,
         CAST(coalesce((SELECT count(*) FROM trade_party p WHERE p.referral_code_used = c.code), 0)
            + coalesce((SELECT count(*) FROM inv WHERE inv.referral_code = c.code AND inv.referral_rate <> 0), 0) AS BIGINT) AS times_used,
         CAST(coalesce((SELECT sum(amount) FROM settled s WHERE s.code = c.code), 0) AS DECIMAL(18,2)) AS total_commission_earned
  FROM referral_code c
)
"""

REFERRAL_COUNTERS_SQL = f"""
WITH {REFERRAL_COUNTERS_CTE_SQL}
SELECT code, times_used, total_commission_earned FROM counters
"""


def price_ceiling_violations_df(t: Tables) -> DataFrame:
    lines = submitted_invoices(t).select(
        F.col("name").alias("invoice"), child_fields("items", ["idx", "item_code", "rate"])
    )
    ceilings = t.product.where(F.col("mrp_ceiling") > 0).select(
        F.col("name").alias("item_code"), F.col("mrp_ceiling").cast(MONEY).alias("mrp_ceiling")
    )
    return lines.join(ceilings, "item_code", "inner").where(F.col("rate") > F.col("mrp_ceiling")).select(
        "invoice", F.col("idx").cast("int").alias("idx"), "item_code", F.col("rate").cast(MONEY).alias("rate"), "mrp_ceiling"
    )


def price_ceiling_violations(spark: SparkSession, source) -> DataFrame:
    """Every submitted invoice line priced strictly above its item's non-zero maximum retail price."""
    return price_ceiling_violations_df(tables(spark, source))


INVOICE_LINE_CEILING_CTE_SQL = """
pcv AS (
  SELECT i.name AS invoice, x.idx::INTEGER AS idx, x.item_code, x.rate::DECIMAL(18,2) AS rate, p.mrp_ceiling::DECIMAL(18,2) AS mrp_ceiling
  FROM sales_invoice i, unnest(i.items) AS u(x) JOIN product p ON p.name = x.item_code
  WHERE i.docstatus = 1 AND p.mrp_ceiling IS NOT NULL AND p.mrp_ceiling > 0 AND x.rate > p.mrp_ceiling
)
"""

PRICE_CEILING_VIOLATIONS_SQL = f"WITH {INVOICE_LINE_CEILING_CTE_SQL} SELECT * FROM pcv"


# Referral accounts every company needs: (account name, account type, parent group of the default account).
# Each company's referral accounts: name, type, and the default account that they stand beside.
REFERRAL_ACCOUNTS = (
    ("Referral Commission Payable", "Payable", "default_payable_account"),
    ("Referral Commission Expense", "Expense Account", "default_expense_account"),
)


def absent_referral_accounts(t: Tables) -> DataFrame:
    """The referral accounts that companies lack, with the default account beside which each belongs and that one's parent."""
    companies, accounts = (t.setup_record.where(F.col("kind") == k) for k in ("Company", "Account"))
    needed = F.array(*(
        F.struct(
            F.concat(F.lit(f"{name} - "), F.coalesce("abbr", F.lit(""))).alias("account"), F.lit(kind).alias("account_type"),
            blank_as_null(default).alias("default_account"),
        )
        for name, kind, default in REFERRAL_ACCOUNTS
    ))
    wanted = companies.select(F.col("name").alias("company"), F.inline(needed)).join(accounts.select(F.col("name").alias("account")), "account", "left_anti")
    parents = accounts.select(F.col("name").alias("default_account"), blank_as_null("parent_account").alias("parent_account"))
    return wanted.join(parents, "default_account", "left")


def missing_referral_accounts(spark: SparkSession, source) -> DataFrame:
    """Per company, the referral accounts still to create, each under the parent group of the company's default account."""
    found = absent_referral_accounts(tables(spark, source)).where(F.col("parent_account").isNotNull())
    return found.select("company", "account", "account_type", "parent_account")


def referral_account_warnings(spark: SparkSession, source) -> DataFrame:
    """The missing referral accounts that cannot be created, as their default account is absent or has no parent group."""
    return absent_referral_accounts(tables(spark, source)).where(F.col("parent_account").isNull()).select("company", "account", "default_account")


_ABSENT_ACCOUNTS_CTE_SQL = """
WITH w AS (
  SELECT name AS company, 'Referral Commission Payable - ' || coalesce(abbr, '') AS account, 'Payable' AS account_type, default_payable_account AS d
  FROM setup_record WHERE kind = 'Company'
  UNION ALL
  SELECT name, 'Referral Commission Expense - ' || coalesce(abbr, ''), 'Expense Account', default_expense_account FROM setup_record WHERE kind = 'Company'
),
m AS (
  SELECT w.company, w.account, w.account_type, CASE WHEN trim(w.d) <> '' THEN w.d END AS default_account,
         (SELECT CASE WHEN trim(a.parent_account) <> '' THEN a.parent_account END FROM setup_record a WHERE a.kind = 'Account' AND a.name = w.d) AS parent_account
  FROM w WHERE w.account NOT IN (SELECT name FROM setup_record WHERE kind = 'Account')
)
"""

MISSING_REFERRAL_ACCOUNTS_SQL = _ABSENT_ACCOUNTS_CTE_SQL + "SELECT company, account, account_type, parent_account FROM m WHERE parent_account IS NOT NULL"

REFERRAL_ACCOUNT_WARNINGS_SQL = _ABSENT_ACCOUNTS_CTE_SQL + "SELECT company, account, default_account FROM m WHERE parent_account IS NULL"
