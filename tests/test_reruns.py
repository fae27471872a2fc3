"""Writing jobs are idempotent: rerunning on the same output folder writes nothing new."""

from __future__ import annotations

import os
import tempfile
from datetime import date

import pytest
from pyspark.sql import functions as F

from marketlens.operators import finance
from marketlens.plans import order_to_cash, sweeps


def src():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_order_to_cash_rerun_writes_nothing(spark):
    out = tempfile.mkdtemp(prefix="otc-")
    first = order_to_cash.order_to_cash(spark, src(), out_dir=out)
    n = first.count()
    assert n > 0
    assert order_to_cash.order_to_cash(spark, src(), out_dir=out).count() == 0
    invoices = spark.read.parquet(os.path.join(out, "invoices"))
    assert invoices.count() == n and invoices.select("sales_order").distinct().count() == n
    journal = spark.read.parquet(os.path.join(out, "journal"))
    unbalanced = journal.groupBy("voucher").agg(F.sum("debit").alias("d"), F.sum("credit").alias("c")).where("d != c")
    assert unbalanced.count() == 0


def test_auto_invoices_and_ledgers_rerun(spark):
    out = tempfile.mkdtemp(prefix="auto-")
    assert order_to_cash.auto_invoices(spark, src(), out_dir=out).count() > 0
    assert order_to_cash.auto_invoices(spark, src(), out_dir=out).count() == 0
    ledger = tempfile.mkdtemp(prefix="ledger-")
    assert finance.commission_journal(spark, src(), ledger=ledger).count() > 0
    assert finance.commission_journal(spark, src(), ledger=ledger).count() == 0
    settle = tempfile.mkdtemp(prefix="settle-")
    first = finance.referral_settlement(spark, src(), ledger=settle).count()
    assert finance.referral_settlement(spark, src(), ledger=settle).count() == 0
    assert spark.read.parquet(os.path.join(settle, "journal")).count() == 2 * first


def test_report_extracts_rewrite_their_partition(spark):
    out = tempfile.mkdtemp(prefix="extracts-")
    monday_first = date(2025, 12, 1)
    first = {r.report: r.row_count for r in sweeps.report_extracts(spark, src(), as_of=monday_first, out_dir=out).collect()}
    assert set(first) == {"gmv_commission_summary", "top_customers", "territory_performance", "party_profitability", "referral_leaderboard"}
    again = {r.report: r.row_count for r in sweeps.report_extracts(spark, src(), as_of=monday_first, out_dir=out).collect()}
    assert again == first
    other = {r.report for r in sweeps.report_extracts(spark, src(), as_of=date(2025, 12, 3), out_dir=out).collect()}
    assert other == {"gmv_commission_summary"}
    kept = spark.read.parquet(os.path.join(out, "gmv_commission_summary")).select("as_of").distinct().count()
    assert kept == 2


def test_appending_to_a_file_uri_again_adds_nothing(spark):
    from marketlens.sources.store import append_if_absent

    target = "file:" + tempfile.mkdtemp(prefix="uri-") + "/rows"
    rows = spark.range(5)
    append_if_absent(spark, rows, target, ["id"])
    append_if_absent(spark, rows, target, ["id"])
    assert spark.read.parquet(target).count() == 5
