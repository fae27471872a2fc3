"""Cross-report invariants, partitioning independence and rounding against Python's decimal arithmetic."""

from __future__ import annotations

import os
import random
from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import functions as F

from oracle_compare import rows_of_spark
from marketlens.functions.exprs import compact_money, half_even_ratio
from marketlens.operators import dashboards, reports


def src():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_company_deal_and_party_totals_agree(spark):
    company = reports.gmv_commission_summary(spark, src()).agg(
        F.sum("gmv"), F.sum("platform_commission"), F.sum("referral_commission"), F.sum("invoice_count")).first()
    deals = reports.deal_profitability(spark, src()).agg(
        F.sum("grand_total"), F.sum("platform_commission"), F.sum("referral_commission"), F.count("*")).first()
    parties = reports.party_profitability(spark, src()).agg(
        F.sum("revenue"), F.sum("commission"), F.sum("referral_payout"), F.sum("invoice_count")).first()
    assert tuple(company) == tuple(deals) == tuple(parties)


def test_results_do_not_depend_on_partitioning(spark):
    queries = [reports.sku_profitability, reports.top_customers, dashboards.buyer_order_board, dashboards.recent_orders_per_party]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([sorted(rows_of_spark(q(spark, src())), key=repr) for q in queries])
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_half_even_ratio_matches_decimal(spark):
    rng = random.Random(11)
    rows = []
    for _ in range(2000):
        num = Decimal(rng.randint(-10**9, 10**9)) / 100
        den = Decimal(rng.choice([rng.randint(1, 50), rng.randint(1, 10**7)])) / rng.choice([1, 100])
        rows.append((num, den))
    # Exact ties: an odd number of cents halved lands on the half cent.
    rows += [(Decimal(k) / 100, Decimal(2)) for k in range(-51, 51)]
    df = spark.createDataFrame(rows, "num decimal(18,2), den decimal(18,2)")
    got = [r.v for r in df.select(half_even_ratio("num", "den", 2).alias("v")).collect()]
    want = [(n / d).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN) for n, d in rows]
    assert got == want


def test_compact_money_matches_decimal(spark):
    def label(v: Decimal) -> str:
        a = abs(v)
        sign = "-" if v < 0 else ""
        if a >= 1000000:
            body = str((a / 1000000).quantize(Decimal("0.1"), rounding=ROUND_HALF_EVEN)) + "M"
        elif a >= 1000:
            body = str((a / 1000).quantize(Decimal("0.1"), rounding=ROUND_HALF_EVEN)) + "K"
        else:
            body = str(a.quantize(Decimal("1"), rounding=ROUND_HALF_EVEN))
        return f"{sign}PKR {body}"

    rng = random.Random(5)
    values = [Decimal(rng.randint(-10**11, 10**11)) / 100 for _ in range(2000)] + [Decimal("999950"), Decimal("1240"), Decimal("-12")]
    df = spark.createDataFrame([(v,) for v in values], "v decimal(18,2)")
    got = [r.label for r in df.select(compact_money("v").alias("label")).collect()]
    assert got == [label(v) for v in values]


def test_bucketed_sequence_equals_row_number(spark):
    from datetime import datetime, timedelta

    from pyspark.sql import Window

    from marketlens.operators.booking import sequence_within

    rng = random.Random(3)
    start = datetime(2025, 1, 1)
    rows = [(rng.choice(["A", "B", "C"]), start + timedelta(minutes=rng.randint(0, 5000)), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "grp string, at timestamp_ntz, id long")
    got = sequence_within(df, "grp", ["at", "id"], "at").select("id", "seq")
    want = df.select("id", F.row_number().over(Window.partitionBy("grp").orderBy("at", "id")).cast("long").alias("seq"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_sequential_credit_matches_python_fold(spark):
    from marketlens.operators.booking import sequential_credit

    rng = random.Random(17)
    rows = []
    for c in range(40):
        available = None if c % 7 == 0 else Decimal(rng.randint(0, 5000))
        negatives = c % 5 == 0
        for i in range(rng.randint(1, 60)):
            amount = Decimal(rng.randint(-300 if negatives else 0, 900))
            rows.append((f"K{c}-{i:03d}", f"C{c}", amount, available, rng.random() > 0.2, i))
    df = spark.createDataFrame(rows, "key string, customer string, amount decimal(18,2), available decimal(20,2), consumes boolean, seq int")
    got = {r.key: r.passed for r in sequential_credit(df, ["seq"]).collect()}

    want = {}
    remaining = {}
    for key, customer, amount, available, consumes, _ in rows:
        if available is None:
            want[key] = True
            continue
        left = remaining.get(customer, available)
        ok = amount <= left
        if ok and consumes:
            left -= amount
        remaining[customer] = left
        want[key] = ok
    assert got == want


def _scan_lines(df):
    """Each Parquet scan of the plan as one text block with its full pushed filters and read schema."""
    jvm = df.sparkSession.sparkContext._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text = df._jdf.queryExecution().explainString(mode)
    blocks = text.split("\n\n")
    return [b for b in blocks if "Scan parquet" in b and "ReadSchema" in b]


def test_date_ranges_reach_the_scan(spark):
    df = reports.sku_profitability(spark, src(), from_date="2025-01-01", to_date="2025-03-31")
    scans = [s for s in _scan_lines(df) if "sales_invoice" in s]
    assert any("GreaterThanOrEqual(posting_date,2025-01-01)" in s and "LessThanOrEqual(posting_date,2025-03-31)" in s
               for s in scans)
