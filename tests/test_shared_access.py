"""Dashboards of restricted users, and businesses registered more than once."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from builders import make_source
from marketlens.operators import dashboards, duplicates, scoped
from oracle_compare import assert_same_rows, duck

CASES = [
    ("scoped_dashboards", scoped.scoped_dashboards, scoped.SCOPED_DASHBOARDS_SQL),
    ("duplicate_parties", duplicates.duplicate_parties, duplicates.DUPLICATE_PARTIES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, query, sql):
    source = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(query(spark, source), duck(source), sql)


def test_a_payment_of_two_companies_counts_once_for_a_user_of_both(spark):
    # Made-up users, invoices and payments.
    day = "2025-12-20"
    invoice = {"docstatus": 1, "posting_date": day, "outstanding_amount": 5}
    paid = {"docstatus": 1, "posting_date": day, "payment_type": "Receive"}
    refs = [{"idx": k, "reference_doctype": "Sales Invoice", "reference_name": n, "allocated_amount": 1} for k, n in enumerate(["I1", "I2", "I2"])]
    source = make_source(spark, {
        "portal_user": [
            {"name": "both", "enabled": True, "grants": [{"allow": "Company", "for_value": c} for c in ("A", "B", "A")]},
            {"name": "pair", "enabled": True, "grants": [{"allow": "Company", "for_value": "A"}, {"allow": "Customer", "for_value": "C1"}]},
            {"name": "buyer", "enabled": True, "grants": [{"allow": "Customer", "for_value": "C2"}, {"allow": "Customer", "for_value": None}]},
            {"name": "off", "enabled": False, "grants": [{"allow": "Company", "for_value": "A"}]},
            {"name": "staff", "enabled": True, "grants": [{"allow": "Supplier", "for_value": "C1"}]},
        ],
        "sales_invoice": [
            {**invoice, "name": "I1", "company": "A", "customer": "C1", "grand_total": 10},
            {**invoice, "name": "I2", "company": "B", "customer": "C2", "grand_total": 20},
        ],
        "payment": [
            {**paid, "name": "P1", "party": "C1", "received_amount": 7, "references": refs},
            {**paid, "name": "P2", "party": "C2", "received_amount": 3, "references": []},
        ],
    })
    found = {r.user: (int(r.sales), r.orders, int(r.received), int(r.outstanding)) for r in scoped.scoped_dashboards(spark, source).collect()}
    assert found == {"both": (30, 0, 7, 10), "pair": (10, 0, 7, 5), "buyer": (20, 0, 3, 5)}


def test_written_parts_equal_the_plain_dashboards_on_what_a_user_sees(spark, tmp_path):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    out = str(tmp_path / "portal")
    scoped.scoped_dashboards(spark, source, out_dir=out)
    scopes = scoped.user_scopes(spark.read.parquet(f"{source}/portal_user.parquet"))
    for scope, keys in scoped.SCOPES.items():
        user = scopes.where(F.col("scope") == scope).agg(F.min("user")).first()[0]
        if user is None:
            continue
        grants = scopes.where(F.col("user") == user).select(*keys)
        seen = str(tmp_path / scope)
        for table in ("sales_invoice", "sales_order"):
            spark.read.parquet(f"{source}/{table}.parquet").join(grants, keys, "left_semi").write.parquet(f"{seen}/{table}.parquet")
        spark.read.parquet(f"{source}/trade_party.parquet").write.parquet(f"{seen}/trade_party.parquet")
        plain = {"daily_sales": dashboards.daily_sales_trend, "top_territories": dashboards.top_territories, "top_distributors": dashboards.top_distributors, "recent_invoices": dashboards.recent_invoices}
        for part, query in plain.items():
            want = query(spark, seen)
            got = spark.read.parquet(f"{out}/{part}").where(F.col("user") == user).select(*want.columns)
            assert sorted(map(str, got.collect())) == sorted(map(str, want.collect())), (user, part)


def test_long_chains_and_shared_numbers_form_one_group(spark):
    # Made-up parties: a chain of 60 links, and 3000 parties with one number in several formats.
    chain = [{"name": f"A{k:03}", "email": f"m{k // 2}@x.pk", "mobile_no": f"0300-55500{(k + 1) // 2:02}"} for k in range(60)]
    formats = ["0301-1234567", "+92 301 1234567", "923011234567"]
    crowd = [{"name": f"B{k:04}", "mobile_no": formats[k % 3], "email": " "} for k in range(3000)]
    source = make_source(spark, {"trade_party": [*chain, *crowd, {"name": "C", "mobile_no": "1234567"}, {"name": "D", "mobile_no": "1234567"}]})
    found = duplicates.duplicate_parties(spark, source).groupBy("group_id").agg(F.count("*").alias("n"), F.max("group_size").alias("size")).collect()
    assert {tuple(r) for r in found} == {("A000", 60, 60), ("B0000", 3000, 3000)}
