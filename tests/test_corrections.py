"""Hand-built cases for party territories and users, late tickets, chart order, totals, taxonomies and far dates."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from builders import make_source
from marketlens.operators import booking, catalog, parties, report_views, reports
from marketlens.sources.tables import Tables


def src():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def registration(name, territory, email, mobile, group="Retailer"):
    return {"name": name, "party_name": name, "customer_group": group, "territory": territory, "email": email, "mobile_no": mobile,
            "creation": "2024-01-01T00:00:00", "coverage": []}


def test_a_new_city_is_one_territory_and_every_user_can_sign_in(spark):
    source = make_source(spark, {
        "territory": [{"name": "All Territories", "is_group": True}],
        "trade_party": [
            registration("A", "Newtown", "a@example.com", None),
            registration("B", "NEWTOWN ", None, " 0311 "),
            registration("C", None, "no address", " ", "Retailer of distributors"),
            registration("D", "", None, None, "e-commerce"),
        ],
    })
    rows = {r.name: r for r in parties.classify_registrations(spark, source).collect()}
    assert rows["A"].territory == rows["B"].territory == "NEWTOWN"
    assert (rows["C"].business_type, rows["D"].customer_group) == (None, "E-commerce")
    coverage = parties.onboard_parties(spark, source).where("doctype = 'Territory Coverage'").collect()
    assert {(r.registration, json.loads(r.detail)["territory"]) for r in coverage} == {
        ("A", "NEWTOWN"), ("B", "NEWTOWN"), ("C", "All Territories"), ("D", "All Territories")}
    users = {"a@example.com", "mobile:0311"}
    assert {r.user for r in parties.party_grants(spark, source).collect()} == users


def test_taxonomy_adds_missing_parents_once(spark):
    taxonomy = spark.createDataFrame(
        [("Food", "Snacks", "Brand", ["x"]), ("Food", "Dairy", "Brand", ["x"]), ("Toys", "Toys", "Brand", ["x"])],
        "parent_group string, item_group string, attribute string, values array<string>")
    merged = catalog.merge_taxonomy_df(taxonomy, spark.createDataFrame([("Dairy",)], "name string"),
                                       spark.createDataFrame([], "name string"), spark.createDataFrame([], "item_group string, attribute string"))
    assert sorted((r.name, r.parent) for r in merged.where("kind = 'item_group'").collect()) == [("Food", None), ("Snacks", "Food"), ("Toys", None)]


def test_series_keep_their_order_and_totals_count_invoices_once(spark):
    deals = reports.deal_profitability(spark, src())
    newest = [r.name for r in deals.orderBy(F.desc("posting_date"), "name").limit(15).collect()]
    assert [r.label for r in report_views.report_series_df("deal_profitability", deals).orderBy("position").collect()] == newest
    periods = [r.label for r in report_views.report_series_df("sales_trend", reports.sales_trend(spark, src())).orderBy("position").collect()]
    assert periods == [str(r.period) for r in reports.sales_trend(spark, src()).collect()]
    rows = report_views.item_wise_sales_totals(spark, src()).collect()
    invoices = Tables(spark, src()).invoice_lines(["item_code"]).where("docstatus = 1").select("parent").distinct().count()
    assert rows[-1].item_code == "Total" and rows[-1].order_count == invoices
    assert [r.revenue for r in rows[:-1]] == sorted((r.revenue for r in rows[:-1]), reverse=True)


def test_listings_are_found_on_far_dates(spark):
    source = make_source(spark, {"listing": [
        {"name": "L1", "item": "I", "supplier": "S", "rate": Decimal("5"), "is_active": True, "valid_from": None, "valid_upto": date(1960, 1, 1)},
        {"name": "L2", "item": "I", "supplier": "S", "rate": Decimal("7"), "is_active": True, "valid_from": date(2150, 1, 1), "valid_upto": None},
    ]})
    days = [(1, "I", "", date(1955, 5, 5)), (2, "I", "", date(2025, 1, 1)), (3, "I", "", date(2200, 1, 1))]
    asked = spark.createDataFrame(days, "rid int, item string, tkey string, day date")
    found = {r.rid: r.offer and r.offer.name for r in booking.resolve_offers(asked, Tables(spark, source).listing).collect()}
    assert found == {1: "L1", 2: None, 3: "L2"}
