"""Queries built by purpose: checked against SQL where it states the result, else against hand-built rows and laws.

All rows built here are made up for the tests.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import functions as F

from builders import make_source
from oracle_compare import assert_same_rows, duck
from marketlens.operators import catalog, finance, operations, parties


def odd_source():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_publishable_items_and_stamps_match_sql(spark):
    for scale in ("sf0.01", "odd"):
        src = os.path.join(os.environ["TEST_DATA_DIR"], scale)
        assert_same_rows(catalog.publishable_items(spark, src), duck(src), catalog.PUBLISHABLE_ITEMS_SQL)
        assert_same_rows(operations.decision_stamps(spark, src), duck(src), operations.DECISION_STAMPS_SQL)


def test_publishable_items_skips_published(spark):
    src = odd_source()
    everything = catalog.publishable_items(spark, src)
    some = everything.limit(3).select("item_code")
    rest = catalog.publishable_items(spark, src, published=some)
    assert rest.count() == everything.count() - 3


def test_visit_events_last_event_wins(spark):
    src = make_source(spark, {
        "visit": [
            {"name": "V1", "route": "R", "sales_person": "FO", "customer": "C", "visit_date": "2025-01-01", "status": "Planned"},
            {"name": "V2", "route": "R", "sales_person": "FO", "customer": "C", "visit_date": "2025-01-01", "status": "Planned"},
            {"name": "V3", "route": "R", "sales_person": "FO", "customer": "C", "visit_date": "2025-01-01", "status": "Missed"},
        ],
        "sales_order": [{"name": "SO-1", "customer": "C", "company": "X", "docstatus": 1, "grand_total": "1",
                         "transaction_date": "2025-01-01", "status": "To Bill", "needs_supplier_assignment": False,
                         "modified": "2025-01-01T00:00:00", "items": []}],
    })
    events = spark.createDataFrame(
        [
            ("V1", "check_in", datetime(2025, 1, 1, 9), 31.5, 74.3, None),
            ("V1", "check_out", datetime(2025, 1, 1, 10), None, None, "SO-1"),
            ("V2", "check_out", datetime(2025, 1, 1, 9), None, None, "SO-404"),
            ("V2", "check_in", datetime(2025, 1, 1, 11), 1.0, 2.0, None),
        ],
        "visit string, kind string, event_time timestamp_ntz, latitude double, longitude double, sales_order string",
    )
    got = {r.name: r for r in operations.apply_visit_events(spark, src, events=events).collect()}
    assert got["V1"].status == "Completed" and got["V1"].sales_order == "SO-1" and got["V1"].check_in_latitude == 31.5
    assert got["V2"].status == "Checked In" and got["V2"].sales_order is None
    assert got["V3"].status == "Missed"


def test_recorded_events_reproduce_completed_visits(spark):
    src = odd_source()
    out = operations.apply_visit_events(spark, src)
    assert out.count() == spark.read.parquet(os.path.join(src, "visit.parquet")).count()
    assert out.where(F.col("check_out_time").isNotNull() & (F.col("check_out_time") >= F.coalesce("check_in_time", "check_out_time"))
                     & (F.col("status") != "Completed")).count() == 0


def test_registration_classification_and_fan_out(spark):
    src = make_source(spark, {
        "territory": [{"name": "All Territories", "is_group": True}, {"name": "Lahore", "is_group": False,
                                                                    "parent_territory": "All Territories"}],
        "trade_party": [
            {"name": "TP-1", "party_name": " Alpha Traders ", "customer_group": "Manufacturer / Importer", "territory": "lahore",
             "email": " Alpha@Example.com ", "mobile_no": "0300 1234567", "creation": "2024-01-01T00:00:00",
             "is_brand_owner": True, "registration_channel": "Web", "coverage": []},
            {"name": "TP-2", "party_name": "Beta", "customer_group": "Distributor", "territory": "Newtown",
             "email": "bad-email", "mobile_no": "0311", "creation": "2024-01-02T00:00:00", "is_brand_owner": False,
             "registration_channel": "Web", "coverage": []},
            {"name": "TP-3", "party_name": "Gamma", "customer_group": None, "territory": "",
             "email": None, "mobile_no": "0322", "creation": "2024-01-03T00:00:00", "is_brand_owner": False,
             "registration_channel": "Web", "coverage": []},
        ],
    })
    got = {r.name: (r.customer_group, r.territory, r.new_territory) for r in parties.classify_registrations(spark, src).collect()}
    assert got == {"TP-1": ("Manufacturer / Importer", "Lahore", False), "TP-2": ("Distributor", "Newtown", True),
                   "TP-3": ("Retailer", "All Territories", False)}
    docs = parties.onboard_parties(spark, src)
    counts = {r.registration: r["count"] for r in docs.groupBy("registration").count().collect()}
    assert counts == {"TP-1": 7, "TP-2": 7, "TP-3": 6}
    assert docs.select("document").distinct().count() == docs.count()
    grants = parties.party_grants(spark, src)
    roles = {r.user: sorted(r.roles) for r in grants.where("kind = 'role'").groupBy("user").agg(F.collect_list("value").alias("roles")).collect()}
    assert roles == {"alpha@example.com": ["Customer", "Supplier"], "mobile:0311": ["Customer", "Distributor Admin", "Supplier"],
                     "mobile:0322": ["Customer", "Supplier"]}


def test_a_number_signs_in_the_first_enabled_user_of_its_business(spark):
    # Made-up users and parties.
    grants = [{"allow": "Customer", "for_value": "TP-1"}, {"allow": "Supplier", "for_value": "TP-1"}]
    src = make_source(spark, {
        "trade_party": [{"name": "TP-1", "mobile_no": "0300-1234567"}],
        "portal_user": [{"name": n, "enabled": n != "a", "roles": ["Supplier", "Customer"], "grants": grants if n != "d" else []} for n in "abcd"],
    })
    found = {r.user: (r.roles, r.customer, r.supplier, r.mobile_no) for r in parties.user_context(spark, src).collect()}
    both = ["Customer", "Supplier"]
    assert found == {"b": (both, "TP-1", "TP-1", "3001234567"), "c": (both, "TP-1", "TP-1", None), "d": (both, None, None, None)}


def test_every_company_has_both_referral_accounts_or_is_told_of(spark):
    src = odd_source()
    setup = spark.read.parquet(os.path.join(src, "setup_record.parquet"))
    present = {r.name for r in setup.where("kind = 'Account'").collect()}
    created = finance.missing_referral_accounts(spark, src).collect()
    warned = finance.referral_account_warnings(spark, src).collect()
    assert {r.parent_account for r in created} and not {r.account for r in [*created, *warned]} & present
    found = {(r.company, r.account) for r in [*created, *warned]}
    for company in setup.where("kind = 'Company'").collect():
        for kind in ("Payable", "Expense"):
            account = f"Referral Commission {kind} - {company.abbr or ''}"
            assert account in present or (company.name, account) in found


def test_registration_and_visit_jobs_match_sql(spark):
    for scale in ("sf0.01", "odd"):
        src = os.path.join(os.environ["TEST_DATA_DIR"], scale)
        con = duck(src)
        assert_same_rows(finance.missing_referral_accounts(spark, src), con, finance.MISSING_REFERRAL_ACCOUNTS_SQL)
        assert_same_rows(parties.classify_registrations(spark, src), con, parties.CLASSIFY_REGISTRATIONS_SQL)
        assert_same_rows(parties.party_grants(spark, src), con, parties.PARTY_GRANTS_SQL)
        assert_same_rows(operations.apply_visit_events(spark, src), con, operations.APPLY_VISIT_EVENTS_SQL)
