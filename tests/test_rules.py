"""Hand-built cases for rules, rounding traps and laws. All rows are made up for the tests."""

from __future__ import annotations

import os
import random
import tempfile
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import make_source
from marketlens.functions.exprs import compact_money, half_even_ratio, iso_week_label
from marketlens.operators import booking, operations, reports
from marketlens.sources.tables import Tables

D = Decimal


def party(name, territory=None, credit_limit=None, **kw):
    row = {"name": name, "party_name": name.title(), "territory": territory, "credit_limit": credit_limit,
           "creation": "2024-01-01T00:00:00", "is_brand_owner": False, "registration_channel": "Web",
           "coverage": kw.pop("coverage", [])}
    row.update(kw)
    return row


def order(name, customer, docstatus=0, total="0", day="2025-01-01", **kw):
    row = {"name": name, "customer": customer, "company": "Acme Trading Co", "docstatus": docstatus,
           "grand_total": total, "transaction_date": day, "status": "Draft", "needs_supplier_assignment": False,
           "modified": day + "T00:00:00", "items": kw.pop("items", [])}
    row.update(kw)
    return row


def invoice(name, customer, docstatus=1, total="0", day="2025-01-01", **kw):
    row = {"name": name, "customer": customer, "company": "Acme Trading Co", "docstatus": docstatus,
           "grand_total": total, "posting_date": day, "status": "Paid", "is_return": False,
           "modified": day + "T00:00:00", "items": kw.pop("items", [])}
    row.update(kw)
    return row


def test_credit_fold_holds_do_not_consume(spark):
    src = make_source(spark, {
        "trade_party": [party("TP-A", credit_limit="100"), party("TP-B", credit_limit="0")],
        "sales_invoice": [invoice("INV-1", "TP-A", outstanding_amount="40", total="40")],
        "sales_order": [
            order("SO-1", "TP-A", total="50", day="2025-01-01"),
            order("SO-2", "TP-A", total="30", day="2025-01-02"),
            order("SO-3", "TP-A", total="10", day="2025-01-03"),
            order("SO-4", "TP-B", total="999999", day="2025-01-01"),
            order("SO-5", "TP-UNKNOWN", total="5", day="2025-01-01"),
        ],
    })
    got = {r.name: r.passed for r in booking.credit_check(spark, src).collect()}
    assert got == {"SO-1": True, "SO-2": False, "SO-3": True, "SO-4": True, "SO-5": True}


def test_trust_score_examples(spark):
    cases = {"TP-A": (10, 5, 1), "TP-B": (50, 50, 0), "TP-C": (1, 0, 4), "TP-D": (80, 1, 0)}
    invoices, tickets, orders = [], [], []
    for p, (n, on_time, k) in cases.items():
        orders.append(order(f"SO-{p}", p, docstatus=1))
        for i in range(n):
            ok = i < on_time
            invoices.append(invoice(f"INV-{p}-{i}", p, total="10", due_date="2025-02-01",
                                    outstanding_amount="0" if ok else "10", modified="2025-01-15T10:00:00"))
        for i in range(k):
            tickets.append({"name": f"TKT-{p}-{i}", "customer": p, "workflow_state": "Open", "modified": "2025-01-01T00:00:00"})
    src = make_source(spark, {"sales_invoice": invoices, "support_ticket": tickets, "sales_order": orders,
                              "trade_party": [party(p) for p in cases]})
    got = {r.customer: r.trust_score for r in operations.trust_scores(spark, src).collect()}
    assert got == {"TP-A": 19, "TP-B": 60, "TP-C": 0, "TP-D": 20}


def test_compact_money_labels(spark):
    values = [1240, 999950, -12, 3600000, 850000, 0, 12.5, 13.5, -1000000]
    df = spark.createDataFrame([(D(str(v)),) for v in values], "v decimal(18,2)")
    got = [r.label for r in df.select(compact_money("v").alias("label")).collect()]
    assert got == ["PKR 1.2K", "PKR 1000.0K", "-PKR 12", "PKR 3.6M", "PKR 850.0K", "PKR 0", "PKR 12", "PKR 14", "-PKR 1.0M"]


def test_half_even_ratio_and_iso_week(spark):
    df = spark.createDataFrame([(1, 16, D("1234.57"), 2)], "c long, n long, g decimal(18,2), k long")
    row = df.select(
        half_even_ratio("c", "n", 1, times=100).alias("pct"),
        half_even_ratio("g", "k", 2).alias("avg"),
        half_even_ratio("g", F.lit(0), 2).alias("zero"),
        iso_week_label(F.lit(date(1999, 1, 1))).alias("week"),
    ).first()
    assert (row.pct, row.avg, row.zero, row.week) == (D("6.2"), D("617.28"), 0, "1998-W53")


def test_overdue_days_and_escalation_boundaries(spark, tmp_path):
    as_of = date(2025, 6, 30)
    now = datetime(2025, 6, 30, 12, 0, 0)
    src = make_source(spark, {
        "trade_party": [party("TP-A"), party("TP-B"), party("TP-C")],
        "sales_invoice": [
            invoice("I1", "TP-A", outstanding_amount="5", due_date=str(as_of - timedelta(days=10))),
            invoice("I2", "TP-A", outstanding_amount="5", due_date=str(as_of - timedelta(days=3))),
            invoice("I3", "TP-B", outstanding_amount="5", due_date=str(as_of)),
            invoice("I4", "TP-C", outstanding_amount="0", due_date="2020-01-01"),
        ],
        "support_ticket": [
            {"name": "T1", "customer": "TP-A", "workflow_state": "Open", "raised_on": str(now - timedelta(hours=48)),
             "modified": "2025-06-01T00:00:00"},
            {"name": "T2", "customer": "TP-A", "workflow_state": "In Progress",
             "raised_on": str(now - timedelta(hours=48, seconds=1)), "modified": "2025-06-01T00:00:00"},
            {"name": "T3", "customer": "TP-A", "workflow_state": "Resolved", "raised_on": "2020-01-01T00:00:00",
             "modified": "2025-06-01T00:00:00"},
            {"name": "T4", "customer": "TP-A", "workflow_state": "Open", "raised_on": None, "modified": "2025-06-01T00:00:00"},
        ],
    })
    days = {r.party: r.payment_overdue_days for r in operations.overdue_days(spark, src, as_of=as_of).collect()}
    assert days == {"TP-A": 10, "TP-B": 0, "TP-C": 0}
    snapshot = str(tmp_path / "snapshot")
    escalated = [r.name for r in operations.escalate_tickets(spark, src, now=now, snapshot=snapshot).collect()]
    assert escalated == ["T2"]
    written = spark.read.parquet(snapshot)
    assert {r.name: r.workflow_state for r in written.collect()} == {"T1": "Open", "T2": "Escalated", "T3": "Resolved", "T4": "Open"}
    assert not [c for c in written.columns if c.startswith("_")]


def test_visit_compliance_rounds_half_even(spark):
    visits = [{"name": f"V{i}", "route": "R1", "sales_person": "FO-1", "customer": "TP-A", "visit_date": "2025-01-01",
               "status": "Completed" if i == 0 else "Planned"} for i in range(16)]
    src = make_source(spark, {"visit": visits})
    row = reports.visit_compliance(spark, src).first()
    assert (row.planned, row.completed, row.compliance) == (16, 1, D("6.2"))


def test_best_listing_prefers_exact_territory_then_price_then_name(spark):
    listings = [
        {"name": "LST-A-1", "item": "ITM-A", "supplier": "S1", "territory": "Town1", "rate": "12", "is_active": True,
         "serves_all_territories": False, "uom": "Nos", "modified": "2025-01-01T00:00:00"},
        {"name": "LST-A-2", "item": "ITM-A", "supplier": "S2", "territory": "", "rate": "5", "is_active": True,
         "serves_all_territories": False, "uom": "Nos", "modified": "2025-01-01T00:00:00"},
        {"name": "LST-A-0", "item": "ITM-A", "supplier": "S3", "territory": None, "rate": "5", "is_active": True,
         "serves_all_territories": False, "uom": "Nos", "modified": "2025-01-01T00:00:00"},
        {"name": "LST-A-9", "item": "ITM-A", "supplier": "S4", "territory": "Town2", "rate": "1", "is_active": True,
         "serves_all_territories": False, "uom": "Nos", "modified": "2025-01-01T00:00:00", "valid_upto": "2020-01-01"},
    ]
    territories = [{"name": "Root", "is_group": True}, {"name": "Town1", "is_group": False, "parent_territory": "Root"},
                   {"name": "Town2", "is_group": False, "parent_territory": "Root"}]
    src = make_source(spark, {"listing": listings, "territory": territories})
    got = {(r.territory): (r.listing, r.exact_match) for r in booking.best_listing(spark, src, as_of=date(2025, 6, 1)).collect()}
    assert got == {"Town1": ("LST-A-1", True), "Town2": ("LST-A-0", False), None: ("LST-A-0", False)}


def test_day_resolution_matches_brute_force(spark):
    rng = random.Random(7)
    base = date(2024, 1, 1)
    listings, lines = [], []
    for i in range(120):
        start = base + timedelta(days=rng.randint(-60, 600))
        end = start + timedelta(days=rng.randint(-5, 200))
        listings.append({
            "name": f"LST-{i:03d}", "item": f"ITM-{i % 4}", "supplier": f"S{i % 7}", "territory": rng.choice(["", "Town1", None]),
            "rate": str(rng.randint(1, 20)), "is_active": rng.random() > 0.1, "serves_all_territories": False, "uom": "Nos",
            "modified": "2025-01-01T00:00:00",
            "valid_from": None if rng.random() < 0.15 else str(start),
            "valid_upto": None if rng.random() < 0.15 else str(end),
        })
    for j in range(300):
        lines.append((f"R{j}", f"ITM-{j % 4}", rng.choice(["", "Town1"]), base + timedelta(days=rng.randint(-90, 800))))
    src = make_source(spark, {"listing": listings})
    probes = spark.createDataFrame(lines, "rid string, item string, tkey string, day date")
    got = {r.rid: (r.offer.name if r.offer else None) for r in booking.resolve_offers(probes, Tables(spark, src).listing).collect()}

    def valid(lst, d):
        lo = date.fromisoformat(lst["valid_from"]) if lst["valid_from"] else None
        hi = date.fromisoformat(lst["valid_upto"]) if lst["valid_upto"] else None
        return lst["is_active"] and (lo is None or lo <= d) and (hi is None or d <= hi)

    for rid, item, tkey, d in lines:
        cands = [(D(x["rate"]), x["name"]) for x in listings
                 if x["item"] == item and (x["territory"] or "") == tkey and valid(x, d)]
        want = min(cands)[1] if cands else None
        assert got[rid] == want, (rid, item, tkey, d)


def test_offers_are_resolved_without_multiplying_what_is_asked(spark):
    src = make_source(spark, {"listing": [{"name": "L", "item": "I", "supplier": "S", "rate": "5", "is_active": True}]})
    asked = spark.createDataFrame([("I", "", date(2025, 1, 1)), ("J", "", date(2025, 1, 1))], "item string, tkey string, day date")
    found = booking.resolve_offers(asked, Tables(spark, src).listing)
    assert "Generate" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert {r.item: r.offer and r.offer.name for r in found.collect()} == {"I": "L", "J": None}


def test_document_numbers_continue_and_never_truncate(spark):
    src = make_source(spark, {
        "trade_party": [party("TP-A", territory="Town1"), party("TP-B", territory="")],
        "sales_order": [order("Town1-SO-99999", "TP-A"), order("Town1-SO-00007", "TP-A"), order("Town1-SO-X1", "TP-A")],
        "order_request": [
            {"request_id": 2, "customer": "TP-A", "requested_at": "2025-01-02T00:00:00", "received_at": "2025-01-02T00:01:00"},
            {"request_id": 1, "customer": "TP-A", "requested_at": "2025-01-02T00:00:00", "received_at": "2025-01-02T00:01:00"},
            {"request_id": 3, "customer": "TP-B", "requested_at": "2025-01-01T00:00:00", "received_at": "2025-01-01T00:01:00"},
            {"request_id": 3, "customer": "TP-B", "requested_at": "2025-01-01T00:00:00", "received_at": "2025-01-01T00:01:00"},
        ],
    })
    got = {r.request_id: r.name for r in booking.document_numbers(spark, src).collect()}
    assert got == {1: "Town1-SO-100000", 2: "Town1-SO-100001", 3: "-SO-00001"}


def test_request_log_append_laws(spark):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    work = tempfile.mkdtemp(prefix="log-")
    once = booking.append_request_log(spark, src, target=os.path.join(work, "once"))
    twice_target = os.path.join(work, "twice")
    booking.append_request_log(spark, src, target=twice_target)
    twice = booking.append_request_log(spark, src, target=twice_target)
    assert once.count() == twice.count() == once.select("request_id").distinct().count()
    assert once.exceptAll(twice).count() == 0


def test_workflow_replay_folds_and_flags(spark):
    from marketlens.operators.workflows import replay_workflows

    logs = spark.createDataFrame(
        [
            ("Support Ticket", "T1", 2, "Resolve", "Support Agent"),
            ("Support Ticket", "T1", 1, "Start Progress", "Support Agent"),
            ("Support Ticket", "T2", 1, "Escalate", "System"),
            ("Support Ticket", "T2", 2, "Start Progress", "Support Agent"),
            ("Trade Scheme", "S1", 1, "Submit for Review", "Supplier"),
            ("Trade Scheme", "S1", 2, "Reject", "System Manager"),
            ("Trade Scheme", "S1", 3, "Revise", "Supplier"),
            ("Territory Exception Request", "E1", 1, "Approve", "Supplier"),
        ],
        "doctype string, document string, seq int, action string, role string",
    )
    got = {r.document: (r.state, r.illegal_moves, r.first_illegal) for r in replay_workflows(logs).collect()}
    assert got == {
        "T1": ("Resolved", 0, None),
        "T2": ("In Progress", 1, "Open -> Escalate by System"),
        "S1": ("Draft", 0, None),
        "E1": ("Pending", 1, "Pending -> Approve by Supplier"),
    }


def test_filtered_scan_conditions(spark):
    from marketlens.sources.scan import filtered_scan

    src = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    all_rows = spark.read.parquet(os.path.join(src, "sales_order.parquet"))
    got = filtered_scan(spark, src, "sales_order", {"docstatus": [0, 2], "grand_total": (">", 1000), "territory": None},
                        ["name"], limit=None)
    want = all_rows.where(F.col("docstatus").isin(0, 2) & (F.col("grand_total") > 1000) & F.col("territory").isNull()).select("name")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(grand_total" in plan and "IsNull(territory)" in plan
