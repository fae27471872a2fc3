"""Statements, allocations, order progress, visit credit, merged parties and operations charts against SQL and their own laws."""

from __future__ import annotations

import os

import pytest

from builders import make_source
from marketlens.operators import field_sales, fulfilment, receivables, report_views
from marketlens.plans import merging
from oracle_compare import assert_same_rows, duck

CASES = [
    ("buyer_statements", receivables.buyer_statements, receivables.BUYER_STATEMENTS_SQL),
    ("allocate_receipts", receivables.allocate_receipts, receivables.ALLOCATE_RECEIPTS_SQL),
    ("refresh_order_statuses", fulfilment.refresh_order_statuses, fulfilment.REFRESH_ORDER_STATUSES_SQL),
    ("orders_from_visits", field_sales.orders_from_visits, field_sales.ORDERS_FROM_VISITS_SQL),
    ("operations_charts", report_views.operations_charts, report_views.OPERATIONS_CHARTS_SQL),
    ("merge_duplicate_parties", merging.merge_duplicate_parties, merging.MERGE_DUPLICATE_PARTIES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, query, sql):
    source = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(query(spark, source), duck(source), sql)


def receipt(name, amount, day):
    return {"name": name, "docstatus": 1, "payment_type": "Receive", "party_type": "Customer", "party": "A", "received_amount": amount, "posting_date": day, "references": []}


def invoice(name, amount, day):
    return {"name": name, "docstatus": 1, "customer": "A", "outstanding_amount": amount, "posting_date": day}


@pytest.mark.parametrize("together", [1, 2, 50_000])
def test_receipts_fill_invoices_in_order(spark, tmp_path, monkeypatch, together):
    # Made-up receipts and invoices; the split into ranges of money must not show.
    monkeypatch.setattr(receivables, "MATCHED_TOGETHER", together)
    source = make_source(spark, {
        "payment": [receipt("P1", 70, "2025-01-01"), receipt("P2", 50, "2025-01-02"), receipt("P3", 1000, "2025-01-02")],
        "sales_invoice": [invoice("I1", 100, "2025-01-01"), invoice("I2", 40, "2025-01-01"), invoice("I3", 1, "2025-02-01"), invoice("I4", 2, "2025-02-01")],
    })
    out = str(tmp_path / "out")
    found = {(r.payment, r.invoice): int(r.amount) for r in receivables.allocate_receipts(spark, source, out).collect()}
    assert found == {("P1", "I1"): 70, ("P2", "I1"): 30, ("P2", "I2"): 20, ("P3", "I2"): 20, ("P3", "I3"): 1, ("P3", "I4"): 2}
    again = receivables.allocate_receipts(spark, source, out)
    assert again.count() == len(found)
    assert receivables.allocate_receipts(spark, out).isEmpty()
    assert spark.read.parquet(f"{out}/sales_invoice.parquet").selectExpr("sum(outstanding_amount)").first()[0] == 0


def test_a_stopped_merge_is_completed_and_finds_nothing_more(spark, tmp_path, monkeypatch):
    source, out = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), str(tmp_path / "out")
    write = merging.write_once

    def stops(df, path):
        if path.endswith("listing.parquet"):
            raise RuntimeError("stopped")
        return write(df, path)

    monkeypatch.setattr(merging, "write_once", stops)
    with pytest.raises(RuntimeError):
        merging.merge_duplicate_parties(spark, source, out)
    monkeypatch.setattr(merging, "write_once", write)
    assert not merging.merge_duplicate_parties(spark, source, out).isEmpty()
    assert merging.merge_duplicate_parties(spark, out).isEmpty()
    for name in [*merging.PARTY_FIELDS, "portal_user"]:
        assert spark.read.parquet(f"{out}/{name}.parquet").count() == spark.read.parquet(f"{source}/{name}.parquet").count()


def test_renewed_orders_keep_all_else(spark, tmp_path):
    source, out = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), str(tmp_path / "out")
    fulfilment.refresh_order_statuses(spark, source, out)
    old, new = (spark.read.parquet(f"{folder}/sales_order.parquet").drop("status") for folder in (source, out))
    assert old.exceptAll(new).isEmpty() and new.exceptAll(old).isEmpty()
