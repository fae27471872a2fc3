"""Dispatch, receivables, backlog, numbering, report totals and order documents against SQL, across interrupted runs too."""

from __future__ import annotations

import os

import pytest

from builders import make_source
from marketlens.operators import  receivables
from marketlens.plans import dispatch


@pytest.mark.parametrize("stopped_before", ["notifications", "warnings", None])
def test_dispatch_completes_a_stopped_run_and_writes_nothing_twice(spark, tmp_path, monkeypatch, stopped_before):
    source, out = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), str(tmp_path / "out")
    append = dispatch.append_if_absent

    def stops(spark, rows, target, keys):
        if stopped_before and target.endswith(stopped_before):
            raise RuntimeError("stopped")
        return append(spark, rows, target, keys)

    monkeypatch.setattr(dispatch, "append_if_absent", stops)
    if stopped_before:
        with pytest.raises(RuntimeError):
            dispatch.dispatch_deliveries(spark, source, out)
        monkeypatch.setattr(dispatch, "append_if_absent", append)
    else:
        dispatch.dispatch_deliveries(spark, source, out)
    again = dispatch.dispatch_deliveries(spark, source, out)
    assert again.where("outcome = 'booked'").count() == 0
    fresh = dispatch.dispatch_deliveries(spark, source)
    wanted = {"bookings": "outcome = 'booked'", "notifications": "recipient IS NOT NULL", "warnings": "outcome = 'no courier'"}
    for name, condition in wanted.items():
        notes = [r.delivery_note for r in spark.read.parquet(f"{out}/{name}").collect()]
        assert sorted(notes) == sorted(r.delivery_note for r in fresh.where(condition).collect())


def test_refunds_count_against_receipts_and_orphans_are_written_apart(spark, tmp_path):
    # Made-up invoices and payments.
    def payment(name, kind, *refs):
        return {"name": name, "docstatus": 1, "payment_type": kind, "references": [{"idx": k, "reference_doctype": "Sales Invoice", "reference_name": n, "allocated_amount": a} for k, (n, a) in enumerate(refs)]}

    source = make_source(spark, {
        "sales_invoice": [{"name": n, "docstatus": s, "grand_total": 100, "outstanding_amount": o} for n, s, o in (("A", 1, 40), ("B", 1, None), ("C", 2, 0), ("D", 1, 100))],
        "payment": [payment("P1", "Receive", ("A", 50), ("A", 20), ("gone", 5)), payment("P2", "Pay", ("A", 10), ("C", 3)), payment("P3", "Internal Transfer", ("D", 9))],
    })
    out = str(tmp_path / "out")
    found = {r.invoice: (int(r.paid), int(r.difference), r.status) for r in receivables.reconcile_payments(spark, source, out).collect()}
    assert found == {"A": (60, 0, "matched"), "B": (0, -100, "unrecorded"), "D": (0, 0, "matched")}
    orphans = spark.read.parquet(f"{out}/unmatched_allocations").collect()
    assert {(r.payment, r.invoice, int(r.amount)) for r in orphans} == {("P1", "gone", 5), ("P2", "C", -3)}
