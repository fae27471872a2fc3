"""Hand-built cases for couriers, charges, schemes, reorders, catalog, coverage and gate passes.

All names, rates and quantities here are made up for the tests.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from marketlens.operators import catalog, fulfilment

D = Decimal


def test_courier_preference_primary_then_rate(spark):
    couriers = spark.createDataFrame(
        [("C1", True, D("50")), ("C2", True, D("10")), ("C3", False, D("1")), ("C4", True, None)],
        "name string, is_active boolean, base_rate decimal(18,2)")
    coverage = spark.createDataFrame(
        [("C1", "T1", True), ("C2", "T1", False), ("C3", "T1", True), ("C2", "T2", False), ("C4", "T2", False), ("C3", "T3", True)],
        "courier string, territory string, is_primary boolean")
    got = {r.territory: r.courier_partner for r in fulfilment.preferred_couriers(couriers, coverage).collect()}
    assert got == {"T1": "C1", "T2": "C4"}
    notes = spark.createDataFrame(
        [("DN1", "P1", None, date(2025, 1, 1), 1, [(2, "SO-9"), (1, None)]),
         ("DN2", "P2", "T3", date(2025, 1, 1), 1, [(1, "SO-8")]),
         ("DN3", "P1", "T1", date(2025, 1, 1), 0, [])],
        "name string, customer string, territory string, posting_date date, docstatus int, items array<struct<idx:int,against_sales_order:string>>")
    parties = spark.createDataFrame([("P1", "T2"), ("P2", "T1")], "name string, territory string")
    out = {r.delivery_note: (r.territory, r.courier_partner, r.sales_order, r.warning is None)
           for r in fulfilment.assign_couriers(spark, notes, parties, couriers, coverage).collect()}
    assert out == {"DN1": ("T2", "C4", "SO-9", True), "DN2": ("T3", None, "SO-8", False)}
