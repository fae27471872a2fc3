"""A filtered, projected scan of one table, the building block behind every list lookup.

Conditions are ANDed and an absent one adds nothing: a scalar means equality, a
list or tuple of values membership, ``None`` a NULL test, and a pair
``(op, value)`` with op one of <, <=, >, >=, != a comparison. All of them are
plain column predicates, so they reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.tables import tables

OPERATORS = {
    "<": lambda c, v: c < v,
    "<=": lambda c, v: c <= v,
    ">": lambda c, v: c > v,
    ">=": lambda c, v: c >= v,
    "!=": lambda c, v: c != v,
}


def condition(column: str, value) -> Column:
    c = F.col(column)
    if value is None:
        return c.isNull()
    if isinstance(value, tuple) and len(value) == 2 and value[0] in OPERATORS:
        return OPERATORS[value[0]](c, F.lit(value[1]))
    if isinstance(value, (list, tuple, set)):
        return c.isin(list(value))
    return c == F.lit(value)


def filtered_scan(
    spark: SparkSession,
    source,
    table: str = "sales_invoice",
    filters: dict | None = None,
    fields: list[str] | None = None,
    order_by: list | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Rows of ``table`` matching every filter, projected to ``fields``, optionally ordered and limited.

    By default: submitted invoices' name, customer, posting date and grand
    total, newest first.
    """
    if filters is None and table == "sales_invoice":
        filters = {"docstatus": 1}
    if fields is None and table == "sales_invoice":
        fields = ["name", "customer", "posting_date", "grand_total"]
    if order_by is None and table == "sales_invoice":
        order_by = [F.desc("posting_date"), F.col("name")]
    df = tables(spark, source).read(table)
    for column, value in (filters or {}).items():
        df = df.where(condition(column, value))
    if fields:
        df = df.select(*fields)
    if order_by:
        df = df.orderBy(*order_by)
    if limit is not None:
        df = df.limit(limit)
    return df


FILTERED_SCAN_SQL = "SELECT name, customer, posting_date, grand_total FROM sales_invoice WHERE docstatus = 1"
