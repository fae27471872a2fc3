"""Table access: one Parquet file per table under a source folder.

Reads are lazy; Catalyst prunes the columns each query touches and pushes its
filters into the Parquet scan. Child lists (order and invoice lines, payment
references, coverage rows) stay nested in storage and are flattened with
``inline`` where a query needs them as rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_NAMES = (
    "territory",
    "referral_code",
    "trade_party",
    "product",
    "listing",
    "order_request",
    "sales_order",
    "sales_invoice",
    "payment",
    "visit",
    "support_ticket",
    "territory_exception",
    "setup_record",
    "delivery_note",
    "document_request",
    "portal_user",
)


def child_fields(column: str, fields: list[str]) -> Column:
    """``inline`` of only the named fields of an array-of-struct column.

    Extracting ``column.field`` arrays (rather than inlining whole structs)
    lets Spark prune the nested Parquet read to those fields, so a long field
    such as a line's HTML description is never read by reports that ignore it.
    """
    return F.inline(F.arrays_zip(*[F.col(f"{column}.{f}").alias(f) for f in fields]))


INVOICE_LINE_FIELDS = ["idx", "item_code", "item_name", "sales_order", "qty", "rate", "amount"]
ORDER_LINE_FIELDS = ["idx", "item_code", "item_listing", "qty", "rate", "amount"]


class Tables:
    """Lazy handles on the marketplace tables of one source folder."""

    def __init__(self, spark: SparkSession, source: str):
        self.spark = spark
        self.source = source.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.source}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return self.read(name)
        raise AttributeError(name)

    # Flattened child rows -------------------------------------------------

    def order_lines(self, fields: list[str] = ORDER_LINE_FIELDS) -> DataFrame:
        """One row per sales order line (the named fields), with the parent's header columns."""
        return self.sales_order.select(
            F.col("name").alias("parent"),
            "customer",
            "docstatus",
            "transaction_date",
            child_fields("items", fields),
        )

    def invoice_lines(self, fields: list[str] = INVOICE_LINE_FIELDS) -> DataFrame:
        """One row per sales invoice line (the named fields), with the parent's header columns."""
        return self.sales_invoice.select(
            F.col("name").alias("parent"),
            "customer",
            "territory",
            "docstatus",
            "posting_date",
            "grand_total",
            "referral_code",
            child_fields("items", fields),
        )

    def coverage(self) -> DataFrame:
        """Served-territory rows of every party (customer and supplier roles)."""
        return self.trade_party.select(
            F.col("name").alias("party"), child_fields("coverage", ["idx", "party_type", "territory", "is_primary"])
        )

    def payment_references(self) -> DataFrame:
        return self.payment.select(
            F.col("name").alias("payment"),
            "payment_type",
            "docstatus",
            "posting_date",
            child_fields("references", ["idx", "reference_doctype", "reference_name", "allocated_amount"]),
        )


def tables(spark: SparkSession, source: str | Tables) -> Tables:
    return source if isinstance(source, Tables) else Tables(spark, source)
