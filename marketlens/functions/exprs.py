"""Shared column expressions: blanks, money, half-even ratios, labels, calendars.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation. Money is exact decimal arithmetic throughout; rounding is
half-even (``bround``) on exact decimals.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
QTY = "decimal(18,3)"
RATE = "decimal(9,4)"

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: ColumnOrName) -> Column:
    """NULL, empty or only spaces."""
    c = col(c)
    return c.isNull() | (F.trim(c) == "")


def not_blank(c: ColumnOrName) -> Column:
    c = col(c)
    return c.isNotNull() & (F.trim(c) != "")


def blank_as_null(c: ColumnOrName) -> Column:
    c = col(c)
    return F.when(not_blank(c), c)


def money(c: ColumnOrName) -> Column:
    return col(c).cast(MONEY)


def zero_if_null(c: ColumnOrName) -> Column:
    return F.coalesce(col(c), F.lit(0))


def money_or_zero(c: ColumnOrName) -> Column:
    return F.coalesce(col(c).cast(MONEY), F.lit(0).cast(MONEY))


def half_even_ratio(num: ColumnOrName, den: ColumnOrName, scale: int, times: int = 1) -> Column:
    """``times x num / den`` rounded half-even to ``scale`` decimals; 0 on a zero or NULL denominator.

    Both operands are exact decimals (or integers), so the quotient is exact to
    at least twelve places before rounding.
    """
    num, den = col(num), col(den)
    if times != 1:
        num = num * F.lit(times)
    safe = F.when(den != 0, den)
    return F.coalesce(F.bround(num.cast("decimal(38,16)") / safe, scale), F.lit(0))


def in_date_range(c: ColumnOrName, from_date=None, to_date=None) -> Column:
    """Inclusive range test; an absent bound filters nothing."""
    c = col(c)
    cond = F.lit(True)
    if from_date is not None:
        cond = cond & (c >= F.lit(_as_date(from_date)))
    if to_date is not None:
        cond = cond & (c <= F.lit(_as_date(to_date)))
    return cond


def _as_date(d):
    if isinstance(d, str):
        return date.fromisoformat(d)
    return d


def as_date(d) -> date | None:
    return None if d is None else _as_date(d)


def ntz_literal(value) -> Column:
    """A timestamp_ntz literal for a naive datetime, independent of any time zone setting."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def month_label(c: ColumnOrName) -> Column:
    return F.date_format(col(c), "yyyy-MM")


def iso_week_label(c: ColumnOrName) -> Column:
    """ISO week-year and week, e.g. 1999-01-01 -> '1998-W53'."""
    c = col(c)
    return F.format_string(
        "%04d-W%02d", F.extract(F.lit("YEAROFWEEK"), c), F.weekofyear(c)
    )


def period_label(c: ColumnOrName, period: str) -> Column:
    """Daily 'yyyy-MM-dd', Weekly ISO 'YYYY-Www', else Monthly 'yyyy-MM'."""
    if period == "Daily":
        return F.date_format(col(c), "yyyy-MM-dd")
    if period == "Weekly":
        return iso_week_label(c)
    return month_label(c)


def compact_money(c: ColumnOrName, currency: str = "PKR") -> Column:
    """Sign first, then the currency: 'PKR 3.6M', 'PKR 850.0K', '-PKR 12'.

    Millions and thousands keep one decimal, smaller values none; rounding is
    half-even on the exact decimal value.
    """
    c = col(c).cast("decimal(20,2)")
    a = F.abs(c)
    sign = F.when(c < 0, F.lit("-")).otherwise(F.lit(""))
    millions = F.bround(a / F.lit(1000000), 1).cast("decimal(20,1)").cast("string")
    thousands = F.bround(a / F.lit(1000), 1).cast("decimal(20,1)").cast("string")
    whole = F.bround(a, 0).cast("decimal(20,0)").cast("string")
    body = (
        F.when(a >= 1000000, F.concat(millions, F.lit("M")))
        .when(a >= 1000, F.concat(thousands, F.lit("K")))
        .otherwise(whole)
    )
    return F.concat(sign, F.lit(f"{currency} "), body)


def month_calendar(spark: SparkSession, first: date, last: date) -> DataFrame:
    """One row per calendar month from ``first``'s month to ``last``'s, as 'yyyy-MM' labels.

    The calendar is bounded by its parameters, not by the data.
    """
    return spark.range(1).select(
        F.explode(
            F.sequence(
                F.trunc(F.lit(first), "month"),
                F.trunc(F.lit(last), "month"),
                F.expr("interval 1 month"),
            )
        ).alias("month_start")
    ).select(month_label("month_start").alias("month"), "month_start")


def day_calendar(spark: SparkSession, first: date, last: date) -> DataFrame:
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day")
    )


def first_by(value: ColumnOrName, *order: Column) -> Column:
    """The value of the row with the smallest ``order`` tuple (ties broken by the tuple)."""
    return F.min_by(col(value), F.struct(*order))
