"""Text builders for the DuckDB statements that state what queries return.

DuckDB divides decimals as doubles, so a half-even quotient is computed here in
exact integers: both operands are scaled to integers, the quotient is floored,
and the remainder decides the rounding.
"""

from __future__ import annotations


def half_even_div(num: str, num_scale: int, den: str, den_scale: int, digits: int) -> str:
    """SQL for ``num / den`` rounded half-even to ``digits`` decimals, 0 when ``den`` is 0.

    ``num_scale`` and ``den_scale`` are the decimal scales of the operands.
    """
    a = f"(CAST(({num}) * {10 ** num_scale} AS HUGEINT) * {10 ** (den_scale + digits)})"
    b = f"(CAST(({den}) * {10 ** den_scale} AS HUGEINT) * {10 ** num_scale})"
    sa = f"(CASE WHEN {b} < 0 THEN -{a} ELSE {a} END)"
    sb = f"abs({b})"
    r = f"((({sa} % {sb}) + {sb}) % {sb})"
    q = f"(({sa} - {r}) // {sb})"
    rounded = (
        f"({q} + CASE WHEN 2 * {r} > {sb} THEN 1 "
        f"WHEN 2 * {r} = {sb} AND {q} % 2 <> 0 THEN 1 ELSE 0 END)"
    )
    unit = "1" if digits == 0 else "0." + "0" * (digits - 1) + "1"
    value = f"CAST({rounded} AS DECIMAL(38,0)) * CAST({unit} AS DECIMAL({digits + 1},{digits}))"
    return f"(CASE WHEN coalesce({den}, 0) = 0 THEN 0 ELSE {value} END)"


def blank(c: str) -> str:
    return f"({c} IS NULL OR trim({c}) = '')"


def not_blank(c: str) -> str:
    return f"({c} IS NOT NULL AND trim({c}) <> '')"


def null_if_blank(c: str) -> str:
    return f"(CASE WHEN {not_blank(c)} THEN {c} END)"
