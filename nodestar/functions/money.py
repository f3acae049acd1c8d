"""Money expressions: currency conversion and display formats."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

KES_PER_USD = Decimal(130)


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def currency_convert(amount: str | Column, rate: Decimal = KES_PER_USD,
                     scale: int = 2, precision: int = 18) -> Column:
    """KES to USD in exact decimal arithmetic, rounded half away from zero."""
    q = _c(amount) / F.lit(rate).cast("decimal(10,0)")
    return F.round(q, scale).cast(f"decimal({precision},{scale})")


def format_count(col: str | Column) -> Column:
    """Whole number with a comma every three digits ('1,234,567')."""
    return F.format_number(_c(col).cast("decimal(38,0)"), 0)


def format_millions(amount: str | Column) -> Column:
    """Amount in millions to one decimal, halves to even, without grouping ('16.9')."""
    # decimal(25,2) / 10^6 keeps 13 fractional digits, so the one rounding step is exact.
    v = F.bround(_c(amount).cast("decimal(25,2)") / F.lit(1000000).cast("decimal(7,0)"), 1)
    return v.cast("decimal(38,1)").cast("string")


def format_whole(amount: str | Column, rate: Decimal = KES_PER_USD) -> Column:
    """Converted amount rounded to a whole number, halves to even, comma grouped."""
    v = F.bround(_c(amount).cast("decimal(25,2)") / F.lit(rate).cast("decimal(10,0)"), 0)
    return F.format_number(v.cast("decimal(38,0)"), 0)
