"""Row filters of the reports: active flag, exact match, text match, optional AND."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nodestar.functions.text import is_given, text_match


def filter_active(df: DataFrame, col: str = "is_active") -> DataFrame:
    """Keep rows whose flag is true; false and null both drop."""
    return df.where(F.col(col) == F.lit(True))


def filter_equals(df: DataFrame, col: str, value: str) -> DataFrame:
    """Exact, case-sensitive equality; null never matches."""
    return df.where(F.col(col) == F.lit(value))


def filter_ilike(df: DataFrame, col: str, text: str) -> DataFrame:
    """Case-insensitive substring match keeping ``%``/``_`` wildcards; null never matches."""
    return df.where(text_match(col, text))


def optional_conditions(exact: dict[str, str | None] | None = None,
                        contains: dict[str, str | None] | None = None) -> list[Column]:
    """Conditions for the filters that were given; missing or empty ones impose nothing."""
    conds = []
    for col, value in (exact or {}).items():
        if is_given(value):
            conds.append(F.col(col) == F.lit(value))
    for col, value in (contains or {}).items():
        if is_given(value):
            conds.append(text_match(col, value))
    return conds


def filter_optional_and(df: DataFrame, exact: dict[str, str | None] | None = None,
                        contains: dict[str, str | None] | None = None) -> DataFrame:
    """AND of the given exact and contains filters."""
    for cond in optional_conditions(exact, contains):
        df = df.where(cond)
    return df
