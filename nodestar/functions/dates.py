"""Calendar expressions: keys, parts, names, weeks, labels and age bands."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reporting age bands: (exclusive upper age, label); ages at or above the last bound are elderly.
AGE_BANDS = [(18, "Child (0-17)"), (36, "Youth (18-35)"), (60, "Adult (36-59)")]
AGE_ELDERLY = "Elderly (60+)"
AGE_UNKNOWN = "Unknown"
DEFAULT_AS_OF = dt.date(2025, 6, 30)


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def date_key(col: str | Column) -> Column:
    """yyyymmdd integer of a date; null stays null."""
    d = _c(col)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def quarter_of(col: str | Column) -> Column:
    return F.quarter(_c(col)).cast("int")


def month_name(col: str | Column) -> Column:
    """Full English month name ('January')."""
    return F.date_format(_c(col), "MMMM")


def day_of_week_name(col: str | Column) -> Column:
    """Full English weekday name ('Monday')."""
    return F.date_format(_c(col), "EEEE")


def week_monday_first(col: str | Column) -> Column:
    """Week of year counted from the first Monday; earlier days are week 0.

    ``weekday`` is 0 for Monday, so ``(day_of_year + 6 - weekday) div 7``.
    """
    d = _c(col)
    return ((F.dayofyear(d) + F.lit(6) - F.weekday(d)) / F.lit(7)).cast("int")


def period_label(month_name_col: str | Column, year_col: str | Column) -> Column:
    """'Jan 2023' from a full month name and a year."""
    return F.concat(F.substring(_c(month_name_col), 1, 3), F.lit(" "),
                    _c(year_col).cast("string"))


def age_years(dob: str | Column, as_of: dt.date = DEFAULT_AS_OF) -> Column:
    """Calendar-year age: year(as_of) - year(dob); birthdays are ignored."""
    return (F.lit(as_of.year) - F.year(_c(dob))).cast("int")


def age_group(dob: str | Column, as_of: dt.date = DEFAULT_AS_OF) -> Column:
    """Age band of a birth date; a missing date gives 'Unknown'."""
    d = _c(dob)
    age = age_years(d, as_of)
    expr = F.when(d.isNull(), F.lit(AGE_UNKNOWN))
    for bound, label in AGE_BANDS:
        expr = expr.when(age < bound, F.lit(label))
    return expr.otherwise(F.lit(AGE_ELDERLY))
