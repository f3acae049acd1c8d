"""Column expressions used by the reports and the warehouse load.

All are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from nodestar.functions.dates import (age_group, date_key, day_of_week_name, month_name,
                                      period_label, quarter_of, week_monday_first)
from nodestar.functions.money import currency_convert, format_count, format_millions, format_whole
from nodestar.functions.text import contains_pattern, email_local, text_match

__all__ = [
    "age_group", "date_key", "day_of_week_name", "month_name", "period_label", "quarter_of",
    "week_monday_first", "currency_convert", "format_count", "format_millions",
    "format_whole", "contains_pattern", "email_local", "text_match",
]
