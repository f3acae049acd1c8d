"""Text matching and derived strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def contains_pattern(text: str) -> str:
    """LIKE pattern for "contains ``text``", keeping its ``%`` and ``_`` wildcards.

    The value is passed as a literal, never spliced into SQL, so quotes are
    ordinary characters. A backslash is the escape character of Spark's LIKE,
    so it is doubled to stay an ordinary character too.
    """
    return "%" + text.replace("\\", "\\\\") + "%"


def text_match(col: str | Column, text: str) -> Column:
    """Case-insensitive "contains" with wildcards; a null value never matches."""
    c = F.col(col) if isinstance(col, str) else col
    return c.ilike(contains_pattern(text))


def is_given(value) -> bool:
    """A filter that is neither missing nor the empty string."""
    return value is not None and value != ""


def email_local(full_name: str | Column, local_id: str | Column) -> Column:
    """Mailbox name: the lower-cased name with each space made a dot, then the id."""
    name = F.col(full_name) if isinstance(full_name, str) else full_name
    ident = F.col(local_id) if isinstance(local_id, str) else local_id
    return F.concat(F.replace(F.lower(name), F.lit(" "), F.lit(".")), ident.cast("string"))
