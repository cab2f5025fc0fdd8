"""Text predicates and key builders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A value is blank when it is null, empty, or only Unicode white space
# (space, tab, line breaks, no-break and ideographic spaces, and the rest of
# the Unicode White_Space property).
_BLANK = r"^\p{IsWhite_Space}*$"

# Decimal integer text, as stored in keyed-store counter and time cells.
INTEGER_TEXT = r"^-?[0-9]+\z"

KEY_SEPARATOR = ":"


def is_blank(c: Column) -> Column:
    return c.isNull() | c.rlike(_BLANK)


def integer_or_null(c: Column) -> Column:
    """Integer cell text as a long; null for missing, empty or non-integer text."""
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def integer_or_zero(c: Column) -> Column:
    """Counter cell text as a long, where missing, empty or unreadable counts as 0."""
    return F.coalesce(integer_or_null(c), F.lit(0).cast("bigint"))


def row_key(*parts: Column) -> Column:
    """Composite keyed-store row key: the parts joined by ':' (null parts skipped)."""
    return F.concat_ws(KEY_SEPARATOR, *parts)
