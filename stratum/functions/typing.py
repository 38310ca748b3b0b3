"""Strict typing of feed text.

Feeds carry every field as text. These rules decide which texts are values of a
type; anything else types as NULL and, when the text was not empty, is reported
as a rejected value. All rules are built-in expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text shapes: an ISO calendar date written with four-digit year and
# two-digit month and day; an optionally negative whole number; an optionally
# negative decimal number with an optional fractional part.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
INTEGER_PATTERN = r"^-?[0-9]+$"
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(c) -> Column:
    """Date of text written exactly as yyyy-MM-dd that names a real calendar day, else NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def strict_long(c) -> Column:
    """bigint of text that is, after trimming outer spaces, an optional minus and digits, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def strict_decimal_double(c) -> Column:
    """double of text that is, after trimming outer spaces, an optional minus, digits and optional decimals."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def is_bad(raw, typed) -> Column:
    """True when a non-empty text failed its type (NULL and '' are absent values, not failures)."""
    raw = _col(raw)
    return raw.isNotNull() & (raw != F.lit("")) & _col(typed).isNull()
