"""Money arithmetic and report formatting.

Amounts are stored as doubles. Sums are taken over exact decimals so that the
rounded result does not depend on partitioning or summation order, then rounded
half away from zero to cents and returned as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_MONEY = "decimal(28,6)"


def exact(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(EXACT_MONEY)


def exact_sum(c) -> Column:
    """Aggregate: exact decimal sum of a money column (NULLs ignored, NULL if all are NULL)."""
    return F.sum(exact(c))


def cents(c) -> Column:
    """Round an exact amount half away from zero to 2 dp and return it as a double."""
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c, 2).cast("double")


def rounded_sum(c) -> Column:
    """Aggregate: sum of a money column rounded to cents, 0.0 when there is no non-NULL amount."""
    return F.coalesce(cents(exact_sum(c)), F.lit(0.0))


def with_commas(c, decimals: int) -> Column:
    """Text with thousands separators and a fixed number of decimals, as in 1,234,567.50."""
    c = F.col(c) if isinstance(c, str) else c
    if decimals:
        c = F.round(c.cast("decimal(38,6)"), decimals)
    return F.format_number(c, decimals)
