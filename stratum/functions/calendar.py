"""Calendar attributes of a date, as the date dimension stores them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(d) -> Column:
    """Integer key yyyyMMdd of a date (year * 10000 + month * 100 + day)."""
    d = F.col(d) if isinstance(d, str) else d
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint")


def date_attributes(d) -> list[Column]:
    """The date dimension's columns for date column d: key, date, day and month short names, quarter, year."""
    d = F.col(d) if isinstance(d, str) else d
    return [
        date_key(d).alias("date_sk"),
        d.alias("full_date"),
        F.date_format(d, "EEE").alias("day_of_week"),
        F.date_format(d, "MMM").alias("month_name"),
        F.quarter(d).cast("bigint").alias("quarter"),
        F.year(d).cast("bigint").alias("year"),
    ]
