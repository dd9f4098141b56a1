"""Calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_key(date: Column) -> Column:
    """A date as its ``yyyy-MM`` month; null stays null."""
    return F.date_format(date, "yyyy-MM")


def utc_date(moment: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session's time zone."""
    days = F.floor(F.unix_seconds(moment) / F.lit(86400)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)
