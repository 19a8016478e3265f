"""Calendar columns in UTC, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_hour(at: Column | str) -> Column:
    """Hour of the day, 0 to 23."""
    return F.pmod(F.floor(F.unix_seconds(at) / 3600), F.lit(24)).cast("int")


def utc_week_start(at: Column | str) -> Column:
    """Date of the Monday on or before the day."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(at) / 86400).cast("int"))
    return F.next_day(F.date_sub(day, 7), "Mon")
