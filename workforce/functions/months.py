"""Calendar months as numbers, so that they can be subtracted."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_DAY_MICROS = 86_400_000_000


def month_number(year: Column, month: Column) -> Column:
    """Months since the start of year 0."""
    return year * 12 + month - 1


def utc_month_number(moment: str) -> Column:
    """:func:`month_number` of a timestamp in UTC, whatever the session's time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(moment) / F.lit(_DAY_MICROS)).cast("int"))
    return month_number(F.year(day), F.month(day))
