"""Arrival checks for monthly facts loaded after the month ends."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_DAY_MICROS = 86_400_000_000


def late_flag(late_after_days: int = 45, loaded_at: str = "LoadedAt", year: str = "Year", month: str = "Month") -> Column:
    """True when the row arrived more than ``late_after_days`` days after the first instant (UTC)
    of the month following its (year, month); rows with no year or a month outside 1..12 are late.

    Computed on epoch days and microseconds, so the session time zone does not matter.
    """
    m, y = F.col(month), F.col(year)
    valid = y.isNotNull() & m.between(1, 12)
    next_month = F.when(valid, F.add_months(F.make_date(y, m, F.lit(1)), 1))
    deadline = (F.unix_date(next_month).cast("long") + late_after_days) * F.lit(_DAY_MICROS)
    return F.when(valid, F.unix_micros(F.col(loaded_at)) > deadline).otherwise(F.lit(True))
