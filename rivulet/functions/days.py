"""Local days of instants, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def local_day_bounds(day: Column, zone: str) -> tuple[Column, Column]:
    """Instants of local midnight starting ``day`` and the next day in ``zone``."""
    def midnight(date: Column) -> Column:
        return F.convert_timezone(F.lit(zone), F.current_timezone(), date.cast("timestamp_ntz")).cast("timestamp")
    return midnight(day), midnight(F.date_add(day, 1))


def local_day(ts: Column, zone: str) -> Column:
    return F.to_date(F.convert_timezone(F.current_timezone(), F.lit(zone), ts.cast("timestamp_ntz")))
