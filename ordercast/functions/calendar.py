"""Calendar expressions: period starts and labels, weekday numbering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Supported resampling frequencies.
PERIODS = ("day", "week", "month", "quarter", "year")


def period_start(day: Column, freq: str) -> Column:
    """First day of the period containing ``day`` (weeks start on Monday)."""
    d = day.cast("date")
    if freq == "day":
        return d
    if freq == "week":
        return F.date_sub(d, F.weekday(d))
    if freq in ("month", "quarter", "year"):
        return F.trunc(d, freq)
    raise ValueError(f"unsupported frequency {freq!r}; use one of {PERIODS}")


def period_end(start: Column, freq: str) -> Column:
    """Label of a period by its last day (weeks end on Sunday)."""
    if freq == "day":
        return start
    if freq == "week":
        return F.date_add(start, 6)
    if freq == "month":
        return F.last_day(start)
    if freq == "quarter":
        return F.last_day(F.add_months(start, 2))
    if freq == "year":
        return F.last_day(F.add_months(start, 11))
    raise ValueError(f"unsupported frequency {freq!r}; use one of {PERIODS}")


def monday_weekday(day: Column) -> Column:
    """Weekday number with Monday = 0 and Sunday = 6."""
    return F.weekday(day)
