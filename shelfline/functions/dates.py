"""Date arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def utc_date(epoch_seconds: str | Column) -> Column:
    """Convert a Unix timestamp in seconds to a UTC date."""
    seconds = F.col(epoch_seconds) if isinstance(epoch_seconds, str) else epoch_seconds
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).try_cast("int"))


def midnight_epoch(day: date) -> int:
    """Return the Unix timestamp in seconds for the start of ``day`` in UTC."""
    return (day - date(1970, 1, 1)).days * SECONDS_PER_DAY


def week_start(day: str | Column) -> Column:
    """Return the Monday on or before ``day``."""
    return F.trunc(day, "week")


def within_days(day: Column, end_date: Column, window_days: int) -> Column:
    """Check whether ``day`` falls in the ``window_days`` calendar days ending on ``end_date``, inclusive."""
    return F.datediff(end_date, day).between(0, window_days - 1)


def date_array(dates: Sequence[date]) -> Column:
    return F.expr(f"array({_date_literals(dates)})")


def on_dates(column: str, dates: Sequence[date]) -> Column:
    return F.expr(f"{column} IN ({_date_literals(dates)})")


def _date_literals(dates: Sequence[date]) -> str:
    return ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
