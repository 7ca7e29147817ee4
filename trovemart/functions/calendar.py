"""Expressions for dates and timestamps without a time zone (``timestamp_ntz``).

Spark's ``date_trunc`` and ``timestampdiff`` convert to the session time zone, which shifts timestamps that fall in
a daylight-saving gap. These functions avoid that conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
# Valid timestamp range in epoch seconds, from the start of year 1 to the end of year 9999.
EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)
# Names of seasons 1 to 4.
SEASON_NAMES = ("Winter", "Spring", "Summer", "Autumn")


def timestamp_ntz_literal(text: str | None) -> Column:
    """Create a ``timestamp_ntz`` literal, e.g. ``timestamp_ntz_literal("2021-12-01")``."""
    return F.lit(text).cast("timestamp_ntz")


def hours_interval(hours: int) -> Column:
    """Create an interval of the given number of hours."""
    return F.make_dt_interval(hours=F.lit(hours))


def calendar_date(time: Column) -> Column:
    """Cast a timestamp to a date."""
    return time.cast("date")


def iso_date(time: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd``."""
    return F.date_format(calendar_date(time), "yyyy-MM-dd")


def month_start(time: Column) -> Column:
    """Return the first day of the month."""
    return F.trunc(calendar_date(time), "month")


def day_start(time: Column) -> Column:
    """Truncate a timestamp to the start of the day."""
    return calendar_date(time).cast("timestamp_ntz")


def hour_floor(time: Column) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return day_start(time) + F.make_dt_interval(hours=F.hour(time))


def epoch_seconds(time: Column) -> Column:
    """Convert a timestamp to Unix epoch seconds, rounding down."""
    seconds = F.unix_timestamp(time)
    # Spark truncates towards zero, which rounds pre-epoch timestamps up.
    return F.when(
        (seconds > 0) | (from_epoch_seconds(seconds) <= time), seconds
    ).otherwise(seconds - 1)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert Unix epoch seconds to a ``timestamp_ntz`` in UTC."""
    return F.timestamp_add("SECOND", seconds, F.expr("TIMESTAMP_NTZ '1970-01-01'"))


def seconds_between(start: Column, end: Column) -> Column:
    """Count the second boundaries crossed from ``start`` to ``end``; negative if ``end`` is earlier."""
    return epoch_seconds(end) - epoch_seconds(start)


def date_key(day: Column) -> Column:
    """Convert a date to a ``yyyyMMdd`` integer key."""
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def season(month: Column) -> Column:
    """Map a month to a season, from 1 (December to February) to 4 (September to November), ignoring hemisphere."""
    return (F.floor(month % 12 / 3) + 1).cast("int")


def calendar_parts(day: Column) -> dict[str, Column]:
    """Return the calendar attributes of a date. Weekdays start at Monday = 0, and weeks follow ISO 8601."""
    return {
        "day_of_month": F.dayofmonth(day),
        "month": F.month(day),
        "year": F.year(day),
        "day_of_week": F.weekday(day),
        "week": F.weekofyear(day),
        "season": season(F.month(day)),
    }


def calendar_labels(day: Column) -> dict[str, Column]:
    """Return English labels for the year, season, month and weekday of a date."""
    return {
        "year": F.year(day).cast("string"),
        "season": F.element_at(F.lit(list(SEASON_NAMES)), season(F.month(day))),
        "month": F.date_format(day, "MMMM"),
        "weekday": F.date_format(day, "EEEE"),
    }
