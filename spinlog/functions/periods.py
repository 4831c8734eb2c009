"""Calendar period helpers for timezone-naive (``timestamp_ntz``) timestamps.

``date_trunc`` is deliberately avoided: it converts through the session time zone and shifts timestamps that fall in a
daylight-saving gap.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import hour, lit, make_dt_interval, to_date, trunc

GRANULARITIES = ("hour", "day", "week", "month")


def validate_granularity(
    granularity: str, allowed: tuple[str, ...] = GRANULARITIES
) -> None:
    if granularity not in allowed:
        raise ValueError(
            f"unknown granularity {granularity!r}; choose from {', '.join(allowed)}"
        )


def period_start(timestamp: Column | str, granularity: str) -> Column:
    """Truncate a timestamp to the start of its hour, day, week or month. Weeks start on Monday."""
    validate_granularity(granularity)
    day = to_date(timestamp)
    if granularity == "hour":
        return day.cast("timestamp_ntz") + make_dt_interval(hours=hour(timestamp))
    return (day if granularity == "day" else trunc(day, granularity)).cast(
        "timestamp_ntz"
    )


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before a timestamp, as a date."""
    return trunc(to_date(timestamp), "week")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's month, as a date."""
    return trunc(to_date(timestamp), "month")


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a ``datetime``, or a date at midnight, to a ``timestamp_ntz`` literal for Parquet predicate pushdown."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def hours_interval(hours: int) -> Column:
    return make_dt_interval(hours=lit(hours))
