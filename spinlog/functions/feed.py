"""Predicates and validation expressions for feed rows."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from spinlog.functions.periods import hours_interval
from spinlog.model import REQUIRED_FEED_FIELDS


def has_required_fields() -> Column:
    """Check that the required video, playlist and timestamp fields are all non-null."""
    return reduce(and_, [col(name).isNotNull() for name in REQUIRED_FEED_FIELDS])


def is_late(allowed_hours: int) -> Column:
    """Check whether the row arrived more than ``allowed_hours`` after its event time."""
    return col("received_at") > col("timestp") + hours_interval(allowed_hours)


def valid_position() -> Column:
    """Return the position, or null if the crawler reported a non-positive value."""
    return when(col("position") > 0, col("position"))
