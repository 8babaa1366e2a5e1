"""Time bucketing that does not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding a timestamp."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def hour_number(millis: str) -> Column:
    """Whole hours since 1970 of a column of epoch milliseconds, rounded down."""
    return F.expr(f"`{millis}` div 3600000 - if(`{millis}` % 3600000 < 0, 1, 0)")


def epoch_millis(ts: Column) -> Column:
    return F.unix_millis(ts)


def processing_time() -> Column:
    """The time a row is processed: one clock reading per query (one per
    micro-batch in a stream)."""
    return F.current_timestamp()


def utc_instant(text: str) -> Column:
    """A literal instant from ``yyyy-MM-dd HH:mm:ss`` text read as UTC,
    whatever the session time zone."""
    t = dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)
    micros = int(t.timestamp()) * 1_000_000
    return F.timestamp_micros(F.lit(micros))
