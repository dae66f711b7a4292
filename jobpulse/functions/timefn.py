"""Time column builders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobpulse.functions.text import clean

DEFAULT_AS_OF = dt.datetime(2026, 6, 30, 12, 0, 0, tzinfo=dt.timezone.utc)


def as_of_literal(as_of: dt.datetime | str | Column | None) -> Column:
    """The run clock as a timestamp literal (UTC), one value per run; a column is taken as it is, for a clock per row."""
    if isinstance(as_of, Column):
        return as_of
    if as_of is None:
        as_of = DEFAULT_AS_OF
    if isinstance(as_of, str):
        return F.to_timestamp(F.lit(as_of))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    text = as_of.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp(F.lit(text))


def guarded_timestamp(c: Column) -> Column:
    """Timestamp from text that starts `dddd-dd-dd` and parses as ISO 8601, else null.

    The session time zone is UTC, so text without an offset is read as UTC.
    """
    t = clean(c)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"), t.try_cast("timestamp"))


def round_half_away(x: Column, digits: int = 0) -> Column:
    """Round halves away from zero (Spark's `round` on decimals does this)."""
    return F.round(x.cast("decimal(38,9)"), digits).cast("double")


def elapsed_minutes(ts: Column, as_of: Column) -> Column:
    """Minutes between two instants, fractions kept."""
    return (F.unix_micros(as_of) - F.unix_micros(ts)) / F.lit(60_000_000.0)
