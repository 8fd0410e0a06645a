"""Expressions for dates and UTC ``timestamp_ntz`` values, all independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns for yyyy-MM-dd dates (year 0 is invalid) and HH:mm:ss times.
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"


def make_timestamp_literal(value: date | datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null if it is invalid."""
    return F.when(text.rlike(rf"\A{DATE_PATTERN}\z"), text.try_cast("date"))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse a yyyy-MM-ddTHH:mm:ss timestamp with up to six fractional digits, returning null if it is invalid."""
    is_well_formed = text.rlike(rf"\A{DATE_PATTERN}T{TIME_PATTERN}(\.[0-9]{{1,6}})?\z")
    return F.when(is_well_formed, text.try_cast("timestamp_ntz"))


def truncate_to_day(ts: Column) -> Column:
    """Truncate a timestamp to midnight."""
    return ts.cast("date").cast("timestamp_ntz")


def truncate_to_period(ts: Column, minutes: int) -> Column:
    """Truncate a timestamp to the start of its tumbling window of ``minutes`` minutes, aligned to midnight."""
    minute_of_day = F.hour(ts) * 60 + F.minute(ts)
    return truncate_to_day(ts) + F.make_dt_interval(
        mins=minute_of_day - minute_of_day % minutes
    )


def truncate_to_hour(ts: Column) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return truncate_to_period(ts, 60)


def to_utc_ntz(instant: Column) -> Column:
    """Convert an instant, such as a file modification time, to a UTC ``timestamp_ntz``."""
    return make_timestamp_literal(date(1970, 1, 1)) + F.unix_micros(instant) * F.lit(
        timedelta(microseconds=1)
    )


def to_epoch_microseconds(ts: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to microseconds since the Unix epoch."""
    return F.unix_micros(to_instant(ts))


def to_instant(ts: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to an instant (``timestamp``), the type that watermarks require."""
    return F.timestamp_seconds(
        (ts - make_timestamp_literal(date(1970, 1, 1))).cast("decimal(20,6)")
    )
