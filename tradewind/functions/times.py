"""Arithmetic on UTC timestamps stored as `timestamp_ntz`.

Spark's `date_trunc`, `unix_seconds` and `timestampdiff` convert through the session time zone and give incorrect
results in its daylight-saving gaps. These expressions use intervals instead, which are independent of the time zone.
"""

import math
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, lit, timestamp_add

HOUR = 3600
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def timestamp_lit(value: datetime) -> Column:
    """Return a `timestamp_ntz` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def now() -> Column:
    """Return the current UTC time as a literal, fixed when the plan is built."""
    return timestamp_lit(datetime.now(UTC).replace(tzinfo=None))


def seconds(count: int) -> Column:
    """Return an interval literal of `count` seconds."""
    return lit(timedelta(seconds=count))


def to_date(time: Column | str) -> Column:
    return _to_column(time).cast("date")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds from `start` to `end`, negative if `end` is earlier."""
    return (_to_column(end) - _to_column(start)).cast("bigint")


def exact_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from `start` to `end`, including the fractional part."""
    return (_to_column(end) - _to_column(start)).cast("decimal(18,6)").cast("double")


def epoch_seconds(time: Column | str) -> Column:
    """Return Unix epoch seconds, rounded down. Measuring from year 1 makes pre-1970 timestamps round down too."""
    return seconds_between(timestamp_lit(datetime.min), time) - int(
        (_EPOCH - datetime.min).total_seconds()
    )


def from_epoch_seconds(count: Column | str) -> Column:
    return timestamp_add("SECOND", count, timestamp_lit(_EPOCH))


def time_bucket(time: Column | str, width_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing `time`. Bucket 0 starts at the Unix epoch."""
    return floor(epoch_seconds(time) / width_seconds)


def time_bucket_start(time: Column | str, width_seconds: int) -> Column:
    return from_epoch_seconds(time_bucket(time, width_seconds) * width_seconds)


def time_of_day_radians(time: Column | str) -> Column:
    """Return the time of day in radians, from 0 at midnight to 2 * pi at the next midnight."""
    return (
        math.tau
        * exact_seconds_between(to_date(time).cast("timestamp_ntz"), time)
        / DAY
    )
