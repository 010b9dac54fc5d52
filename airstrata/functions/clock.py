"""Date and time expressions that are independent of the session time zone.

Spark's ``month``, ``to_date`` and ``date_trunc`` use the session time zone, so the same job can
return different results on differently configured clusters. These use epoch arithmetic instead.
"""

from collections.abc import Collection, Sequence
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    coalesce,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    weekday,
    year,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to whole microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def time_bucket_index(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the number of whole intervals since the epoch, with microsecond precision."""
    elapsed = unix_micros(timestamp)
    bucket_width = lit(to_micros(interval))
    return call_function("div", elapsed - pmod(elapsed, bucket_width), bucket_width)


def epoch_hour(timestamp: Column | str) -> Column:
    """Return the number of whole hours since 1970-01-01 UTC."""
    return floor(unix_seconds(timestamp) / SECONDS_PER_HOUR)


def start_of_hour(hour: Column) -> Column:
    """Convert an :func:`epoch_hour` value to the timestamp at the start of that hour."""
    return timestamp_seconds(hour * SECONDS_PER_HOUR)


def utc_hour(timestamp: Column | str) -> Column:
    """Return the hour of the day in UTC, from 0 to 23."""
    return pmod(epoch_hour(timestamp), lit(24)).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    """Return the date in UTC."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the month of the year in UTC, from 1 to 12."""
    return F.month(utc_date(timestamp))


def utc_year(timestamp: Column | str) -> Column:
    """Return the year in UTC."""
    return year(utc_date(timestamp))


def month_in_zone(timestamp: Column | str, tz: str) -> Column:
    """Return the month of the year in time zone ``tz``."""
    return utc_month(timestamp if tz == "UTC" else from_utc_timestamp(timestamp, tz))


def iso_weekday(day: Column | str) -> Column:
    """Return the ISO weekday of a date: 1 is Monday, 7 is Sunday."""
    return weekday(day) + 1


def is_weekend(day: Column | str) -> Column:
    """Return whether a date is a Saturday or a Sunday."""
    return iso_weekday(day) >= 6


def is_in_months(month: Column, months: Collection[int | None]) -> Column:
    """Return whether ``month`` is in ``months``, where ``None`` matches a null month."""
    return coalesce(month, lit(0)).isin([m or 0 for m in months])


def latest_date_on_or_before(day: Column, dates: Sequence[date]) -> Column:
    """Return the latest of the sorted ``dates`` on or before ``day``, or null if there is none."""
    candidates = lit(list(dates)).cast("array<date>")
    return array_max(F.filter(candidates, lambda candidate: candidate <= day))
