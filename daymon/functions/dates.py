"""Day arithmetic shared by the checks.

Days are ``DateType`` throughout.  Range bounds are Python ``date`` values
resolved once per run on the driver, so Spark sees plain literals that it can
fold and push into scans.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def to_date(value) -> dt.date:
    """Accept a ``date``, a ``datetime``, or ISO text of a day or a time; other text raises."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    if isinstance(value, str):
        return dt.datetime.fromisoformat(value.strip()).date()
    raise TypeError(f"cannot read a day from {value!r}")


def check_range(start, end) -> tuple[dt.date, dt.date]:
    """Parse and validate an inclusive day range."""
    s, e = to_date(start), to_date(end)
    if s > e:
        raise ValueError(f"start {s} is after end {e}")
    return s, e


def days_in(start: dt.date, end: dt.date) -> int:
    return (end - start).days + 1


def shift(day: dt.date, days: int) -> dt.date:
    return day + dt.timedelta(days=days)


def as_day(column: str | Column) -> Column:
    """The calendar day of a date, timestamp or ISO text column.

    Filters and the gap check work on this truncated day, so a timestamp late
    in the last day of a range still falls inside it.
    """
    c = F.col(column) if isinstance(column, str) else column
    return F.to_date(c)


def day_number(column: str | Column) -> Column:
    """Days since 1970-01-01; lets range frames step by calendar day."""
    c = F.col(column) if isinstance(column, str) else column
    return F.unix_date(c)


def calendar(spark: SparkSession, start, end, name: str = "day") -> DataFrame:
    """One row per day of the inclusive range, generated on the executors."""
    s, e = check_range(start, end)
    n = days_in(s, e)
    return spark.range(n).select(F.date_add(F.lit(s), F.col("id").cast("int")).alias(name))


def utc_instant(value: dt.datetime) -> Column:
    """A timestamp literal for an instant, independent of the session zone.

    Naive ``datetime`` values are read as UTC.
    """
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(round(value.timestamp() * 1_000_000))
    return F.timestamp_micros(F.lit(micros))


def run_timestamp(value: dt.datetime | str | None = None) -> dt.datetime:
    """The run time, truncated to the second, as an aware UTC ``datetime``."""
    if value is None:
        value = dt.datetime.now(dt.timezone.utc)
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.strip().replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc).replace(microsecond=0)


def report_day(instant: dt.datetime | None, timezone: str) -> dt.date:
    """Yesterday in ``timezone`` as seen at ``instant`` (UTC when naive)."""
    if instant is None:
        instant = dt.datetime.now(dt.timezone.utc)
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=dt.timezone.utc)
    local = instant.astimezone(ZoneInfo(timezone)).date()
    return local - dt.timedelta(days=1)


def day_at_utc(day: Column, days_after: int, hour: int) -> Column:
    """The instant ``days_after`` days after ``day`` at ``hour``:00 UTC."""
    seconds = (F.unix_date(day) + F.lit(days_after)).cast("long") * SECONDS_PER_DAY + hour * 3600
    return F.timestamp_seconds(seconds)


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / F.lit(SECONDS_PER_DAY)).cast("int"))
