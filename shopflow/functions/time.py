"""Day, hour and age arithmetic that does not depend on the session time zone.

Event times are epoch milliseconds and change times are UTC text. Converting
through ``to_date``/``date_format`` would use the session zone, so the UTC
day and hour are computed with integer arithmetic instead; everything stays
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000
US_PER_DAY = 86_400_000_000
# Days from 1970-01-01 to the first and the last date that Spark can hold.
DATE_DAYS = (-719_162, 2_932_896)

# 'yyyy-MM-dd HH:mm:ss', the only date-time form the change stream uses.
DATETIME_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _floor_div(x: Column, d: int) -> Column:
    return ((x - F.pmod(x, F.lit(d))) / F.lit(d)).cast("long")


def epoch_ms_date(ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond instant (before 1970 too); null outside the years 1 to 9999."""
    first, last = DATE_DAYS
    # Checked before the arithmetic, which would overflow on the farthest times.
    held = F.when((ms >= first * MS_PER_DAY) & (ms < (last + 1) * MS_PER_DAY), ms)
    return F.date_from_unix_date(_floor_div(held, MS_PER_DAY).cast("int"))


def epoch_ms_hour(ms: Column) -> Column:
    """UTC hour of an epoch-millisecond instant as two digits '00'-'23'."""
    hour = (F.pmod(ms, F.lit(MS_PER_DAY)) / F.lit(MS_PER_HOUR)).cast("int")
    return F.lpad(hour.cast("string"), 2, "0")


def timestamp_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session zone."""
    return F.date_from_unix_date(_floor_div(F.unix_micros(ts), US_PER_DAY).cast("int"))


def _datetime_parts(text: Column):
    ok = F.coalesce(text.rlike(DATETIME_TEXT), F.lit(False))
    day = F.when(ok, F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))
    hh = F.substring(text, 12, 2).cast("int")
    mm = F.substring(text, 15, 2).cast("int")
    ss = F.substring(text, 18, 2).cast("int")
    valid = ok & day.isNotNull() & (hh < 24) & (mm < 60) & (ss < 60)
    return valid, day, hh, mm, ss


def text_date(text: Column) -> Column:
    """Day of a 'yyyy-MM-dd HH:mm:ss' text as written; null if malformed."""
    valid, day, *_ = _datetime_parts(text)
    return F.when(valid, day)


def text_hour(text: Column) -> Column:
    """Two-digit hour of a 'yyyy-MM-dd HH:mm:ss' text as written; null if malformed."""
    valid, *_ = _datetime_parts(text)
    return F.when(valid, F.substring(text, 12, 2))


def utc_text_timestamp(text: Column) -> Column:
    """Instant of a 'yyyy-MM-dd HH:mm:ss' text read as UTC; null if malformed."""
    valid, day, hh, mm, ss = _datetime_parts(text)
    seconds = F.unix_date(day).cast("long") * 86400 + hh * 3600 + mm * 60 + ss
    return F.when(valid, F.timestamp_seconds(seconds))


def _yyyymmdd(d: Column) -> Column:
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def age_years(birthday: Column, as_of: Column) -> Column:
    """Completed years from ``birthday`` to ``as_of``.

    The largest n whose n-th anniversary is on or before ``as_of``; a
    29 February birthday has its anniversary on 1 March in other years.
    Negative for birthdays after ``as_of``.
    """
    diff = _yyyymmdd(as_of) - _yyyymmdd(birthday)
    return F.floor(diff / F.lit(10000)).cast("int")


def previous_day(d: Column) -> Column:
    """The day before ``d``."""
    return F.date_sub(d, 1)
