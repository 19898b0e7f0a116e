"""Date and time helpers for epoch seconds. Integer arithmetic keeps them independent of the time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    greatest,
    least,
    lit,
    pmod,
    unix_date,
    weekday,
)

HOUR = 3600
DAY = 24 * HOUR
WEEK = 7 * DAY
AUDIT_INTERVAL = 4 * HOUR

_WEEKS_TO_2100 = 6800


def period_index(ts: Column, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing ``ts``, counted from the epoch (negative before 1970)."""
    return call_function("div", ts - pmod(ts, lit(period_seconds)), lit(period_seconds))


def start_of_day(ts: Column) -> Column:
    return date_from_unix_date(period_index(ts, DAY).cast("int"))


def midnight(date_col: Column) -> Column:
    """Return the start of a date in epoch seconds."""
    return unix_date(date_col).cast("bigint") * DAY


def second_of_day(ts: Column) -> Column:
    return pmod(ts, lit(DAY))


def audit_block(ts: Column) -> Column:
    """Return the index of the four-hour audit interval within the day, from 0 to 5."""
    return period_index(second_of_day(ts), AUDIT_INTERVAL).cast("int")


def iso_weekday(date_col: Column) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return weekday(date_col) + 1


def is_weekend(date_col: Column) -> Column:
    return iso_weekday(date_col) >= 6


def epoch_timestamp_ntz() -> Column:
    """Return the Unix epoch as a ``timestamp_ntz``."""
    return lit("1970-01-01").cast("timestamp_ntz")


def format_utc(ts: Column) -> Column:
    """Format epoch seconds as 'YYYY-MM-DD HH:MM:SS' in UTC."""
    return (epoch_timestamp_ntz() + ts.cast("interval second")).cast("string")


def partition_week(ts: Column) -> Column:
    """Return the weekly partition key. Weeks before 1970 or after 2100 are clamped to bound the partition count."""
    return least(greatest(period_index(ts, WEEK), lit(-1)), lit(_WEEKS_TO_2100))
