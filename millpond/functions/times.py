"""Timestamp parsing and formatting. All functions use UTC, regardless of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from millpond.functions.columns import ColumnOrName, as_column

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
SECONDS_PER_DAY = 86_400

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_SECONDS_PATTERN = r":[0-5]\d(?:\.\d+)?"

# Group 1 captures everything before the time zone. Invalid calendar dates are rejected later by the cast.
ISO_TIMESTAMP_PATTERN = rf"({_DATE_PATTERN}(?:[T ]{_HOUR_MINUTE_PATTERN}(?:{_SECONDS_PATTERN})?|\z))(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?"


def utc(year: int, month: int, day: int, hour: int = 0) -> datetime:
    return datetime(year, month, day, hour, tzinfo=timezone.utc)


def to_micros(moment: datetime) -> int:
    return (moment - EPOCH) // timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    return EPOCH + timedelta(microseconds=micros)


def iso_time(text: ColumnOrName) -> Column:
    """Parse an ISO date with optional time and zone (default UTC) as a timestamp; return null if invalid."""
    text = as_column(text)
    local_time = F.overlay(
        F.lit("0000-00-00T00:00:00"),
        F.regexp_extract(text, rf"^{ISO_TIMESTAMP_PATTERN}\z", 1),
        1,
    )
    has_offset = F.substring(text, -6, 1).isin("+", "-") & (
        F.substring(text, -3, 1) == ":"
    )
    offset = F.when(has_offset, F.substring(text, -6, 6)).otherwise("+00:00")
    offset_minutes = F.substring(offset, 1, 3).try_cast("int") * 60 + F.overlay(
        offset, F.lit(""), 2, 3
    ).try_cast("int")
    unadjusted_ts = F.concat(local_time, F.lit("Z")).try_cast("timestamp")
    return F.timestamp_micros(
        F.unix_micros(unadjusted_ts) - offset_minutes.cast("bigint") * 60_000_000
    )


def written_date(text: ColumnOrName) -> Column:
    """Extract the local date from an ISO timestamp string, ignoring its offset; return null if invalid."""
    return F.substring(
        F.regexp_extract(text, rf"^{ISO_TIMESTAMP_PATTERN}\z", 1), 1, 10
    ).try_cast("date")


def zulu_date(text: ColumnOrName) -> Column:
    """Extract the date from ``YYYY-MM-DDTHH:MM:SSZ`` with optional fractional seconds; return null otherwise."""
    return F.regexp_extract(
        text, rf"^({_DATE_PATTERN})T{_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN}Z\z", 1
    ).try_cast("date")


def _epoch_day(moment: ColumnOrName) -> Column:
    return F.floor(F.unix_seconds(moment) / SECONDS_PER_DAY)


def utc_date(moment: ColumnOrName) -> Column:
    return F.date_from_unix_date(_epoch_day(moment).cast("int"))


def day_start(moment: ColumnOrName) -> Column:
    return F.timestamp_seconds(_epoch_day(moment) * SECONDS_PER_DAY)


def week_start(moment: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its week (Monday 00:00 UTC)."""
    epoch_day = _epoch_day(moment)
    days_since_monday = F.pmod(epoch_day + EPOCH.weekday(), 7)
    return F.timestamp_seconds((epoch_day - days_since_monday) * SECONDS_PER_DAY)


def utc_text(moment: ColumnOrName) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS``, dropping fractional seconds."""
    since_epoch = F.make_dt_interval(secs=F.unix_seconds(moment))
    return (F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch).cast("string")


def stamp(moment: ColumnOrName) -> Column:
    """Format a timestamp as ``YYYYMMDD_HHMMSS`` for use in snapshot names."""
    return F.translate(utc_text(moment), " -:", "_")
