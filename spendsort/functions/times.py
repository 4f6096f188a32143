"""Timestamp and UTC date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_AND_TIME = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?"
_NO_SECONDS = r"(?<=T\d\d:\d\d)(?![:\d])"
_OFFSET = r"(Z|[+-]\d{2}(:?\d{2})?)"
_MICROS_PER_SECOND = 1_000_000


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp (minute to microsecond precision), defaulting to UTC. Return null if invalid."""
    text = F.translate(F.regexp_replace(text, _NO_SECONDS, ":00"), ",", ".")
    return (
        F.when(text.rlike(rf"{_DATE_AND_TIME}{_OFFSET}\z"), text)
        .when(text.rlike(rf"{_DATE_AND_TIME}\z"), F.concat(text, F.lit("Z")))
        .try_cast("timestamp_ltz")
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def utc_period_start(timestamp: Column | str, period: str) -> Column:
    """Truncate a timestamp to the first day of its UTC ``'month'``, ``'quarter'`` or ``'year'``."""
    return F.trunc(utc_date(timestamp), period)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / _MICROS_PER_SECOND
