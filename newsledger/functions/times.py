"""Helpers for timestamps without a time zone (``timestamp_ntz``).

Spark's ``date_format`` and ``timestampdiff`` convert these through the session time zone, which shifts values
that fall in a daylight saving gap. These helpers are independent of the session time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROSECONDS_LENGTH = len("2025-03-01 00:00:00.000000")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the tables store it."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime | None) -> Column:
    """Return ``timestamp`` as a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat() if timestamp else None).cast("timestamp_ntz")


def seconds(n_seconds: float) -> Column:
    """Return an interval literal that can be added to a timestamp or compared with a timestamp difference."""
    return F.lit(timedelta(seconds=n_seconds))


def microseconds_between(start: Column, end: Column) -> Column:
    """Return the exact difference ``end - start`` in microseconds."""
    return ((end - start).cast("decimal(18,6)") * 1_000_000).cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return microseconds_between(start, end) / 1_000_000


def time_bucket(time: Column, bucket_seconds: int) -> Column:
    """Return the index of the tumbling window of ``bucket_seconds`` seconds that contains ``time``."""
    return F.floor(
        (time - timestamp_literal(datetime.min)).cast("bigint") / bucket_seconds
    )


def microsecond_text(time: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    text = time.cast("string")
    with_decimal_point = F.when(text.contains("."), text).otherwise(
        F.concat(text, F.lit("."))
    )
    return F.rpad(with_decimal_point, _MICROSECONDS_LENGTH, "0")


def iso_text(time: Column, separator: str = "T") -> Column:
    """Format a timestamp like Python's ``isoformat``: six fractional digits, omitted if the fraction is zero."""
    text = time.cast("string")
    padded = F.when(
        text.contains("."), F.rpad(text, _MICROSECONDS_LENGTH, "0")
    ).otherwise(text)
    return F.replace(padded, F.lit(" "), F.lit(separator))
