"""Column expressions for parsing timestamps and deriving calendar fields.

Source timestamps are timezone-naive. Timestamps and dates are returned as ``timestamp_ntz`` or
``date``, independent of the session time zone, so a daylight-saving gap never shifts a value.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    expr,
    get,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    substring,
    timestamp_add,
    to_date,
    trunc,
    try_to_timestamp,
    unix_seconds,
    weekday,
    when,
)

from starmart.functions.text import (
    extract_first_group,
    full_field_pattern,
    strip_whitespace,
)

MICROS_PER_SECOND = 1_000_000

# Order timestamps look like "09:05 PM, March 04 2024".
_ORDER_TIME = (
    r"[0-9]{1,2}:[0-9]{1,2} [AaPp][Mm], [A-Za-z]++ [0-9]{1,2} (?!0000)[0-9]{4}"
)
_ORDER_TIME_FORMAT = "h:m a, MMMM d yyyy"

# Event timestamps are ISO dates or datetimes. Group 1 excludes the UTC offset.
EVENT_TIME_PATTERN = full_field_pattern(
    r"((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?+|(?![Z+-])))"
    r"(?:Z|[+-][0-9]{2}:[0-9]{2})?+"
)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = timedelta(microseconds=1)


def to_order_time(text: Column) -> Column:
    """Parse an order timestamp, ignoring case and extra whitespace."""
    cleaned = when(text.rlike(rf"^{_ORDER_TIME}\z"), text).when(
        text.rlike(full_field_pattern(_ORDER_TIME.replace(" ", r"\s++"))),
        regexp_replace(strip_whitespace(text), r"(?U)\s+", " "),
    )
    # Only the timezone-aware parser returns null on failure, so parse as UTC and drop the zone.
    utc_ts = try_to_timestamp(concat(cleaned, lit("Z")), lit(_ORDER_TIME_FORMAT + "X"))
    return from_unix_seconds(unix_seconds(utc_ts))


def to_event_time(text: Column) -> Column:
    """Parse an ISO event timestamp, ignoring any UTC offset."""
    return regexp_extract(text, EVENT_TIME_PATTERN, 1).try_cast("timestamp_ntz")


def to_unix_seconds(text: Column) -> Column:
    """Parse a review timestamp of one to ten digits as Unix seconds."""
    return extract_first_group(text, full_field_pattern("([0-9]{1,10})")).cast("bigint")


def from_unix_seconds(seconds: Column) -> Column:
    """Convert Unix seconds to a ``timestamp_ntz`` in UTC."""
    return expr(_EPOCH) + seconds * expr("INTERVAL 1 SECOND")


def to_review_time(text: Column) -> Column:
    """Parse a review timestamp as a ``timestamp_ntz`` in UTC."""
    return from_unix_seconds(to_unix_seconds(text))


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact elapsed microseconds. ``timestamp_diff`` would use the session time zone."""
    return call_function("div", end - start, lit(_MICROSECOND))


def time_bucket_start(timestamp: Column, duration: timedelta) -> Column:
    """Floor the timestamp to the start of its epoch-aligned bucket of the given duration."""
    offset_micros = pmod(
        micros_between(expr(_EPOCH), timestamp), duration // _MICROSECOND
    )
    return timestamp_add("MICROSECOND", -offset_micros, timestamp)


def hour_start(timestamp: Column) -> Column:
    """Truncate the timestamp to the hour. ``date_trunc`` would use the session time zone."""
    return time_bucket_start(timestamp, timedelta(hours=1))


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(to_date(timestamp), "month")


def time_of_day(timestamp: Column) -> Column:
    """Format the time of day as 24-hour ``HH:mm:ss``."""
    return substring(timestamp.cast("string"), 12, 8)


def weekday_name(timestamp: Column | str) -> Column:
    """Return the full English weekday name."""
    names = [
        "Monday",
        "Tuesday",
        "Wednesday",
        "Thursday",
        "Friday",
        "Saturday",
        "Sunday",
    ]
    return get(lit(names), weekday(timestamp))
