"""Date and time expressions over epoch seconds, independent of the session and system time zones."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    date_from_unix_date,
    date_sub,
    expr,
    floor,
    hour,
    lit,
    next_day,
    pmod,
)

MINUTE = 60
HOUR = 3600
DAY = 86400


def period_start(seconds: Column, period_seconds: int) -> Column:
    """Round `seconds` down to a multiple of `period_seconds`."""
    return seconds - pmod(seconds, period_seconds)


def utc_day(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor(seconds / DAY))


def utc_week(seconds: Column) -> Column:
    """Return the date of the Monday that starts the UTC week."""
    return date_sub(next_day(utc_day(seconds), "Mon"), 7)


def local_hour(seconds: Column, timezone: str = "UTC") -> Column:
    """Return the hour of day (0-23) in `timezone`, accounting for daylight saving time."""
    if timezone == "UTC":
        return (pmod(seconds, DAY) / HOUR).cast("int")
    utc_timestamp = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + seconds * expr(
        "INTERVAL 1 SECOND"
    )
    return hour(convert_timezone(lit("UTC"), lit(timezone), utc_timestamp))
