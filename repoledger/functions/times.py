"""Parse timestamps and extract UTC date parts, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

_HOUR_AND_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_MONTH_DAY_TIME = rf"-\d\d-\d\dT{_HOUR_AND_MINUTE}:[0-5]\d(?:\.\d+)?"
_OFFSET = rf"[+-]{_HOUR_AND_MINUTE}\z"
_RFC_3339 = rf"^\d{{4}}{_MONTH_DAY_TIME}(?:Z\z|{_OFFSET})"

# Timestamps that a plain cast handles correctly: years 1000-2999 with a UTC offset under 18 hours.
_COMMON_TIMESTAMP_PATTERN = (
    rf"^[12]\d{{3}}{_MONTH_DAY_TIME}(?:Z|[+-](?:0\d|1[0-7]):[0-5]\d)\z"
)

# From the first second of year 1 to the last second of year 9999, in epoch seconds.
_VALID_EPOCH_RANGE_SQL = "BETWEEN -62135596800 AND 253402300799"


def rfc3339_sql(text: str) -> str:
    """Build SQL that parses an RFC 3339 timestamp; null for other input, including date-only strings."""
    local_time = f"try_cast(regexp_replace({text}, r'{_OFFSET}', 'Z') AS TIMESTAMP)"
    offset = f"coalesce(regexp_substr({text}, r'{_OFFSET}'), '00:00')"
    timestamp = f"{local_time} - CAST({offset} AS INTERVAL HOUR TO MINUTE)"
    return (
        f"CASE WHEN {text} RLIKE r'{_COMMON_TIMESTAMP_PATTERN}' THEN try_cast({text} AS TIMESTAMP)"
        f" WHEN {text} RLIKE r'{_RFC_3339}' AND unix_seconds({timestamp}) {_VALID_EPOCH_RANGE_SQL}"
        f" THEN {timestamp} END"
    )


def json_time_sql(variant: str) -> str:
    """Build SQL that parses a timestamp from a variant holding integer epoch seconds or RFC 3339 text."""
    seconds = f"try_cast({variant} AS BIGINT)"
    is_unix_time = f"schema_of_variant({variant}) = 'BIGINT' AND {seconds} {_VALID_EPOCH_RANGE_SQL}"
    parsed_rfc3339 = rfc3339_sql(f"try_cast({variant} AS STRING)")
    return f"coalesce({parsed_rfc3339}, CASE WHEN {is_unix_time} THEN timestamp_seconds({seconds}) END)"


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_day(timestamp), "month")


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return F.pmod(_hours_since_epoch(timestamp), F.lit(24)).cast("int")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(_hours_since_epoch(timestamp) * SECONDS_PER_HOUR)


def weekday(day: Column | str) -> Column:
    """Return the day of the week, from 0 for Sunday to 6 for Saturday."""
    return F.dayofweek(day) - 1


def week_start(day: Column | str) -> Column:
    """Return the Sunday on or before a date."""
    return F.date_sub(day, weekday(day))


def _hours_since_epoch(timestamp: Column | str) -> Column:
    return F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR)
