"""Dates, run timestamps and historical UTC offsets that are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    col,
    convert_timezone,
    current_timezone,
    expr,
    lit,
    localtimestamp,
    substring,
    when,
    year,
)

DATE_FORMAT = "yyyy-MM-dd"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
_LOCAL_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)

# IANA aliases missing from Java's zone IDs, mapped to their canonical zones.
_TIMEZONE_ALIASES = {
    "EST": "America/Panama",
    "GMT+0": "Etc/GMT",
    "GMT-0": "Etc/GMT",
    "HST": "Pacific/Honolulu",
    "MST": "America/Phoenix",
    "ROC": "Asia/Taipei",
}


def utc_date(timestamp: str) -> Column:
    return expr(f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))")


def utc_year(timestamp: str) -> Column:
    return year(utc_date(timestamp))


def run_timestamp_columns(
    run_time: datetime | None = None, zone: str | None = None
) -> tuple[Column, Column, Column]:
    """Return the run's date, timestamp and time zone name as constant string columns.

    Defaults to the current time in the session time zone. A naive ``run_time`` is treated as local time in ``zone``.
    """
    zone_name = lit(zone) if zone else current_timezone()
    if run_time is not None and run_time.tzinfo is None:
        local_ts = lit(run_time.isoformat()).cast("timestamp_ntz")
    elif run_time is not None:
        utc_ts = lit(
            run_time.astimezone(ZoneInfo("UTC")).replace(tzinfo=None).isoformat()
        ).cast("timestamp_ntz")
        local_ts = convert_timezone(lit("UTC"), zone_name, utc_ts)
    else:
        local_ts = convert_timezone(None, zone_name, localtimestamp())
    # Cast to string, since formatting a timestamp_ntz would convert it through the session time zone.
    ts_string = local_ts.cast("string")
    return (
        substring(ts_string, 1, len(DATE_FORMAT)),
        substring(ts_string, 1, len(TIMESTAMP_FORMAT)),
        zone_name,
    )


def parse_local_timestamp(column: str) -> Column:
    """Strictly parse a ``yyyy-MM-dd HH:mm:ss`` string as ``timestamp_ntz``, returning null if it is invalid."""
    return when(
        col(column).rlike(_LOCAL_TIMESTAMP_PATTERN),
        col(column).try_cast("timestamp_ntz"),
    )


def resolve_timezone(spark: SparkSession, zone_col: str) -> Column:
    """Resolve an exact IANA time zone name to a zone ID that Spark supports, returning null for any other value.

    Spark fails the whole job on an unknown zone, and accepts offsets and abbreviations that are not IANA names.
    """
    java = spark._jvm.java
    zone_ids = java.lang.String.join(
        " ", java.time.ZoneId.getAvailableZoneIds()
    ).split()
    zones_sql = ", ".join(
        f"'{zone}'" for zone in sorted(zone_ids) if not zone.startswith("SystemV/")
    )
    alias_cases = " ".join(
        f"WHEN {zone_col} = '{alias}' THEN '{zone}'"
        for alias, zone in _TIMEZONE_ALIASES.items()
    )
    return expr(
        f"CASE WHEN {zone_col} IN ({zones_sql}) THEN {zone_col} {alias_cases} END"
    )


def local_epoch_seconds(local_ts: str) -> Column:
    """Convert a ``timestamp_ntz`` to seconds since 1970-01-01 00:00:00."""
    return expr(_seconds_between_sql("TIMESTAMP_NTZ '1970-01-01 00:00:00'", local_ts))


def utc_offset_seconds(local_ts: str, zone: str) -> Column:
    """Return the offset of ``zone`` at a local time, in seconds east of UTC, including historical local mean time.

    Times in a gap or overlap, such as at a DST transition, use the offset from before the transition.
    """
    return expr(utc_offset_seconds_sql(local_ts, zone))


def offset_text(seconds: str) -> Column:
    """Format a UTC offset as ``+HH:MM`` or ``-HH:MM``, appending ``:SS`` if nonzero. A zero offset is ``Z``."""
    return expr(format_offset_sql(seconds))


def utc_offset_seconds_sql(local_ts: str, zone: str) -> str:
    utc_ts = f"convert_timezone({zone}, 'UTC', {local_ts})"
    return f"int({_seconds_between_sql(utc_ts, local_ts)})"


def format_offset_sql(seconds: str) -> str:
    hours, minutes, secs = (
        f"lpad(abs({seconds}) {part}, 2, '0')"
        for part in ("div 3600", "div 60 % 60", "% 60")
    )
    signed = f"concat(if({seconds} < 0, '-', '+'), {hours}, ':', {minutes}, if({seconds} % 60 = 0, '', ':' || {secs}))"
    return f"if({seconds} = 0, 'Z', {signed})"


def _seconds_between_sql(start: str, end: str) -> str:
    return f"bigint(CAST({end} - {start} AS INTERVAL SECOND))"
