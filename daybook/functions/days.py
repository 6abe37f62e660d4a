"""Archive days, day labels and archive names.

Timestamps are handled as ``TIMESTAMP_NTZ`` values holding UTC wall time, so
every result is independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.functions.util import as_column

# Label format of a day in archive file names: day, month, two-digit year.
DAY_LABEL_FORMAT = "dd-MM-yy"


def utc_day(ts: Column | str) -> Column:
    """Calendar day of a UTC wall-clock timestamp."""
    return as_column(ts).cast("date")


def local_day(ts: Column | str, zone: Column | str = "UTC") -> Column:
    """Calendar day of a UTC instant in ``zone`` (a fixed IANA name or a column).

    Daylight-saving rules of the zone apply; a null zone column means UTC.
    """
    if isinstance(zone, str):
        if zone.upper() == "UTC":
            return utc_day(ts)
        zone_col = F.lit(zone)
    else:
        zone_col = F.coalesce(zone, F.lit("UTC"))
    return F.convert_timezone(F.lit("UTC"), zone_col, as_column(ts)).cast("date")


def on_utc_day(ts: Column | str, day: str) -> Column:
    """True when a UTC wall-clock timestamp falls on ``day`` (``YYYY-MM-DD``).

    Written as a half-open range on the timestamp itself, so Parquet can skip
    row groups outside the day, which a comparison on its cast to a date
    cannot.
    """
    start = F.lit(f"{day} 00:00:00").cast("timestamp_ntz")
    col = as_column(ts)
    return (col >= start) & (col < F.timestamp_add("DAY", F.lit(1), start))


def day_label(day: Column | str) -> Column:
    """A date as ``dd-MM-yy``; 1970 gives ``70`` and 2036 gives ``36``."""
    return F.date_format(as_column(day), DAY_LABEL_FORMAT)


def archive_name(day: Column | str, topic: Column | str) -> Column:
    """The legacy file name ``dd-MM-yy_topic``; null when either part is null."""
    return F.concat(day_label(day), F.lit("_"), as_column(topic))


def wall_time(value: datetime) -> Column:
    """A naive Python datetime as a ``TIMESTAMP_NTZ`` literal, whatever the session zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def processing_clock() -> Column:
    """The current batch time as UTC wall time, one value per micro-batch."""
    return F.expr(
        "timestampadd(MICROSECOND, unix_micros(current_timestamp()), TIMESTAMP_NTZ'1970-01-01 00:00:00')"
    )


def instant_to_utc(instant: Column | str) -> Column:
    """Instant (``TIMESTAMP``) column to UTC wall time (``TIMESTAMP_NTZ``)."""
    col = as_column(instant)
    return F.timestamp_add("MICROSECOND", F.unix_micros(col), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def utc_to_instant(ts: Column | str) -> Column:
    """The instant of a UTC wall time without zone, whatever the session's zone."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), as_column(ts)))
