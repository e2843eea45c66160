"""Conversions between stored UTC wall-clock times and instants, whatever the session zone.

Stored timestamps are ``TIMESTAMP_NTZ`` holding UTC wall-clock time.  Event-time
watermarks need a zoned ``TIMESTAMP``, and ISO 8601 text with a zone parses to
one; a plain cast between the two types would use the session time zone, so
these helpers go through ``convert_timezone`` instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_instant(wall: Column) -> Column:
    """The instant of a UTC wall-clock ``TIMESTAMP_NTZ``, as a zoned ``TIMESTAMP``."""
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), wall).cast("timestamp")


def utc_wall(instant: Column) -> Column:
    """The UTC wall-clock time of a zoned ``TIMESTAMP``, as ``TIMESTAMP_NTZ``."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), instant.cast("timestamp_ntz"))


def parse_iso_utc(text: Column) -> Column:
    """ISO 8601 text (a date, or a date-time with or without a zone) as UTC wall-clock time.

    Text without a zone is taken as UTC already.
    """
    zoned = text.rlike(r"(Z|[+-][0-9]{2}:?[0-9]{2})\z")
    return F.when(zoned, utc_wall(text.try_cast("timestamp"))).otherwise(text.try_cast("timestamp_ntz"))
