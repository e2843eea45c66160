"""Report periods and time helpers.

Three report families accept different period names.  A period turns into a
strict lower bound ``ts > as_of - period`` with no upper bound; the bound is a
literal, so it is constant-folded and pushed to the Parquet scan.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = "2025-01-31 23:59:59"

# Period names per report family: (unit, amount); "all" is a long calendar span.
PLATFORM_PERIODS = {"7d": ("days", 7), "30d": ("days", 30), "90d": ("days", 90), "1y": ("years", 1)}
LINK_PERIODS = {"24h": ("hours", 24), "7d": ("days", 7), "30d": ("days", 30), "90d": ("days", 90),
                "all": ("years", 100)}
PUBLISHER_PERIODS = {"7d": ("days", 7), "30d": ("days", 30), "90d": ("days", 90), "1y": ("years", 1),
                     "all": ("years", 10)}
PLATFORM_DEFAULT, LINK_DEFAULT, PUBLISHER_DEFAULT = "30d", "7d", "30d"


def parse_ts(value: str | datetime) -> datetime:
    if isinstance(value, datetime):
        return value
    return datetime.fromisoformat(str(value).replace("T", " "))


def minus_years(ts: datetime, years: int) -> datetime:
    """Calendar-year subtraction; 29 February falls back to the 28th."""
    try:
        return ts.replace(year=ts.year - years)
    except ValueError:
        return ts.replace(year=ts.year - years, day=28)


def period_start(as_of: str | datetime, period: str | None, family: dict, default: str) -> datetime:
    """Exclusive lower bound of ``period`` before ``as_of``; unknown names use ``default``."""
    unit, amount = family.get(period or "", family[default])
    ts = parse_ts(as_of)
    if unit == "years":
        return minus_years(ts, amount)
    return ts - timedelta(**{unit: amount})


def ts_lit(value: str | datetime) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session time zone."""
    text = parse_ts(value).isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")


def midnight(col: Column | str) -> Column:
    """Start of the day of a TIMESTAMP_NTZ column, as TIMESTAMP_NTZ."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(c).cast("timestamp_ntz")


def epoch_millis(col: Column | str) -> Column:
    """Epoch milliseconds (with fraction) of a TIMESTAMP_NTZ read as UTC."""
    c = F.col(col) if isinstance(col, str) else col
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)
    return micros.cast("double") / F.lit(1000.0)
