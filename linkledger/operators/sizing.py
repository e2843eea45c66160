"""Broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (counts at most ``max_rows + 1``)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int, bound_by: DataFrame | None = None,
                       bound_rows: int | None = None) -> DataFrame:
    """Hint a broadcast of ``df`` when its size is proven to be at most ``max_rows`` rows.

    Meant for dimensions (rate card, IP ranges) whose size is bounded by the
    domain, not by traffic.  The proof is a row count of ``df`` itself, or, when
    ``df`` is derived, of the table it is derived from (``bound_by``, which must
    have at most ``bound_rows`` rows for ``df`` to fit): a count of a bare
    Parquet scan is answered from file footers.  Beyond the bound the frame is
    returned unhinted and the planner picks a shuffle join.
    """
    source, limit = (df, max_rows) if bound_by is None else (bound_by, bound_rows)
    return F.broadcast(df) if at_most(source, limit) else df
