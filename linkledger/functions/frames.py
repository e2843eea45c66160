"""Ranking, paging and total helpers shared by reports and listings.

Per-entity top-k and paging use ``row_number`` filtered by an upper bound, which
Spark plans as a ``WindowGroupLimit`` that trims each map partition before the
shuffle, so a hot link or publisher sends at most ``k`` rows per partition.
Global top-k uses ``orderBy().limit()`` (``TakeOrderedAndProject``).  Totals are
computed by a separate aggregate and attached as a scalar subquery or a join on
the entity key, never with an unbounded window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
              rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows per ``keys`` in ``order``, numbered from 1."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Global top ``k`` in ``order``, numbered from 1."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def page_bounds(page: int | None, limit: int | None, default_limit: int) -> tuple[int, int]:
    """First and last (inclusive) position of a 1-based page."""
    page = max(int(page or 1), 1)
    limit = max(int(limit or default_limit), 1)
    return (page - 1) * limit + 1, page * limit


def page(df: DataFrame, order: Sequence[Column], page_no: int | None, limit: int | None,
         default_limit: int, pos_col: str = "position") -> DataFrame:
    """One global page in ``order``; positions count from 1 over all rows."""
    first, last = page_bounds(page_no, limit, default_limit)
    head = df.orderBy(*order).limit(last)
    numbered = head.withColumn(pos_col, F.row_number().over(Window.orderBy(*order)))
    return numbered.filter(F.col(pos_col) >= first)


def page_per(df: DataFrame, keys: Sequence[str], order: Sequence[Column], page_no: int | None,
             limit: int | None, default_limit: int, pos_col: str = "position") -> DataFrame:
    """One page per ``keys`` group in ``order``; positions restart per group."""
    first, last = page_bounds(page_no, limit, default_limit)
    w = Window.partitionBy(*keys).orderBy(*order)
    numbered = df.withColumn(pos_col, F.row_number().over(w))
    return numbered.filter((F.col(pos_col) <= last) & (F.col(pos_col) >= first))


def with_group_total(df: DataFrame, source: DataFrame, keys: Sequence[str],
                     name: str = "total") -> DataFrame:
    """Attach the row count of ``source`` per ``keys`` (partially aggregated)."""
    totals = source.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    return df.join(totals, list(keys), "left").withColumn(name, F.coalesce(F.col(name), F.lit(0)))


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """True when ``a`` and ``b`` hold the same multiset of rows; stops at the first difference found."""
    return a.exceptAll(b).limit(1).count() == 0 and b.exceptAll(a).limit(1).count() == 0
