"""String helpers that keep the source database's semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def like_pattern(term: str | None) -> str:
    """``%term%`` for a case-insensitive "contains" with ``%``/``_`` wildcards.

    Backslash escapes ``%``, ``_`` and itself as in the source database; a
    backslash before any other character (or at the end) is dropped, because
    Spark rejects it where the database ignores it.
    """
    term = term or ""
    out, i = [], 0
    while i < len(term):
        ch = term[i]
        if ch == "\\":
            nxt = term[i + 1] if i + 1 < len(term) else ""
            if nxt in ("%", "_", "\\"):
                out.append("\\" + nxt)
                i += 2
                continue
            i += 1
            continue
        out.append(ch)
        i += 1
    return "%" + "".join(out) + "%"


def contains_ci(col: Column, term: str | None) -> Column:
    """Case-insensitive contains with SQL wildcards; NULL never matches."""
    return F.coalesce(col.ilike(like_pattern(term)), F.lit(False))
