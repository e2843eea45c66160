"""Carrying findings about single documents back to their rows.

Document ids may be missing or repeated, so a row is known by two hashes over
its id and text.  Rows that agree in both are equal and get equal findings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ("_row_key_a", "_row_key_b")
OTHERS = "_others"


def pack(docs: DataFrame, *own: str) -> DataFrame:
    """Put all columns but ``own`` into one, so that their names cannot clash with those an operator adds."""
    others = [name for name in docs.columns if name not in own]
    packed = [F.struct(*others).alias(OTHERS)] if others else []
    return docs.select(*[name for name in docs.columns if name in own], *packed)


def unpack(packed: DataFrame, columns: list[str], *added: str) -> DataFrame:
    """``columns`` as they were before ``pack``, then the ``added`` ones, which replace any of the same name."""
    inside = packed.schema[OTHERS].dataType.names if OTHERS in packed.columns else []
    return packed.select(*[F.col(OTHERS).getField(name).alias(name) if name in inside else F.col(name)
                           for name in columns if name not in added], *added)


def with_row_keys(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Add the two key columns."""
    return docs.withColumns({KEYS[0]: F.xxhash64(id_col, text_col), KEYS[1]: F.hash(text_col, id_col)})


def attach(keyed_docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join ``findings`` (one row per key pair) to the documents and drop the keys."""
    return keyed_docs.join(findings, list(KEYS), "left").drop(*KEYS)


def replace_text(docs: DataFrame, text_col: str, text) -> DataFrame:
    """Put a new text in place; a column ``n_chars`` keeps telling its length."""
    docs = docs.withColumn(text_col, text)
    return docs.withColumn("n_chars", F.length(text_col).cast("long")) if "n_chars" in docs.columns else docs
