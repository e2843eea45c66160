"""Dropping lines that many documents repeat.

Lines are compared without surrounding ASCII white space and without regard to
the case of A-Z.  Two Bloom filters (seen once, seen again) tell which lines may
be repeated; only those are shuffled, counted exactly and, where a first
occurrence is to stay, dated by the order of document ids.

Defined results: a null text is one empty line; empty lines always stay; a line
repeated within one document counts once; repeated rows are documents of their
own; columns named like the added ones are replaced, all others stay; an empty table
gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkledger.llm.hashing import SPACES
from linkledger.llm.repeats import maybe_in, seen_again
from linkledger.llm.rows import KEYS, attach, pack, replace_text, unpack, with_row_keys
from linkledger.llm.storage import limit_batches, stored
from linkledger.sources.tables import table_path


def line_keys(text: bytes | None) -> list[bytes]:
    """A 16-byte key for each line; empty for a line without visible characters."""
    bare = (line.strip(SPACES) for line in (text or b"").split(b"\n"))
    return [xxhash.xxh3_128_digest(line.lower()) if line else b"" for line in bare]


def _distinct_keys(text: bytes | None) -> set[bytes]:
    return set(line_keys(text)) - {b""}


def _filter_keys(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint64)[::2]


def _texts(column: pa.Array) -> list[bytes | None]:
    return column.cast(pa.binary()).to_pylist()


def drop_repeated_lines(docs: DataFrame, min_docs: int = 10, keep_first: bool = False,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove lines found in at least ``min_docs`` documents; adds ``n_lines`` and ``n_dropped``.

    With ``keep_first``, the first line of the document with the smallest id stays.
    """
    limit_batches(docs.sparkSession)

    def all_keys(batch: pa.RecordBatch) -> np.ndarray:
        return _filter_keys([key for text in _texts(batch.column(0)) for key in _distinct_keys(text)])

    again = docs.sparkSession.sparkContext.broadcast(seen_again(docs.select(text_col), all_keys))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(_distinct_keys(text)) for text in _texts(batch.column(2))]
            rows = np.repeat(np.arange(len(found)), [len(keys) for keys in found])
            keys = [key for one in found for key in one]
            chosen = np.flatnonzero(maybe_in(again.value, _filter_keys(keys)))
            rows = pa.array(rows[chosen])
            yield pa.record_batch([pa.array([keys[i] for i in chosen], pa.binary()), batch.column(0).take(rows),
                                   batch.column(1).take(rows), batch.column(3).take(rows)],
                                  ["line", *KEYS, "place"])

    keyed = with_row_keys(pack(docs, id_col, text_col, "n_chars"), id_col, text_col)
    place = F.struct(F.col(id_col).isNull().alias("last"), F.col(id_col).cast("string").alias("id")
                     if dict(docs.dtypes)[id_col] == "string" else F.col(id_col).cast("long").alias("id"), KEYS[0])
    place_type = keyed.select(place.alias("p")).schema["p"].dataType.simpleString() if keep_first else "boolean"
    lines = stored(
        keyed.select(*KEYS, text_col, (place if keep_first else F.lit(True)).alias("_place")).mapInArrow(
            suspects, f"line binary, {KEYS[0]} long, {KEYS[1]} int, place {place_type}"), "repeated-lines")
    frequent = stored(
        lines.groupBy("line").agg(F.count(F.lit(1)).alias("_docs"), F.min("place").alias("_first"))
        .where(F.col("_docs") >= min_docs).drop("_docs"), "frequent-lines")
    stays = F.col("place") == F.col("_first") if keep_first else F.lit(False)
    per_doc = lines.join(frequent, "line").groupBy(*KEYS).agg(
        F.collect_set(F.when(~stays, F.col("line"))).alias("_drop"),
        F.collect_set(F.when(stays, F.col("line"))).alias("_drop_later"))

    @F.arrow_udf("struct<text:string,n_lines:long,n_dropped:long>")
    def without(texts: pa.Array, drop: pa.Array, drop_later: pa.Array) -> pa.Array:
        kept_texts, totals, dropped = [], [], []
        for text, gone, later in zip(_texts(texts), drop.to_pylist(), drop_later.to_pylist(), strict=True):
            lines = (text or b"").split(b"\n")
            kept = lines
            if gone or later:
                gone, later, kept = set(gone or ()), set(later or ()), []
                for line, key in zip(lines, line_keys(text), strict=True):
                    if key not in gone:
                        kept.append(line)
                        if key in later:
                            gone.add(key)
            kept_texts.append(b"\n".join(kept))
            totals.append(len(lines))
            dropped.append(len(lines) - len(kept))
        return pa.StructArray.from_arrays(
            [pa.array(kept_texts, pa.binary()).cast(pa.string()), pa.array(totals, pa.int64()),
             pa.array(dropped, pa.int64())], ["text", "n_lines", "n_dropped"])

    out = attach(keyed, per_doc).withColumn("_kept", without(text_col, "_drop", "_drop_later"))
    out = replace_text(out, text_col, F.col("_kept.text"))
    return unpack(out.withColumns({"n_lines": F.col("_kept.n_lines"), "n_dropped": F.col("_kept.n_dropped")}),
                  docs.columns, "n_lines", "n_dropped")


def line_dedup_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the lines found in ten or more documents taken out, as counts and a digest of the rest."""
    docs = spark.read.parquet(table_path(sf_dir, "documents")).select("doc_id", "text")
    return drop_repeated_lines(docs, min_docs=10).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
