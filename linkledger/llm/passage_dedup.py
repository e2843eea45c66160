"""Removing long passages that occur elsewhere, by fingerprints at content-defined anchors.

Each document is cut into phrases at anchors:
the anchor of a window of ``length`` words is the smallest hash among its
``ANCHOR_WORDS``-word runs, and a phrase covers the consecutive windows with the same
anchor.  Copies are therefore cut alike, wherever they stand.

Each phrase is looked up by itself.  One that occurs elsewhere as a whole is a
duplicate.  Where a phrase has a known anchor but is not known as a whole, a copied
passage may begin or end within it, and its windows are looked up one by one.  A
window that occurs twice is a duplicate, and the words of all duplicates go.

Only phrases whose anchor may be repeated leave the first pass; a filter of fixed
size tells which.  Hashes have 64 bits.

Defined results: null and empty texts have no words; texts shorter than ``length``
words are kept; copies within one document count; repeated rows are copies of each
other, so all their long passages go; columns named like the added ones are
replaced, all others stay; an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkledger.llm.hashing import Block, Runs, blocks
from linkledger.llm.repeats import maybe_in, seen_again
from linkledger.llm.rows import KEYS, attach, pack, replace_text, unpack, with_row_keys
from linkledger.llm.storage import limit_batches, stored
from linkledger.sources.tables import table_path

ANCHOR_WORDS = 8
FILTER_BITS = 26


class Phrases:
    """The phrases of a block: ``text`` each is in, first and last window (``start``, ``last``, as words of
    the block), hash of the ``anchor`` and of the ``whole`` phrase."""

    def __init__(self, block: Block, length: int):
        anchor_words = min(ANCHOR_WORDS, length)
        self.runs, self.length = Runs(block.hashes), length
        begin, text = block.windows(length)
        at = np.arange(max(0, len(block.hashes) - anchor_words + 1))
        small = self.runs.spans(at, at + anchor_words)
        if len(begin):
            inside = np.lib.stride_tricks.sliding_window_view(small, length - anchor_words + 1)
            anchor = inside.argmin(axis=1)[begin] + begin
            first = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]))))
        else:
            anchor = first = np.zeros(0, np.int64)
        self.text, self.start = text[first], begin[first]
        self.last = begin[np.append(first[1:], len(begin)) - 1] if len(first) else begin
        self.anchor = small[anchor[first]]
        self.whole = self.runs.spans(self.start, self.last + length)

    def windows(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Phrase, first word and hash of every window of the chosen phrases."""
        count = self.last[chosen] - self.start[chosen] + 1
        phrase = np.repeat(chosen, count)
        start = np.arange(len(phrase)) - np.repeat(np.cumsum(count) - count, count) + self.start[phrase]
        return phrase, start, self.runs.spans(start, start + self.length)


def _longs(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def repeated_spans(keyed_docs: DataFrame, text_col: str, length: int) -> DataFrame:
    """Per row key, ``_spans``: the word ranges (start, end) of phrases and windows that occur elsewhere."""
    limit_batches(keyed_docs.sparkSession)
    context = keyed_docs.sparkSession.sparkContext
    texts = keyed_docs.select(text_col, *KEYS)

    def keys_of(kind: str):
        def take(batch: pa.RecordBatch) -> np.ndarray:
            found = [getattr(Phrases(block, length), kind) for _, block in blocks(batch.column(0))]
            return np.concatenate([np.zeros(0, np.uint64), *found])
        return take

    anchors, wholes = (context.broadcast(seen_again(texts.select(text_col), keys_of(kind), FILTER_BITS))
                       for kind in ("anchor", "whole"))

    def rows(batch: pa.RecordBatch, row: int, block: Block, found: Phrases, phrase: np.ndarray, start: np.ndarray,
             end: np.ndarray, value: np.ndarray, is_window: bool) -> pa.RecordBatch:
        at, before = pa.array(row + found.text[phrase]), block.first[found.text[phrase]]
        return pa.record_batch(
            [pa.array([is_window] * len(start), pa.bool_()), _longs(found.anchor[phrase]), _longs(value),
             batch.column(1).take(at), batch.column(2).take(at), pa.array((start - before).astype(np.int32)),
             pa.array((end - before).astype(np.int32))], names)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Phrases that may be known as a whole, and the windows of others whose anchor may be known."""
        for batch in batches:
            for row, block in blocks(batch.column(0)):
                found = Phrases(block, length)
                known, whole = maybe_in(anchors.value, found.anchor), maybe_in(wholes.value, found.whole)
                full = np.flatnonzero(known & whole)
                yield rows(batch, row, block, found, full, found.start[full], found.last[full] + length,
                           found.whole[full], False)
                phrase, start, value = found.windows(np.flatnonzero(known & ~whole))
                yield rows(batch, row, block, found, phrase, start, start + length, value, True)

    names = ["is_window", "anchor", "value", *KEYS, "start", "end"]
    marked = stored(texts.mapInArrow(
        mark, f"is_window boolean, anchor long, value long, {KEYS[0]} long, {KEYS[1]} int, start int, end int"),
        "passage-phrases")
    phrases, windows = marked.where("not is_window"), marked.where("is_window")
    span = F.struct("start", "end")
    index = stored(phrases.groupBy("anchor", "value").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct(*KEYS, span.alias("span"))).alias("one")), "passage-index")

    # Windows at the ends of copied passages may lie within phrases of the index; one copy of each such phrase stands for all.
    open_anchors = windows.select("anchor").unionAll(index.where("copies = 1").select("anchor")).distinct()
    ends = index.join(open_anchors, "anchor").groupBy("one._row_key_a", "one._row_key_b").agg(
        F.collect_list("one.span").alias("_ends"))
    ends = stored(ends, "factor-ends")
    wanted = context.broadcast(seen_again(
        ends.select(KEYS[0]), lambda batch: batch.column(0).to_numpy().view(np.uint64), times=1))

    @F.arrow_udf("boolean")
    def may_have_ends(key: pa.Array) -> pa.Array:
        return pa.array(maybe_in(wanted.value, key.to_numpy().view(np.uint64)))

    def end_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column(3)
            for row, block in blocks(batch.column(0)):
                runs = Runs(block.hashes)
                own = spans.slice(row, len(block.first) - 1)
                text = own.value_parent_indices().to_numpy()
                flat = own.flatten()
                first, end = flat.field(0).to_numpy(), flat.field(1).to_numpy()
                count = end - first - length + 1
                at = np.repeat(np.arange(len(count)), count)
                start = np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count) + first[at]
                base, rows = block.first[text[at]], pa.array(row + text[at])
                value = runs.spans(base + start, base + start + length)
                yield pa.record_batch([_longs(value), batch.column(1).take(rows), batch.column(2).take(rows),
                                       pa.array(start.astype(np.int32))], ["value", *KEYS, "start"])

    behind_ends = stored(texts.where(may_have_ends(KEYS[0])).join(ends, list(KEYS)).select(text_col, *KEYS, "_ends").mapInArrow(
        end_windows, f"value long, {KEYS[0]} long, {KEYS[1]} int, start int"), "factor-end-windows")
    looked_up = windows.select(*behind_ends.columns).unionAll(behind_ends)
    twice = stored(looked_up.groupBy("value").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("value"),
                   "passage-windows")
    found = phrases.join(index.where("copies > 1").select("anchor", "value"), ["anchor", "value"]).select(*KEYS, span.alias("span"))
    found = found.unionAll(looked_up.join(twice, "value").select(
        *KEYS, F.struct("start", (F.col("start") + length).alias("end")).alias("span")))
    return found.groupBy(*KEYS).agg(F.collect_set("span").alias("_spans"))


def remove_repeated_passages(docs: DataFrame, length: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word covered by a window of ``length`` words that also occurs elsewhere.

    The words that stay are joined by one space; adds ``n_words`` (before) and ``n_removed``.
    """
    @F.arrow_udf("struct<text:string,n_words:long,n_removed:long>")
    def without(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept_texts, totals, removed = [], [], []
        for text, gone in zip(texts.cast(pa.binary()).to_pylist(), spans, strict=True):
            words = (text or b"").split()
            kept = words
            if gone.is_valid:
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, gone.values.field(0).to_numpy(), 1)
                np.add.at(change, gone.values.field(1).to_numpy(), -1)
                kept = [words[at] for at in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            kept_texts.append(b" ".join(kept))
            totals.append(len(words))
            removed.append(len(words) - len(kept))
        return pa.StructArray.from_arrays(
            [pa.array(kept_texts, pa.binary()).cast(pa.string()), pa.array(totals, pa.int64()), pa.array(removed, pa.int64())],
            ["text", "n_words", "n_removed"])

    keyed = with_row_keys(pack(docs, id_col, text_col, "n_chars"), id_col, text_col)
    out = attach(keyed, repeated_spans(keyed, text_col, length)).withColumn("_kept", without(text_col, "_spans"))
    out = replace_text(out, text_col, F.col("_kept.text"))
    return unpack(out.withColumns({"n_words": F.col("_kept.n_words"), "n_removed": F.col("_kept.n_removed")}),
                  docs.columns, "n_words", "n_removed")


def passage_dedup_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages of 35 words or more that occur elsewhere, as counts and a digest of the rest."""
    docs = spark.read.parquet(table_path(sf_dir, "documents")).select("doc_id", "text")
    return remove_repeated_passages(docs, 35).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
