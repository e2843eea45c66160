"""Counting the tokens of a document's sections.

A document is encoded once and whole, because cutting it first would change the
tokens at every cut.  The byte length of each token gives its span; the spans are
then joined to the sections' bounds by binary search.  A token that crosses a
bound belongs to one section only, by an explicit rule: ``"start"`` gives it to the
section that holds its first byte, ``"end"`` to the one that holds its last.  So the
sections' counts always add up to the document's.

Defined results: a null or empty text has one section of 0 tokens; an empty line
is a section of its own; repeated rows are counted alike; strings of special
tokens are ordinary text; an empty table gives an empty table.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkledger.llm.encoding import encoder, read_ranks
from linkledger.llm.storage import limit_batches
from linkledger.sources.tables import table_path

RULES = ("start", "end")


def tokens_by_section(token_ends: np.ndarray, section_starts: np.ndarray, rule: str = "start") -> np.ndarray:
    """Tokens in each section; sections follow one another and the first starts at 0."""
    at = token_ends - 1 if rule == "end" else np.concatenate(([0], token_ends[:-1]))
    section = np.searchsorted(section_starts, at[:len(token_ends)], "right") - 1
    return np.bincount(section, minlength=len(section_starts))


def section_tokens(text: str, ranks: bytes, separator: str = "\n", rule: str = "start") -> Column:
    """Array of token counts, one for each part of column ``text``; a separator belongs to the part before it."""
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    mark = separator.encode()

    @F.arrow_udf("array<long>")
    def count(texts: pa.Array) -> pa.Array:
        tokens = encoder(ranks)
        counts = []
        for value in texts.to_pylist():
            data = (value or "").encode()
            starts, at = [0], -1
            while (at := data.find(mark, at + 1)) >= 0:
                starts.append(at + len(mark))
                at += len(mark) - 1
            counts.append(tokens_by_section(np.cumsum(tokens.lengths[tokens.ids(value)]), np.array(starts), rule))
        offsets = np.concatenate(([0], np.cumsum([len(c) for c in counts]))).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(counts or [np.zeros(0, np.int64)])))

    return count(text)


def line_tokens_job(spark: SparkSession, sf_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Tokens of every document and of each of its lines, with a byte-level vocabulary."""
    ranks = read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    limit_batches(spark)
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    return docs.select("doc_id", section_tokens("text", ranks).alias("line_tokens")).select(
        "doc_id", F.aggregate("line_tokens", F.lit(0).cast("long"), lambda a, b: a + b).alias("n_tokens"),
        F.size("line_tokens").cast("long").alias("n_lines"), "line_tokens")
