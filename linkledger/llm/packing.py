"""Packing documents into training sequences of a fixed length, with as little left empty as can be.

Each sequence is filled by the minimum bin slack rule: the longest piece that is
left goes in first, then a subset-sum search over the lengths still available
finds the fullest combination for the room beside it.  The search works on how
many pieces there are of each length, never on single pieces, and a combination is
used as often as those counts allow.  So one packing serves the whole corpus, while
what leaves the executors is one count per length.  The pieces then find their own
places from their rank among those of equal length.

Defined results: a null or empty text is its end token alone; repeated rows are
documents of their own; strings of special tokens are ordinary text; columns of
other names stay; an empty table gives an empty table.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkledger.llm.encoding import encoder, read_ranks
from linkledger.llm.rows import pack, unpack
from linkledger.llm.storage import limit_batches, stored
from linkledger.sources.tables import table_path

PIECES = pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]))

def token_pieces(text: str, ranks: bytes, size: int = 2048, end_token: int = 0) -> Column:
    """The token ids of a text and its end token, cut into pieces of at most ``size`` tokens.

    Only longer documents are cut, and then only the first piece may be shorter
    than ``size``.  ``ids`` holds little-endian unsigned 32-bit numbers.
    """
    @F.arrow_udf("array<struct<piece: int, start: long, length: long, ids: binary>>")
    def cut(texts: pa.Array) -> pa.Array:
        tokens, rows = encoder(ranks), []
        for value in texts.to_pylist():
            ids = np.append(tokens.ids(value), end_token).astype("<u4")
            starts = [0, *range((len(ids) - 1) % size + 1, len(ids), size)]
            rows.append([{"piece": piece, "start": start, "length": end - start, "ids": ids[start:end].tobytes()}
                         for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True))])
        return pa.array(rows, PIECES)

    return cut(text)


def fullest(left: dict[int, int], size: int) -> dict[int, int]:
    """The longest length of ``left`` and the combination of others that fills ``size`` best.

    ``left`` counts the pieces by length, longest first.  Bit n of ``reach`` tells
    whether n tokens can be made up from the lengths looked at so far.
    """
    longest = next(iter(left))
    room, reach, steps = size - longest, 1, []
    for length, count in left.items():
        count, group = min(count - (length == longest), room // length), 1
        while count > 0 and not reach >> room & 1:
            group = min(group, count)
            steps.append((length, group, reach))
            reach |= reach << length * group & (2 << room) - 1
            count, group = count - group, group * 2
    chosen, filled = {longest: 1}, reach.bit_length() - 1
    for length, group, before in reversed(steps):
        if not before >> filled & 1:
            chosen[length] = chosen.get(length, 0) + group
            filled -= length * group
    return chosen


def combinations(counts: dict[int, int], size: int) -> Iterator[tuple[int, dict[int, int]]]:
    """How often each combination of lengths is used, until all of ``counts`` is packed.

    Every use takes some length below what the combination needs of it, at most
    ``size / length`` pieces, so the number of combinations depends on ``size`` alone.
    """
    left = {length: counts[length] for length in sorted(counts, reverse=True)}
    while left:
        chosen = fullest(left, size)
        times = min(left[length] // count for length, count in chosen.items())
        yield times, chosen
        for length, count in chosen.items():
            left[length] -= times * count
            if not left[length]:
                del left[length]


def _places(counts: dict[int, int], size: int) -> np.ndarray:
    """For ranges of ranks among pieces of one length: length, first rank, first sequence, pieces a sequence, offset."""
    rows, used, sequences = [], dict.fromkeys(counts, 0), 0
    for times, chosen in combinations(counts, size):
        offset = 0
        for length, count in chosen.items():
            rows.append((length, used[length], sequences, count, offset))
            used[length] += times * count
            offset += length * count
        sequences += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, size: int = 2048, length_col: str = "length") -> DataFrame:
    """Give every row, ``length_col`` tokens long (1 to ``size``), a place: adds ``sequence_id`` and ``offset``.

    The rank of a piece is counted within one of many slices of its length and
    then moved by the slices before, so a very common length is spread over many tasks.
    """
    spark = pieces.sparkSession
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    held = stored(pack(pieces, length_col).withColumn("_row", F.monotonically_increasing_id()), "pieces").withColumn(
        "_slice", F.pmod(F.hash("_row"), F.lit(slices)))
    sliced = held.groupBy(length_col, "_slice").count()
    # At most one row per length, so at most ``size``.
    counts = {row[0]: row[1] for row in sliced.groupBy(length_col).agg(F.sum("count")).collect()}
    if any(length is None or not 0 < length <= size for length in counts):
        raise ValueError(f"pieces must be 1 to {size} tokens long")
    places = _places(counts, size)
    first_ranks = {length: places[places[:, 0] == length] for length in counts}

    @F.arrow_udf("sequence_id long, offset long")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        lengths, ranks = lengths.to_numpy(zero_copy_only=False), ranks.to_numpy(zero_copy_only=False)
        out = np.zeros((2, len(lengths)), np.int64)
        for length in np.unique(lengths):
            rows, ranges = np.flatnonzero(lengths == length), first_ranks[length]
            _, first, sequence, count, offset = ranges[np.searchsorted(ranges[:, 1], ranks[rows], "right") - 1].T
            out[0, rows] = sequence + (ranks[rows] - first) // count
            out[1, rows] = offset + (ranks[rows] - first) % count * length
        return pa.StructArray.from_arrays([pa.array(out[0]), pa.array(out[1])], ["sequence_id", "offset"])

    earlier = Window.partitionBy(length_col).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = sliced.select(length_col, "_slice", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy(length_col, "_slice").orderBy("_row"))
    ranked = held.withColumn("_within", within).join(before, [length_col, "_slice"])
    placed = ranked.withColumn("_place", place(F.col(length_col).cast("long"), F.col("_before") + F.col("_within") - 1))
    return unpack(placed.withColumns({"sequence_id": F.col("_place.sequence_id"), "offset": F.col("_place.offset")}),
                  pieces.columns, "sequence_id", "offset")


def sequences(packed: DataFrame, ids_col: str = "ids") -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and the ``ids`` of its pieces in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", F.col(ids_col).alias("ids"))))
    joined = F.aggregate(parts, F.lit(b"").cast("binary"), lambda done, part: F.concat(done, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))


def document_pieces(docs: DataFrame, ranks: bytes, size: int = 2048, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per piece: the document's id, ``piece`` from 0, ``start`` and ``length`` in tokens, and ``ids``."""
    limit_batches(docs.sparkSession)
    return docs.select(id_col, F.inline(token_pieces(text_col, ranks, size)))


def packed_documents_job(spark: SparkSession, sf_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens, with a checksum of its tokens."""
    ranks = read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    pieces = document_pieces(spark.read.parquet(table_path(sf_dir, "documents")), ranks)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
