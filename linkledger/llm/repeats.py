"""Which keys of a corpus may occur more than once, found without shuffling the keys.

Two Bloom filters are kept side by side: keys seen once and keys seen again.
Each is split into ``TABLES`` bit tables with a hash of its own.  Every task
fills small filters for its rows; these are merged table piece by table piece,
and the seen-again filter comes back.  Its size is fixed by ``bits``, so it may
be broadcast at any corpus size.  It never misses a repeated key.  When a corpus
outgrows it, more single keys are suspected too, which costs shuffling and
changes no result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = 2
PIECE = 1 << 16
DEFAULT_BITS = 25


def _places(keys: np.ndarray, table: int, bits: int) -> np.ndarray:
    return (keys >> np.uint64(table * (64 - bits))) & np.uint64((1 << bits) - 1)


def maybe_in(seen: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """True for each 64-bit key that the filter may hold; never false for one that it holds."""
    bits = int(seen.shape[1] * 8).bit_length() - 1
    found = np.ones(len(keys), bool)
    for table in range(TABLES):
        place = _places(keys, table, bits)
        found &= (seen[table][place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
    return found


def seen_again(frame: DataFrame, keys_of: Callable[[pa.RecordBatch], np.ndarray], bits: int = DEFAULT_BITS,
               times: int = 2) -> np.ndarray:
    """The seen-again filter over the keys that ``keys_of`` takes from each batch of ``frame``.

    With ``times`` 1 it is the filter of keys seen at all.
    ``keys_of`` returns well-mixed 64-bit keys, each as often as it should count.
    The result has one row of ``2**bits / 8`` bytes per table.
    """
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = np.zeros((TABLES, 2, 1 << bits - 3), np.uint8)
        for batch in batches:
            keys = keys_of(batch)
            for table, (once, twice) in enumerate(filters):
                place, count = np.unique(_places(keys, table, bits), return_counts=True)
                byte, bit = place >> np.uint64(3), np.left_shift(1, place & np.uint64(7), dtype=np.uint64).astype(np.uint8)
                known = (count > 1) | (once[byte] & bit > 0)
                np.bitwise_or.at(once, byte, bit)
                np.bitwise_or.at(twice, byte[known], bit[known])
        for table, packed in enumerate(filters):
            once, twice = packed.reshape(2, -1, min(PIECE, 1 << bits - 3))
            for piece in np.flatnonzero(once.any(axis=1)):
                yield pa.record_batch([pa.array([table * len(once) + piece], pa.int32()),
                                       pa.array([once[piece].tobytes()]), pa.array([twice[piece].tobytes()])],
                                      ["piece", "once", "twice"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for piece, once, twice in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                once, twice = np.frombuffer(once, np.uint8), np.frombuffer(twice, np.uint8)
                before, again = held.get(piece, (np.zeros_like(once), np.zeros_like(once)))
                held[piece] = before | once, again | twice | (before & once)
        for piece, filters in held.items():
            yield pa.record_batch([pa.array([piece], pa.int32()), pa.array([filters[times - 1].tobytes()])],
                                  ["piece", "seen"])

    merged = (frame.mapInArrow(fill, "piece int, once binary, twice binary")
              .repartition("piece").mapInArrow(merge, "piece int, seen binary"))
    width = min(PIECE, 1 << bits - 3)
    out = np.zeros((TABLES * (1 << bits - 3) // width, width), np.uint8)
    for row in merged.toLocalIterator():
        out[row.piece] = np.frombuffer(row.seen, np.uint8)
    return out.reshape(TABLES, -1)
