"""Vectorised 64-bit hashes of words and of runs of words, for whole Arrow batches.

A prefix sum of ``value * base**position`` gives the hash of any span with one
subtraction, so the cost does not depend on how many overlapping windows are
hashed.  Arithmetic wraps at 64 bits; the bases are odd and therefore have an
inverse, which makes equal spans hash alike wherever they stand.  Hashes depend
on the content only, never on the process.

A word is a run of bytes that are not ASCII white space.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

WORD_BASE = 0x9E3779B97F4A7C15
RUN_BASES = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)
SPACES = b" \t\n\v\f\r"
BLOCK_BYTES, BLOCK_TEXTS = (1 << 20) - 1, 1 << 12

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` and of its inverse, up to ``size``."""
    out = []
    for b in (base, pow(base, -1, 1 << 64)):
        steps = np.full(size, b, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def _power_table(base: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(base, 1 << max(20, length.bit_length()))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Runs:
    """Hashes of runs of consecutive values."""

    def __init__(self, values: np.ndarray, base: int = RUN_BASES[0]):
        up, self._down = _power_table(base, len(values))
        self._total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[:len(values)], out=self._total[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the values from each start up to, not including, each end."""
        length = (ends - starts).astype(np.uint64)
        return mix((self._total[ends] - self._total[starts]) * self._down[starts] + length)


class Block:
    """The words of some consecutive texts: ``hashes``, byte offsets ``starts`` and ``ends``
    in ``data``, and in ``first`` the number of words before each text (one entry more than texts)."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False):
        self.data = _LOWER[data] if lower else data
        self.offsets = offsets
        solid = ~_IS_SPACE[self.data]
        opens, closes = solid.copy(), solid.copy()
        opens[1:] &= ~solid[:-1]
        closes[:-1] &= ~solid[1:]
        inner = offsets[1:-1]
        inner = inner[(inner > 0) & (inner < len(data))]
        opens[inner] = solid[inner]
        closes[inner - 1] = solid[inner - 1]
        self.starts, self.ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.starts, offsets)
        letters = Runs(self.data.astype(np.uint64) + np.uint64(1), WORD_BASE)
        self.hashes = letters.spans(self.starts, self.ends)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word of every window of ``size`` words within one text, and the text it is in."""
        count = np.maximum(0, np.diff(self.first) - size + 1)
        text = np.repeat(np.arange(len(count)), count)
        before = np.cumsum(count) - count
        return np.arange(len(text)) - before[text] + self.first[:-1][text], text


def blocks(texts: pa.Array, lower: bool = False) -> Iterator[tuple[int, Block]]:
    """Cut a column of texts into blocks of about ``BLOCK_BYTES`` (one text at least, ``BLOCK_TEXTS`` at most).

    Null counts as empty. Yields the row of the first text with each block.
    """
    texts = texts.fill_null("") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)[texts.offset:][:len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        end = min(end, row + BLOCK_TEXTS)
        own = offsets[row:end + 1].astype(np.int64)
        yield row, Block(data[own[0]:own[-1]], own - own[0], lower)
        row = end
