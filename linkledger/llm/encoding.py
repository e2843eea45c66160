"""Byte-level token ids of texts of any kind and length."""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
import tiktoken

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space as the split pattern understands it, in runs too long for its look-ahead.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


class Encoder:
    """Turns texts into token ids; ``lengths`` holds the bytes of each token."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.lengths = np.zeros(max(table.values()) + 1, np.int64)
        for token, rank in table.items():
            self.lengths[rank] = len(token)
        self._split = tiktoken.Encoding("split", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
        self._whole = tiktoken.Encoding("whole", pat_str=r"(?s).+", mergeable_ranks=table, special_tokens={})

    def ids(self, text: str | None) -> np.ndarray:
        """The token ids of a text; strings of special tokens are ordinary text, null is empty.

        The pattern makes one part of a run of white space up to its last character,
        which belongs to what follows.  It searches for that place step by step and
        gives up on very long runs, so those are cut there beforehand.
        """
        text, parts, done = text or "", [], 0
        for run in LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            parts += [self._split.encode_to_numpy(text[done:run.start()], disallowed_special=()),
                      self._whole.encode_to_numpy(text[run.start():end], disallowed_special=())]
            done = end
        parts.append(self._split.encode_to_numpy(text[done:], disallowed_special=()))
        return np.concatenate(parts) if len(parts) > 1 else parts[0]


@lru_cache(maxsize=2)
def encoder(ranks: bytes) -> Encoder:
    """The encoder for a rank file's content, built once per process."""
    return Encoder(ranks)


def read_ranks(path: str) -> bytes:
    """The content of a rank file; read once where the job starts and sent with the tasks."""
    with open(path, "rb") as file:
        return file.read()
