"""Finding benchmark items in documents, small edits included.

An item with an error budget of k edits is split into k + 1 pieces.  Wherever the
item occurs with at most k edits, one piece at least is untouched, so exact hits
of the pieces find every candidate.  Each candidate place is then verified with
Myers' bit-parallel edit distance, which treats the whole item as one integer.

Texts are compared in lower case with runs of white space as one space.  The
items are taken in groups of bounded size, and each group passes over all documents.

An item must be found as whole words, and its budget is a share of its length, so a
very short one has to occur exactly.

Defined results: null or empty texts match nothing; repeated documents each match; equal items match under each id;
the place reported for an item in a document is the closest match, the first of equals.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkledger.llm.rows import KEYS, pack, unpack, with_row_keys
from linkledger.llm.storage import limit_batches
from linkledger.sources.tables import table_path

GROUP_CHARS = 4_000_000


def normalised(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def distances(pattern: str, text: str, from_start: bool = False) -> Iterator[int]:
    """For each character of ``text``, the least edit distance of ``pattern`` to any part that ends with it.

    With ``from_start``, only parts that begin where the text begins count.
    """
    masks: dict[str, int] = {}
    for at, char in enumerate(pattern):
        masks[char] = masks.get(char, 0) | 1 << at
    full, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    up, down, distance = full, 0, len(pattern)
    for char in text:
        equal = masks.get(char, 0)
        across = (((equal & up) + up) ^ up) | equal | down
        plus, minus = down | ~(across | up) & full, up & across
        distance += bool(plus & top) - bool(minus & top)
        plus, minus = plus << 1 & full | from_start, minus << 1 & full
        diagonal = equal | down
        up, down = minus | ~(diagonal | plus) & full, plus & diagonal
        yield distance


def between_words(text: str, at: int) -> bool:
    return not (0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum())


def closest(pattern: str, text: str, begin: int, stop: int, budget: int) -> tuple[int, int]:
    """Least distance of ``pattern`` to a part of ``text[begin:stop]`` that ends with a word, and where that part ends.

    The place counts only if whole words there, from the first to the last, are within the budget too.
    The distance is ``budget + 1`` if there is none.
    """
    best = (budget + 1, 0)
    for end, distance in enumerate(distances(pattern, text[begin:stop]), begin + 1):
        if distance < best[0] and between_words(text, end):
            backwards = distances(pattern[::-1], text[begin:end][::-1], from_start=True)
            if any(d <= budget and between_words(text, end - size) for size, d in enumerate(backwards, 1)):
                best = (distance, end)
    return best


class Matcher:
    """Searches texts for a group of items, given as (id, normalised text)."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        self.items, self._pieces = [], {}
        for number, (item_id, text) in enumerate(items):
            budget = int(len(text) * error_rate)
            self.items.append((item_id, text, budget))
            cuts = [piece * len(text) // (budget + 1) for piece in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                self._pieces.setdefault(text[start:end], []).append((number, start))
        self._automaton = ahocorasick.Automaton()
        for piece in self._pieces:
            self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()

    def search(self, text: str) -> list[tuple[int, int, int]]:
        """(item id, distance, end) of the closest match of each item found."""
        places: dict[int, set[int]] = {}
        for last, piece in self._automaton.iter(text):
            for number, start in self._pieces[piece]:
                places.setdefault(number, set()).add(last + 1 - len(piece) - start)
        found = []
        for number, starts in places.items():
            item_id, pattern, budget = self.items[number]
            best = (budget + 1, 0)
            searched = -budget - 1
            for start in sorted(starts):
                if start <= searched:
                    continue
                searched = start + budget
                best = min(best, closest(pattern, text, max(0, start - budget), start + len(pattern) + 2 * budget, budget))
            if best[0] <= budget:
                found.append((item_id, *best))
        return found


def item_groups(items: DataFrame, item_id: str, item_text: str) -> Iterator[list[tuple[int, str]]]:
    """The items in groups of at most ``GROUP_CHARS`` characters (one item at least)."""
    group, size = [], 0
    for row in items.select(item_id, item_text).toLocalIterator():
        text = normalised(row[1])
        if not text:
            continue
        if group and size + len(text) > GROUP_CHARS:
            yield group
            group, size = [], 0
        group.append((row[0], text))
        size += len(text)
    if group:
        yield group


def find_items(docs: DataFrame, items: DataFrame, error_rate: float = 0.05,
               id_col: str = "doc_id", text_col: str = "text", item_id: str = "item_id",
               item_text: str = "text") -> DataFrame:
    """A row per document and item found in it: ids, ``distance`` and ``match_end`` (in the normalised text)."""
    limit_batches(docs.sparkSession)
    kind, item_kind = dict(docs.dtypes)[id_col], dict(items.dtypes)[item_id]
    keyed = with_row_keys(docs, id_col, text_col).select(id_col, text_col, *KEYS)
    schema = f"_doc {kind}, {KEYS[0]} long, {KEYS[1]} int, _item {item_kind}, distance int, match_end long"

    def search(group: list[tuple[int, str]]) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(group)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            matcher = Matcher(shared.value, error_rate)
            for batch in batches:
                hits = [(row, *hit) for row, text in enumerate(batch.column(1))
                        for hit in matcher.search(normalised(text.as_py()))]
                rows, ids, distances, ends = zip(*hits, strict=True) if hits else ((), (), (), ())
                at = pa.array(rows, pa.int64())
                yield pa.record_batch(
                    [batch.column(0).take(at), batch.column(2).take(at), batch.column(3).take(at),
                     pa.array(ids, items_type), pa.array(distances, pa.int32()), pa.array(ends, pa.int64())],
                    ["_doc", *KEYS, "_item", "distance", "match_end"])

        return keyed.mapInArrow(run, schema)

    items_type = pa.string() if item_kind == "string" else pa.int32() if item_kind == "int" else pa.int64()
    found = [search(group) for group in item_groups(items, item_id, item_text)]
    none = docs.sparkSession.createDataFrame([], schema)
    return reduce(DataFrame.unionAll, found, none).withColumnsRenamed({"_doc": id_col, "_item": item_id})


def without_items(docs: DataFrame, items: DataFrame, error_rate: float = 0.05,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents in which no item was found, with their own columns."""
    found = find_items(docs, items, error_rate, id_col, text_col).select(*KEYS).distinct()
    keyed = with_row_keys(pack(docs, id_col, text_col), id_col, text_col)
    return unpack(keyed.join(found, list(KEYS), "left_anti"), docs.columns)


def benchmark_leaks_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items that occur in documents with at most 5% of their characters edited."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    found = find_items(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    return found.select("doc_id", "item_id", "distance", F.col("match_end"))
