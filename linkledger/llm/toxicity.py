"""Toxicity of documents whose words may be disguised.

A disguised word is read as a plain word sent through a noisy channel: letters
became look-alike signs, were repeated, or were set apart.  Its possible readings
form a lattice; a Viterbi search picks the likeliest under a character language
model, which is counted over all documents.  A word without such signs has one
reading, itself; one with doubled letters is also read with single ones if it says
nothing as it stands.

The restored words are then scored.  How much a word or a word's beginning speaks
for toxicity is learned from labelled documents, and a logistic curve turns the
strongest evidence in a document into a probability.  Both are fitted on at most
``max_labelled`` labelled documents, chosen by a hash.

Defined results: null and empty texts score like a document without evidence;
repeated rows score alike; labels with a null, and labels of unknown documents, are
not used; without any label of either kind every score is 0; an empty table gives
an empty table.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkledger.llm.hashing import blocks
from linkledger.llm.storage import limit_batches, stored
from linkledger.sources.tables import table_path

# Letters that a sign may stand for.
READINGS = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
            "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
SIGN_COST, MERGE_COST, LITERAL_COST = 0.7, 0.7, 6.0
OUTER = ".,;:!?\"'()[]{}<>*&%#$~_-=|+/\\…«»„“”‘’"
SIGNS = re.compile(r"[0-9@$!|+]")
REPEATED = re.compile(r"(.)\1\1")
DOUBLED = re.compile(r"(.)\1")
LONG_RUN = re.compile(r"(.)\1{3,}")
GLUE = re.compile(r"[.\-_*]+")
SPACED = re.compile(r"(?<!\S)[^\W_](?:[ .\-_*][^\W_]){2,}(?!\S)")
LETTERS, ORDER = 28, 4  # a to z, word end, any other
PREFIXES = (4, 5, 6)
CACHED_WORDS = 20_000

_SYMBOL = np.full(256, 27, np.int64)
_SYMBOL[97:123] = np.arange(26)
_SYMBOL[list(b" \t\n\v\f\r.,;:!?")] = 26


def _symbol(char: str) -> int:
    return ord(char) - 97 if "a" <= char <= "z" else 26 if char == " " else 27


def letter_model(docs: DataFrame, text_col: str) -> np.ndarray:
    """Log probability of a character after the three before it, by counts over all documents."""
    size = LETTERS ** ORDER

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for _, block in blocks(batch.column(0), lower=True):
                symbols = np.concatenate(([26] * (ORDER - 1), _SYMBOL[block.data]))
                gram = np.zeros(len(block.data), np.int64)
                for at in range(ORDER):
                    gram = gram * LETTERS + symbols[at:at + len(gram)]
                total += np.bincount(gram, minlength=size)
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen.astype(np.int32)), pa.array(total[seen])], ["gram", "times"])

    counts = np.zeros(size)
    # At most LETTERS ** ORDER rows, whatever the corpus.
    rows = docs.select(text_col).mapInArrow(count, "gram int, times long").groupBy("gram").agg(F.sum("times").alias("times"))
    found = rows.toArrow()
    counts[found["gram"].to_numpy()] = found["times"].to_numpy()
    counts = counts.reshape(-1, LETTERS)
    shorter = counts.reshape(LETTERS, -1, LETTERS).sum(axis=0) + 0.1
    shorter /= shorter.sum(axis=1, keepdims=True)
    backed = counts + 5 * np.tile(shorter, (LETTERS, 1))
    return np.log(backed / backed.sum(axis=1, keepdims=True)).astype(np.float32).ravel()


def lattice(word: str) -> list[list[tuple[str, float]]]:
    """The readings of each run of equal characters, with their costs."""
    out = []
    for run in re.finditer(r"(.)\1*", word):
        char, times = run[1], len(run[0])
        letters = [(char, 0.0 if char not in READINGS else LITERAL_COST)]
        letters += [(letter, SIGN_COST) for letter in READINGS.get(char, "")]
        options = []
        for letter, cost in letters:
            if times == 1:
                options.append((letter, cost))
            elif times == 2:
                options += [(letter * 2, cost), (letter, cost + 2 * MERGE_COST)]
            else:
                options += [(letter * 2, cost + MERGE_COST), (letter, cost + MERGE_COST)]
        out.append(options)
    return out


def spaced_lattice(letters: str) -> list[list[tuple[str, float]]]:
    """The readings of letters set apart: between any two, words may join or end."""
    gap = [("", 0.0), (" ", MERGE_COST)]
    return [options for letter in letters for options in (*lattice(letter), gap)][:-1]


def restore(word: str, model: np.ndarray) -> str:
    """The likeliest plain word behind ``word`` (lower case)."""
    return decode(lattice(word), model)


def decode(readings: list[list[tuple[str, float]]], model: np.ndarray) -> str:
    """The likeliest path through a lattice of readings, by Viterbi search."""
    start = (26 * LETTERS + 26) * LETTERS + 26
    keep = LETTERS ** (ORDER - 1)
    # A path is its last piece and a pointer to the path before, so that a step costs the same at any length.
    paths: dict[int, tuple[float, tuple | None]] = {start: (0.0, None)}
    for options in [*readings, [(" ", 0.0)]]:
        reached: dict[int, tuple[float, tuple | None]] = {}
        for context, (score, path) in paths.items():
            for letters, cost in options:
                now, value = context, score - cost
                for letter in letters:
                    gram = now * LETTERS + _symbol(letter)
                    value += float(model[gram])
                    now = gram % keep
                if now not in reached or reached[now][0] < value:
                    reached[now] = value, (path, letters)
        paths = reached
    path, pieces = max(paths.values(), key=lambda found: found[0])[1], []
    while path:
        path, piece = path
        pieces.append(piece)
    return "".join(reversed(pieces)).rstrip(" ")


def plain_words(text: str | None, model: np.ndarray, known: dict[str, set[str]]) -> set[str]:
    """The distinct restored words of a text, and the parts of glued ones.  ``known`` keeps words already restored."""
    text = (text or "").lower()
    words = set(text.split())
    for spaced in SPACED.finditer(text):
        letters = re.sub(r"[ .\-_*]", "", spaced[0])
        # the first or last letter may be a word of its own beside the run
        words |= {letters, letters[1:], letters[:-1], *decode(spaced_lattice(LONG_RUN.sub(r"\1\1\1", letters)), model).split()}
    out = set()
    for word in words:
        plain = known.get(word)
        if plain is None:
            bare = word.rstrip(OUTER).lstrip(OUTER.replace("$", ""))
            plain = {restore(part, model) if REPEATED.search(part) or SIGNS.search(part) and any(map(str.isalpha, part)) else part
                     for part in {bare, *GLUE.split(bare)}}
            if len(known) >= CACHED_WORDS:
                known.clear()
            known[word] = plain
        out |= plain
    out.discard("")
    return out


def traits(word: str) -> list[str]:
    """The word itself and its beginnings."""
    return [f"{word} ", *(word[:size] for size in PREFIXES if len(word) >= size)]


@dataclass
class Model:
    """What a task needs to score texts."""

    letters: np.ndarray
    evidence: dict[str, float]
    curve: tuple[float, float, float] = (-50.0, 0.0, 0.0)
    _words: dict[str, set[str]] = field(default_factory=dict)
    _scores: dict[str, float] = field(default_factory=dict)

    def __post_init__(self):
        self._single = {DOUBLED.sub(r"\1", trait) for trait in self.evidence}

    def _may_hide_evidence(self, word: str) -> bool:
        """Whether some trait equals a trait of ``word`` but for doubled letters; only then is it worth decoding."""
        single = DOUBLED.sub(r"\1", word)
        return f"{single} " in self._single or any(single[:size] in self._single for size in range(1, max(PREFIXES) + 1))

    def _evidence_of(self, word: str) -> float:
        return max((self.evidence.get(trait, 0.0) for trait in traits(word)), default=0.0)

    def measure(self, text: str | None) -> tuple[float, float]:
        """The strongest evidence among the words, and the mean of the three strongest."""
        found = []
        for word in plain_words(text, self.letters, self._words):
            score = self._scores.get(word)
            if score is None:
                score = self._evidence_of(word)
                if not score and DOUBLED.search(word) and self._may_hide_evidence(word):
                    score = self._evidence_of(restore(word, self.letters))
                if len(self._scores) >= CACHED_WORDS:
                    self._scores.clear()
                self._scores[word] = score
            if score:
                found.append(score)
        found = sorted(found, reverse=True)[:3]
        return (found[0], sum(found) / 3) if found else (0.0, 0.0)

    def probability(self, text: str | None) -> float:
        one, three = self.measure(text)
        base, a, b = self.curve
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, base + a * one + b * three))))


def _fit_curve(x: np.ndarray, y: np.ndarray, ridge: float = 0.5) -> tuple[float, float, float]:
    """Logistic regression by Newton steps, with a weak pull towards 0."""
    x = np.column_stack([np.ones(len(x)), x])
    weights, pull = np.zeros(3), np.diag([0.01, ridge, ridge])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull, x.T @ (y - p) - pull @ weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return tuple(float(w) for w in weights)


def fit(docs: DataFrame, labelled: DataFrame, max_labelled: int = 24_000, text_col: str = "text") -> Model:
    """Learn from ``docs`` (all texts) and ``labelled`` (columns ``text`` and ``toxic``, 0 or 1)."""
    limit_batches(docs.sparkSession)
    letters = letter_model(docs, text_col)
    labelled = labelled.where("text is not null and toxic in (0, 1)").select(
        "text", F.col("toxic").cast("int").alias("toxic"), (F.xxhash64("text") % 1_000_000).alias("draw"))
    total = labelled.count()
    if not total:
        return Model(letters, {})
    share = min(1.0, 0.95 * max_labelled / total)
    sample = stored(labelled.where(F.abs("draw") < 1_000_000 * share), "labelled-sample").repartition(
        docs.sparkSession.sparkContext.defaultParallelism)
    for_words = F.abs("draw") % 3 != 0

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, set[str]] = {}
        for batch in batches:
            for toxic in (0, 1):
                seen: Counter[str] = Counter()
                for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                    if label == toxic:
                        seen.update({t for word in plain_words(text, letters, known) for t in traits(word)})
                yield pa.record_batch([pa.array(list(seen), pa.string()), pa.array([toxic] * len(seen), pa.int32()),
                                       pa.array(list(seen.values()), pa.int64())], ["trait", "toxic", "docs"])

    kinds = {row.toxic: row["count"] for row in sample.where(for_words).groupBy("toxic").count().collect()}
    toxic_docs, clean_docs = kinds.get(1, 0), kinds.get(0, 0)
    if not toxic_docs or not clean_docs:
        return Model(letters, {})
    in_kind = lambda toxic: F.coalesce(F.sum(F.when(F.col("toxic") == toxic, F.col("docs"))), F.lit(0))
    # Odds with half a document added on each side; traits of fewer than two toxic documents say nothing.
    odds = F.ln((F.col("bad") - 0.5) / toxic_docs) - F.ln((F.col("good") + 0.5) / clean_docs)
    # No more traits than the sample's toxic documents share.
    telling = (sample.where(for_words).select("text", "toxic").mapInArrow(count, "trait string, toxic int, docs long")
                 .groupBy("trait").agg(in_kind(1).alias("bad"), in_kind(0).alias("good")).where("bad >= 2")
                 .select("trait", odds.alias("odds")).where("odds > 1"))
    model = Model(letters, {row.trait: row.odds for row in telling.collect()})

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([model.measure(text) for text in batch.column(0).to_pylist()]).reshape(-1, 2)
            yield pa.record_batch([pa.array(found[:, 0]), pa.array(found[:, 1]), batch.column(1)], ["one", "three", "toxic"])

    points = sample.where(~for_words).select("text", "toxic").mapInArrow(
        measured, "one double, three double, toxic int").toPandas().to_numpy(float)
    if len(points):
        model.curve = _fit_curve(points[:, :2], points[:, 2])
    model._words.clear()
    model._scores.clear()
    return model


def toxicity(model: Model, text: str, spark: SparkSession) -> Column:
    """Probability, 0 to 1, that a text column is toxic."""
    limit_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.probability(text) for text in texts.to_pylist()], pa.float64())

    return score(text)


def _held_out(doc_id: str) -> Column:
    """One document in four is kept out of training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_from_tables(spark: SparkSession, docs: DataFrame, location: str) -> Model:
    """Fit on ``docs`` and those ``labels`` below ``location`` that are not held out."""
    labels = spark.read.parquet(table_path(location, "labels")).where(~_held_out("doc_id")).select("doc_id", "toxic")
    return fit(docs, docs.select("doc_id", "text").join(labels, "doc_id").select("text", "toxic"))


def toxicity_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document; ``predicted`` is 1 from 0.3 on."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    scored = docs.select("doc_id", _held_out("doc_id").alias("held_out"),
                         toxicity(fit_from_tables(spark, docs, sf_dir), "text", spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
