"""Resampling, packing and the filter audit against plain calculations; all texts are made up."""

import hashlib
import itertools
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkledger.llm import encoding, filter_audit, packing, resampling

WORDS = "River stone garden window LETTER summer bridge silver über 漢字 market engine 42 don't paper, winter #tag".split()
SCHEMA = "doc_id long, text string, source string"


def _documents(count=300, seed=5):
    draw = random.Random(seed)
    text = lambda: draw.choice([" ", "\n", " - "]).join(draw.choice(WORDS) for _ in range(draw.choice([0, 1, 2, 19, 20, 60, 90])))
    texts = [text() for _ in range(count // 2)]
    rows = [(n, draw.choice(texts), draw.choice(["a", "a", "b", "", None])) for n in range(count)]
    rows += [(5000, None, "a"), (5001, "", "b"), (5002, "river " * 30_000, "c"), (7, texts[0], "a"), (7, texts[0], "a"),
             (None, texts[1], "b"), (None, None, None)]
    return rows


def _features(text):
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return len(words), [zlib.crc32(" ".join(words[at:at + size]).encode()) % 10_000
                        for size in (1, 2, 3) for at in range(len(words) - size + 1)]


def test_features_do_not_depend_on_segments(monkeypatch):
    for text in [*(row[1] for row in _documents(40)), "a", "a b", "a b c d"]:
        for segment in (1, 7, 1 << 20):
            monkeypatch.setattr(resampling, "SEGMENT", segment)
            found = list(resampling.feature_buckets(text))
            words, buckets = _features(text)
            assert sum(n for n, _ in found) == words
            assert Counter(b for _, part in found for b in part.tolist()) == Counter(buckets)


def test_drawn_documents_match_a_plain_calculation(spark):
    rows, target = _documents(), ["river stone garden", None, "bridge 42 silver engine engine", ""]
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({"score": F.lit("x"), "_key": F.lit("y")})
    corpus, wanted = Counter(), Counter()
    for row in rows:
        corpus.update(_features(row[1])[1])
    for text in target:
        wanted.update(_features(text)[1])
    total, aim = sum(corpus.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (total + 10_000) / ((corpus[b] + 1) * (aim + 10_000)))) for b in range(10_000)]
    scored = []
    for doc_id, text, _ in rows:
        words, buckets = _features(text)
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in buckets)
        scored.append((doc_id, words, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    gains = resampling.bucket_gains(resampling.bucket_counts(docs),
                                    resampling.bucket_counts(spark.createDataFrame([(t,) for t in target], "text string")))
    weighted = resampling.with_weights(docs, gains)
    for percent in (5, 40, 0):
        able = sorted((-s[4], math.inf if s[0] is None else s[0], s) for s in scored if s[1] >= 20)
        ranks = defaultdict(list)
        for rank, (_, _, row) in enumerate(able, 1):
            ranks[row].append(rank if rank <= len(able) * percent // 100 else None)
        want = [(*s, ranks[s].pop() if ranks[s] else None) for s in scored]
        got = resampling.draw(weighted, percent)
        assert got.columns == ["doc_id", "text", "source", "_key", "n_words", "n_features", "weight", "score", "rank"]
        found = got.select("doc_id", "n_words", "n_features", "weight", "score", "rank").collect()
        assert sorted(map(str, map(tuple, found))) == sorted(map(str, want))
    assert resampling.draw(weighted.limit(0)).count() == 0


def test_value_of_a_rank_is_found_by_counting(spark):
    values = [-(1 << 63), (1 << 63) - 1, 0, 0, 0, 5, -7, 1 << 40] + list(range(100, 200))
    frame = spark.createDataFrame([(v,) for v in values], "v long")
    for rank in (1, 5, 50, len(values)):
        value = sorted(values)[rank - 1]
        assert resampling.smallest(frame, "v", rank) == (value, sum(v < value for v in values))


@pytest.fixture(scope="module")
def ranks():
    return encoding.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_packed_sequences_hold_every_document(spark, ranks):
    rows = _documents()
    pieces = packing.document_pieces(spark.createDataFrame(rows, SCHEMA), ranks, size=128).withColumn("_slice", F.lit("mine"))
    packed = packing.pack_pieces(pieces, size=128)
    assert packed.columns == ["doc_id", "piece", "start", "length", "ids", "_slice", "sequence_id", "offset"]
    found, by_document, by_sequence = packed.collect(), defaultdict(list), defaultdict(list)
    for row in found:
        assert len(row.ids) == 4 * row.length <= 512 and row._slice == "mine"
        by_sequence[row.sequence_id].append(row)
        by_document[row.doc_id].append(row)
    for parts in by_sequence.values():
        parts.sort(key=lambda row: row.offset)
        assert [row.offset for row in parts] == [0, *itertools.accumulate(row.length for row in parts)][:-1]
    total = sum(row.length for row in found)
    assert len(by_sequence) <= 1.02 * total / 128 + 1
    for doc_id, text, _ in rows:
        if doc_id not in (None, 7):
            parts = sorted(by_document[doc_id], key=lambda row: row.piece)
            assert [row.piece for row in parts] == list(range(len(parts)))
            assert [row.start for row in parts] == [0, *itertools.accumulate(row.length for row in parts)][:-1]
            assert all(row.length == 128 for row in parts[1:])
            ids = np.frombuffer(b"".join(bytes(row.ids) for row in parts), "<u4")
            assert ids.tolist() == [*encoding.encoder(ranks).ids(text), 0]
    whole = {row.sequence_id: bytes(row.ids) for row in packing.sequences(packed).collect()}
    assert whole == {key: b"".join(bytes(row.ids) for row in parts) for key, parts in by_sequence.items()}
    assert packing.pack_pieces(pieces.limit(0), size=128).count() == 0
    with pytest.raises(ValueError):
        packing.pack_pieces(pieces, size=64)


def test_fullest_combination_matches_all_subsets():
    draw = random.Random(3)
    for _ in range(200):
        lengths = sorted((draw.randrange(1, 30) for _ in range(draw.randrange(1, 9))), reverse=True)
        chosen = packing.fullest(dict(Counter(lengths)), 40)
        sums = {sum(part) for size in range(len(lengths)) for part in itertools.combinations(lengths[1:], size)}
        assert sum(n * count for n, count in chosen.items()) == lengths[0] + max(s for s in sums if s <= 40 - lengths[0])
        assert not Counter(chosen) - Counter(lengths)


def _audit(rows, labels):
    """Apply the filters one after another, for every order."""
    good = {i for i, quality, _ in labels if quality == 1}
    toxic = {i for i, _, bad in labels if bad == 1}
    first = {}
    for doc_id, text, _ in rows:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    parts = defaultdict(list)
    for doc_id, text, source in rows:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                 "E": doc_id is not None and first[text] < doc_id}
        parts[source or ""].append(({name for name in fails if fails[name]}, doc_id in good, doc_id in toxic))
    out = []
    for part, docs in parts.items():
        removed, steps = Counter(), []
        for order in itertools.permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                lost, before = [d for d in left if name in d[0]], left
                left = [d for d in left if name not in d[0]]
                removed[name] += len(lost)
                steps.append((part, "".join(order), step, len(left), len(before) - len(left), sum(name in d[0] for d in docs) - len(lost),
                              sum(d[0] == {name} for d in docs), sum(d[1] for d in lost), sum(d[2] for d in lost)))
        out += [(*row, removed[row[1][row[2] - 1]]) for row in steps]
    return out


def test_every_order_of_filters_matches_applying_them(spark):
    rows = _documents()
    labels = [(n, n % 3 % 2, int(n % 5 == 0)) for n in range(0, 300, 2)] + [(4, None, 1), (4, 0, None), (None, 1, 1), (9999, 1, 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    masks = filter_audit.failure_masks(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    labels = [row for row in labels if row[0] is not None]
    got = filter_audit.audit_orders(masks, "ABCDE")
    assert sorted(tuple(row) for row in got.collect()) == sorted(_audit(rows, labels))
    none = filter_audit.failure_masks(docs.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert filter_audit.audit_orders(none, "ABCDE").count() == 0
