"""Duplicate removal compared with brute force on small tables; all texts are made up."""

import hashlib
import itertools
import random
from collections import Counter

from linkledger.llm.line_dedup import drop_repeated_lines
from linkledger.llm.ngram_join import near_duplicate_groups, one_of_each_group
from linkledger.llm.passage_dedup import remove_repeated_passages

SPACE = " \t\n\v\f\r"


def _docs(spark, rows):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "k", 0, n) for n, (i, t) in enumerate(rows)],
                                 "doc_id long, text string, line string, node int, copies int")


def _words(seed, count, kinds=5000):
    draw = random.Random(seed)
    return [f"w{draw.randrange(kinds)}" for _ in range(count)]


def _split(text):
    return (text or "").encode().split()


ODD = [(None, None), (None, "x y"), (90, ""), (91, " \t\n "), (92, "é ü ß ç"), (93, "one"), (93, "one")]


def test_passages_match_a_count_of_all_windows(spark):
    base = _words(1, 400)
    rows = [(n, " ".join(_words(n + 10, 60) + base[s:s + size] + _words(n + 50, 40)))
            for n, (s, size) in enumerate([(0, 400), (20, 34), (20, 35), (100, 36), (390, 10), (200, 120), (230, 100)])]
    twin = " ".join(_words(7, 80))
    rows += [(20, twin), (20, twin), (21, " ".join(_words(8, 50) * 2)), (22, " ".join(["a"] * 100)),
             (23, " ".join(_words(9, 60_000, 10**9)) + " " + " ".join(base[:50])), *ODD]
    for length in (35, 5):
        windows = Counter(tuple(w[i:i + length]) for _, t in rows for w in [_split(t)] for i in range(len(w) - length + 1))
        want = []
        for doc_id, text in rows:
            words = _split(text)
            gone = {j for i in range(len(words) - length + 1) if windows[tuple(words[i:i + length])] > 1
                    for j in range(i, i + length)}
            want.append((str(doc_id), len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
        got = remove_repeated_passages(_docs(spark, rows), length)
        assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.text) for r in got.collect()) == sorted(want)
        assert {"line", "node", "copies"} <= set(got.columns)
    assert remove_repeated_passages(_docs(spark, rows).limit(0)).count() == 0


def test_lines_match_a_count_of_documents(spark):
    rows = [(n, f"own {n}\n  Shared Line \nsame\nsame\n\nß{n % 2}") for n in range(5)] + [(7, "shared line\t\nSAME"), *ODD]
    key = lambda line: line.strip(SPACE).translate({c: c + 32 for c in range(65, 91)})
    held = Counter(k for _, t in rows for k in {key(x) for x in (t or "").split("\n")} if k)
    want = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if held[key(x)] < 3]
        want.append((str(doc_id), len(lines), len(lines) - len(kept), "\n".join(kept)))
    got = drop_repeated_lines(_docs(spark, rows), min_docs=3).collect()
    assert sorted((str(r.doc_id), r.n_lines, r.n_dropped, r.text) for r in got) == sorted(want)
    first = {r.doc_id: r.text for r in drop_repeated_lines(_docs(spark, rows), min_docs=3, keep_first=True).collect()}
    assert "  Shared Line \nsame\n" in first[0] and "hared" not in first[1]
    assert drop_repeated_lines(_docs(spark, rows).limit(0)).count() == 0


def _components(rows, size, percent):
    sets = []
    for _, text in rows:
        words = [w.lower() for w in _split(text)]
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    root = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
            root = [root[a] if x == root[b] else x for x in root]
    ids = {r: min((rows[i][0] for i in range(len(rows)) if root[i] == r and rows[i][0] is not None), default=None) for r in root}
    return [(str(row[0]), len(s), str(ids[r])) for row, s, r in zip(rows, sets, root, strict=True)]


def test_near_duplicates_match_all_pairs(spark, monkeypatch):
    draw, rows = random.Random(3), []
    for group in range(12):
        base = _words(group, draw.choice([3, 6, 12, 60, 300]))
        for _ in range(8):
            words = list(base)
            for _ in range(draw.randrange(0, 1 + len(base) // 25 + 1)):
                words[draw.randrange(len(words))] = "changed" + str(draw.randrange(9))
            rows.append((len(rows), " ".join(words).upper() if draw.random() < 0.3 else "  ".join(words)))
    rows += ODD
    want = sorted(_components(rows, 4, 85))
    for ngrams_per_task in (1_500_000, 400):  # the second cuts groups into tiles
        monkeypatch.setattr("linkledger.llm.ngram_join.TASK_NGRAMS", ngrams_per_task)
        got = near_duplicate_groups(_docs(spark, rows), size=4, percent=85).collect()
        assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got) == want
    assert near_duplicate_groups(_docs(spark, rows).limit(0)).count() == 0


def test_one_document_of_each_group_stays(spark):
    text = " ".join(_words(1, 50))
    rows = [(3, text), (2, text + " more"), (2, text + " more"), (5, "alone here"), (6, None), (7, "")]
    assert sorted(r.doc_id for r in one_of_each_group(_docs(spark, rows)).collect()) == [2, 5, 6, 7]
    digest = hashlib.sha256((text + " more").encode()).hexdigest()
    assert digest in {hashlib.sha256((r.text or "").encode()).hexdigest() for r in one_of_each_group(_docs(spark, rows)).collect()}


def test_one_of_near_copies_without_ids_stays(spark):
    text = " ".join(f"w{n}" for n in range(60))
    rows = [(None, text), (None, text + " x"), (None, text + " y"), (None, "other words here"), (None, None), (None, ""),
            (4, "a b c"), (4, "A b c"), (None, "a B c")]
    kept = one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(len(r.text or "") for r in kept) == sorted([0, 0, 5, 16, next(len(r.text) for r in kept if (r.text or "").startswith("w0"))])
