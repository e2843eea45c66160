"""Archives, search, scoring, counting, extraction, mixing and decontamination; all texts are made up."""

import base64
import gzip
import io
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from linkledger.llm import decontaminate, encoding, hamming_search, html_text, mixing, token_counts, toxicity, warc


def test_archives_round_trip(spark, tmp_path):
    big = "<p>ü</p>" * 40
    rows = [(3, "http://a/ b", big), (1, None, big), (2, "http://c", "short"), (4, "http://d", "short"), (5, "http://e", None),
            (6, "http://f", "x" * 3_000_000), (None, "http://g", big)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives = warc.write_archives(pages, str(tmp_path / "warc"), archive_bytes=500)
    got = {r.record_id: r for r in warc.read_archives(archives).collect()}
    assert len(got) == 7 and not any(r.problem for r in got.values())
    assert got["urn:page:1"].record_type == "response" and bytes(got["urn:page:1"].payload).decode() == big
    assert got["urn:page:3"].refers_to == got["urn:page:"].refers_to == "urn:page:1"
    assert got["urn:page:3"].payload_bytes == len(big.encode()) and got["urn:page:5"].payload_bytes == 0
    assert got["urn:page:4"].record_type == "response" and got["urn:page:6"].payload_bytes == 3_000_000
    empty = warc.write_archives(pages.limit(0), str(tmp_path / "none"))
    assert warc.read_archives(empty).count() == 0


def test_broken_records_are_reported():
    good = warc.record("response", "urn:page:1", "http://a", "2025-01-01T00:00:00Z", b"body", "0" * 64)
    assert next(warc.read_records(io.BytesIO(good)))["problem"] == "the payload does not match its digest"
    plain = gzip.decompress(good).replace(b"body\r\n\r\n", b"bo")
    records = list(warc.read_records(io.BytesIO(gzip.compress(plain) + good)))
    assert records[0]["problem"] == "the block is shorter than Content-Length" and records[1]["payload"] == b"body"
    assert "ends within" in list(warc.read_records(io.BytesIO(good[:-20])))[-1]["problem"]


def test_nearest_codes_match_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = [[float(x) for x in v] for v in draw.normal(size=(150, 24))]
    vectors += [vectors[0]] * 30 + [[float("nan")] * 24, [1.0]]
    rows = [(i, v) for i, v in enumerate(vectors)] + [(900, None)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = hamming_search.nearest_vectors(frame, F.col("vec_id") % 20 == 0, k=7)
    bits = np.array([[x > 0 for x in v] + [False] * (24 - len(v)) for v in vectors])
    want = set()
    for query in range(0, len(vectors), 20):
        far = (bits != bits[query]).sum(axis=1)
        want |= {(query, rank, int(i), int(far[i])) for rank, i in enumerate(np.lexsort((np.arange(len(far)), far))[:7], 1)}
    assert {tuple(r) for r in got.collect()} == want
    assert hamming_search.nearest_vectors(frame.limit(0), F.lit(True)).count() == 0


def test_disguised_words_are_restored_and_scored(spark):
    # invented insults stand for toxic words
    draw, plain = random.Random(2), ["river", "stone", "garden", "window", "letter", "summer", "bridge", "silver"]
    bad = ["grumblit", "snorkface"]
    rows = []
    for n in range(240):
        words = [draw.choice(plain) for _ in range(30)]
        if n % 4 == 0:
            words[draw.randrange(30)] = draw.choice(bad)
        rows.append((" ".join(words), int(n % 4 == 0)))
    labelled = spark.createDataFrame(rows, "text string, toxic int")
    model = toxicity.fit(labelled, labelled)
    assert toxicity.restore("grumbl1t", model.letters) == "grumblit"
    assert toxicity.restore("snorkf4c3", model.letters) == "snorkface"
    assert toxicity.restore("rrrriver", model.letters) == "river"
    for text in ("a snorkface here", "a sn0rkfac3 here", "a s n o r k f a c e here", "a snorkfaaaace here", "a ssnorkface here"):
        assert model.probability(text) > 0.5, text
    filler = ["river", "stone", "garden", "window"] * 10
    for text in (" ".join("".join([*filler, "snorkface"])), "s" * 150 + "norkface", ".".join([*filler, "sn0rkface"])):
        assert model.probability(text) > 0.5, text
    for text in (None, "", "river stone", "call 555 1234 at 10:30", "x" * 200_000):
        assert model.probability(text) < 0.3
    assert toxicity.fit(labelled, labelled.limit(0)).probability("grumblit") < 0.3


def test_section_tokens_add_up_to_whole_documents(spark):
    ranks = encoding.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    plain = tiktoken.Encoding("plain", pat_str=encoding.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    texts = [None, "", "one\ntwo words\n\nöß 漢字\n", "a  \n\n  b", "<|endoftext|>\n", "long " * 40_000,
             *("a" + space * 12_000 + after for space in " \n\u3000" for after in ("", "b", ".", "\n b"))]
    for rule in token_counts.RULES:
        got = spark.createDataFrame([(t,) for t in texts], "text string").select(token_counts.section_tokens("text", ranks, rule=rule))
        for text, (counts,) in zip(texts, got.collect(), strict=True):
            assert len(counts) == (text or "").count("\n") + 1
            assert sum(counts) == len(plain.encode_ordinary(text or ""))
    assert list(token_counts.tokens_by_section(np.array([2, 5, 6]), np.array([0, 4]), "start")) == [2, 1]
    assert list(token_counts.tokens_by_section(np.array([2, 5, 6]), np.array([0, 4]), "end")) == [1, 2]
    for space in " \n":
        longest = encoding.encoder(ranks).ids(f"a{space * 1_000_000}b")
        assert encoding.encoder(ranks).lengths[longest].sum() == 1_000_002
    with pytest.raises(ValueError):
        token_counts.section_tokens("text", ranks, rule="most")


def test_main_text_leaves_out_templates(spark):
    page = lambda n: (f"<html><head><title>T</title></head><body><nav><a>Home</a></nav><div class='box'>Read our {['daily', 'weekly'][n % 2]}"
                      f" letter</div><div class='cookie-notice'>ok?</div><article><h1>Title {n}</h1><p>Fish &amp; chips<br>no.\n {n}"
                      f"<p>{'more ' * (n % 5)}<script>x('</p>')</script><form>f</form></article><div id=comments>nice</div></body>")
    rows = [(n, f"https://Host.example/{n}", page(n)) for n in range(60)]
    rows += [(100, None, "<p>a<p>b &lt; c"), (101, "x", None), (102, "http://h", "plain <b>te</b>xt < 3 <p"), (103, "http://h", "")]
    got = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    for n in range(60):
        assert got[n] == " ".join(f"Title {n} Fish & chips no. {n} {'more ' * (n % 5)}".split())
    assert got[100] == "a b < c" and got[101] == got[103] == "" and got[102] == "plain text < 3"


def test_class_words_do_not_cut_an_article(spark):
    html = ("<h2 class='section-header'>Law</h2><p class='notice-period'>A month.</p><div class='comment-on-law'>Why?</div>"
            "<math><mi>x</mi></math><div class='comments-list'>nice</div><div class='social share'>Tell</div><p class=ad>Buy</p>")
    rows = [(1, "http://a", f"<article>{html}</article>"), (2, "http://b", f"<main><section>{html}</section></main>")]
    got = html_text.main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert [r.text for r in got] == ["Law A month. Why? x"] * 2


def test_copied_pages_keep_their_text(spark):
    rows, want = [], {}
    for tag in ("article", "div"):
        for copies in (3, 600):
            for n in range(copies):
                # a changing script does not make another page
                rows.append((len(rows), f"http://{tag}{copies}/{n}", f"<body><script>{n}</script><{tag}><p>Old tale</p></{tag}></body>"))
                want[len(rows) - 1] = "Old tale"
    for n in range(1000):
        text = "Old tale" if n % 3 == 0 else f"Tale {n}"
        rows.append((len(rows), f"http://mixed/{n}", f"<body><div>{text}</div></body>"))
        want[len(rows) - 1] = text
    got = html_text.main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == want


def test_mix_meets_targets(spark):
    draw = random.Random(4)
    rows = [(n, "w " * draw.randrange(1, 40), draw.choice(["a", "a", "a", "b", "c", None])) for n in range(3000)]
    rows += [(None, None, "a"), (1, "", "b"), (5, "w w", "z"), (5, "w w", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(docs, quality=F.lit(float("nan"))).join(
        docs.select(F.col("doc_id").alias("i"), "source").distinct(), F.col("doc_id").eqNullSafe(F.col("i")))
    out = mixing.mix_sources(docs).collect()
    assert len(out) == len(rows) and got.count() >= len(rows)
    total = sum(r.size for r in out)
    targets = {(r.source_size, r.target) for r in out}
    assert sum(t for _, t in targets) == pytest.approx(1.5 * total)
    assert all(t <= 2 * s + 1e-6 for s, t in targets) and all(r.taken <= 2 * r.size for r in out)
    for size, target in targets:
        assert abs(sum(r.taken for r in out if r.source_size == size) - target) <= 40
    assert sorted(map(str, out)) == sorted(map(str, mixing.mix_sources(docs.repartition(5)).collect()))
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_items_are_found_with_edits(spark):
    item = "The quick brown fox jumps over the lazy dog while seven wizards brew a strange violet potion tonight"
    edited = item.replace("brown", "brwon").replace("violet", "violt")
    docs = [(1, f"x {item.upper()} y"), (2, f"intro\n{edited}\nend"), (3, item[:60]), (4, None), (5, ""), (6, "z" * 500_000 + item)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, "short"), (9, None)], "item_id int, text string")
    got = {(r.doc_id, r.item_id): r.distance for r in decontaminate.find_items(frame, items).collect()}
    assert got == {(1, 7): 0, (2, 7): 3, (6, 7): 0}
    assert sorted(r.doc_id for r in decontaminate.without_items(frame, items).collect()) == [3, 4, 5]
    assert decontaminate.find_items(frame, items.limit(0)).count() == 0


def test_short_items_are_found_as_whole_words(spark):
    docs = spark.createDataFrame([(1, "Q: What is 7\nplus 5? A: 12"), (2, "what is 7 plus 55?"), (3, "unripe plums, ripe plum"), (4, "ripe plums")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, "What is 7 plus 5?"), (2, "ripe plum"), (3, " ")], "item_id int, text string")
    got = {(r.doc_id, r.item_id, r.distance, r.match_end) for r in decontaminate.find_items(docs, items).collect()}
    assert got == {(1, 1, 0, 20), (3, 2, 0, 23)}


def test_items_match_a_plain_search(spark):
    draw = random.Random(11)

    def edits(a: str, b: str) -> int:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            before, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
        return row[-1]

    def words(count: int) -> str:
        return " ".join("".join(draw.choice("abc") for _ in range(draw.randrange(1, 6))) for _ in range(count))

    def changed(text: str, count: int) -> str:
        for _ in range(count):
            at = draw.randrange(len(text))
            text = text[:at] + draw.choice(["", "a", "b ", text[at] * 2]) + text[at + 1:]
        return text

    items = [(n, words(draw.randrange(2, 12))) for n in range(12)] + [(50, None), (51, " "), (0, "a bc a")]
    docs = [(n, f"{words(3)}{draw.choice(' .x')}{changed(draw.choice(items[:12])[1], draw.randrange(4))}{draw.choice(' ,y')}{words(2)}")
            for n in range(100, 250)] + [(None, items[3][1]), (7, items[3][1]), (7, items[3][1]), (70, None), (71, "")]
    want = set()
    for doc_id, text in docs:
        text = decontaminate.normalised(text)
        cuts = [at for at in range(len(text) + 1) if decontaminate.between_words(text, at)]
        for item_id, item in items:
            item = decontaminate.normalised(item)
            budget = int(len(item) * 0.1)
            if item and any(abs(b - a - len(item)) <= budget and edits(item, text[a:b]) <= budget for a in cuts for b in cuts if a < b):
                want.add((doc_id, item_id))
    got = decontaminate.find_items(spark.createDataFrame(docs, "doc_id long, text string"),
                                   spark.createDataFrame(items, "item_id int, text string"), error_rate=0.1).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want and len(want) > 20


def test_pipeline_keeps_columns_and_drops_leaks(spark, sf01):
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    kept = corpus_pipeline.run(spark, sf01)
    assert kept.columns == [*docs.columns, "copies"] and 0 < kept.count() < docs.count()
    leaks = decontaminate.find_items(docs, spark.read.parquet(os.path.join(sf01, "benchmark.parquet"))).select("doc_id")
    assert leaks.count() > 0 and kept.join(leaks, "doc_id").count() == 0
