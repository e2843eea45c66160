"""The pipeline's stages on small tables with odd rows; all texts are made up."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the operators use for columns of their own.
CLASHING = ["n_lines", "n_dropped", "_toxicity", "size", "taken", "target", "line", "node", "id", "key", "near", "_id", "_copy"]
ITEM = "Which of these seven ancient bridges was rebuilt in stone after the great flood of the northern valley?"
INSULT = "snorkface"
WORDS = """river stone garden window letter summer bridge silver morning market engine paper winter harbour candle forest
village doctor basket travel number answer picture yellow thunder kitchen teacher island pocket feather castle button""".split()


def _prose(seed, count=60):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(count))


def _rows():
    rows = [(n, _prose(n) + (f" {INSULT} {INSULT}" if n % 5 == 0 else ""), "en", "abc"[n % 3]) for n in range(1, 200)]
    rows += [(300 + n, f"{_prose(300 + n)}\nAll rights reserved here", None, "a") for n in range(12)]
    rows += [(400, _prose(1), "en", None), (401, _prose(2) + " more", "en", "b"), (402, f"{_prose(402)} {ITEM} {_prose(403)}", "en", "c"),
             (403, None, None, None), (404, "", "en", "a"), (None, _prose(405), None, "b"), (406, _prose(406, 60_000), "en", "c"),
             (407, _prose(407), "en", "a"), (407, _prose(407), "en", "a"), (408, " \n\t\n", "en", "z")]
    return [(i, t, lang, source, None if t is None else len(t)) for i, t, lang, source in rows]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(_rows(), SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(n, 1, int(n % 5 == 0)) for n in range(1, 200)] + [(300, None, None), (9999, 1, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_keep_clean_rows_and_foreign_columns(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for n, name in enumerate(CLASHING):
        docs = docs.selectExpr("*", f"'{n}' AS `{name}`")
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, tables)
        assert kept.columns[:len(docs.columns)] == docs.columns, name
        rows = kept.collect()
        assert all(row[c] == str(n) for row in rows for n, c in enumerate(CLASHING)), name
        left[name] = sorted((row.doc_id for row in rows), key=str)
        assert stage(spark, docs.limit(0), tables).count() == 0, name
    everything = sorted((row[0] for row in _rows()), key=str)

    def gone(name):
        rest = list(everything)
        for doc_id in left[name]:
            rest.remove(doc_id)
        return rest

    assert gone("toxicity") == sorted(range(5, 200, 5), key=str)
    assert gone("line_dedup") == []
    assert gone("near_duplicates") == [400, 401, 407]
    assert gone("decontamination") == [402]
    assert not {403, 404, 408} & set(left["source_mix"])
    assert len(left["source_mix"]) > len(everything) / 2


def test_all_stages_in_turn(spark, tables):
    kept = corpus_pipeline.run(spark, tables)
    rows = kept.collect()
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars", "copies"]
    assert rows and all(row.copies >= 1 and row.n_chars == len(row.text) for row in rows)
    assert not any(INSULT in row.text or ITEM in row.text for row in rows)
    assert [row.doc_id for row in rows if "rights reserved" in row.text] == [300]


def test_a_text_with_many_copies_stays_once(spark, tables, tmp_path):
    text = f"{_prose(500)}\n{_prose(501)}"
    copies = spark.createDataFrame([(n, text, "en", "a", len(text)) for n in range(500, 515)], SCHEMA)
    spark.read.parquet(f"{tables}/documents.parquet").union(copies).write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    assert [row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).where(f"n_chars = {len(text)}").collect()
            if row.text == text] == [500]
