"""Drawing the documents of a corpus that are most like a target collection.

Words and runs of words are counted in hash buckets, once over the corpus and once
over the target.  A bucket that is more common in the target speaks for a document,
one that is rarer against it; a document's weight is the sum over its features.
Gumbel noise on the weights makes the highest scores a random draw without
replacement in proportion to the exponentials of the weights.

The draw needs the score at which to cut.  It is found by bisection: each job counts the
stored scores on either side of points between two bounds and narrows these down, and the
ids of documents tied at the cut are searched in the same way.  Only the drawn rows are then
sorted, in ranges, to be ranked.

Defined results: null and empty texts have no features and weigh 0; a null id counts as
empty in the noise and comes last among ties; repeated rows are documents of their own,
score alike and take consecutive ranks; columns named like the added ones are replaced,
all others stay; an empty table gives an empty table, an empty target makes common buckets
weigh less.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkledger.llm.rows import pack, unpack
from linkledger.llm.storage import limit_batches, stored
from linkledger.sources.tables import table_path

BUCKETS = 10_000
CELLS = 1024  # so that one job halves the interval ten times
SEGMENT = 1 << 20
# Lower-cases A-Z; any other ASCII character than a letter or digit separates words.
_PLAIN = bytes(code if code > 127 or chr(code).isalnum() else 32 for code in bytes(range(256)).lower())


def feature_buckets(text: str | None, buckets: int = BUCKETS) -> Iterator[tuple[int, np.ndarray]]:
    """The number of words and the buckets of all runs of one to three words, for each segment of a text."""
    data, start = (text or "").encode().translate(_PLAIN), 0
    last_one: list[int] = []
    last_two: list[int] = []
    while start < len(data):
        end = data.find(b" ", start + SEGMENT)
        end = len(data) if end < 0 else end
        words = data[start:end].split()
        start = end
        if words:
            # A run's checksum goes on from that of the words before, which may end the segment before.
            spaced = [b" " + word for word in words]
            ones = [*last_one, *map(crc32, words)]
            twos = [*last_two, *map(crc32, spaced[1 - len(last_one):], ones)]
            threes = map(crc32, spaced[2 - len(last_one) - len(last_two):], twos)
            runs = [*ones[len(last_one):], *twos[len(last_two):], *threes]
            last_one, last_two = ones[-1:], twos[-1:]
            yield len(words), np.array(runs, np.int64) % buckets


def bucket_counts(docs: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                for _, found in feature_buckets(text, buckets):
                    total += np.bincount(found, minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen.astype(np.int32)), pa.array(total[seen])], ["bucket", "features"])

    counts = np.zeros(buckets, np.int64)
    # At most ``buckets`` rows, whatever the corpus.
    for row in docs.select(text_col).mapInArrow(count, "bucket int, features long").groupBy("bucket").agg(
            F.sum("features").alias("features")).collect():
        counts[row.bucket] = row.features
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the corpus, smoothed by one."""
    s, t = corpus.astype(float), target.astype(float)
    ratio = (t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(text: str, gains: np.ndarray) -> Column:
    """For a text column: ``n_words``, ``n_features`` and their ``weight``."""
    @F.arrow_udf("n_words long, n_features long, weight long")
    def add_up(texts: pa.Array) -> pa.Array:
        out = np.zeros((3, len(texts)), np.int64)
        for row, text in enumerate(texts.to_pylist()):
            for words, found in feature_buckets(text, len(gains)):
                out[:, row] += words, len(found), gains[found].sum()
        return pa.StructArray.from_arrays([pa.array(column) for column in out], ["n_words", "n_features", "weight"])

    return add_up(text)


def with_weights(docs: DataFrame, gains: np.ndarray, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``n_features`` and ``weight``."""
    limit_batches(docs.sparkSession)
    measured = pack(docs, text_col).withColumn("_measured", weigh(text_col, gains))
    return unpack(measured.select("*", "_measured.*"), docs.columns, "n_words", "n_features", "weight")


def gumbel_noise(id_col: str, seed: int) -> Column:
    """Noise in thousandths that depends on the seed and the document's id alone."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(key.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.ln(-F.ln((draw + 0.5) / 4294967296.0)))


def smallest(frame: DataFrame, column: str, wanted: int) -> tuple[int, int]:
    """The value of rank ``wanted`` (from 1) in a column of whole numbers, and how many rows lie below it."""
    low, high = frame.agg(F.min(column), F.max(column)).first()
    below = 0
    while low < high:
        width = (high - low) // CELLS + 1
        # Decimals, since two 64-bit numbers may lie further apart than one can tell.
        cell = F.call_function("div", F.col(column).cast("decimal(20,0)") - F.lit(Decimal(low)), F.lit(Decimal(width)))
        counts = dict(frame.where(F.col(column).between(low, high)).groupBy(cell).count().collect())
        for step in sorted(counts):
            if below + counts[step] >= wanted:
                low, high = low + step * width, min(high, low + step * width + width - 1)
                break
            below += counts[step]
    return low, below


def draw(weighted: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42, id_col: str = "doc_id") -> DataFrame:
    """Add ``score`` and ``rank`` to rows with ``n_words`` and ``weight``; rows that are not drawn have no rank.

    Drawn are ``percent`` of the rows with at least ``min_words`` words, rounded
    down: those of the highest scores, ties going to the smaller id, a whole number.
    """
    own = (id_col, "n_words", "weight")
    columns = [name for name in weighted.columns if name not in ("score", "rank")]
    scored = stored(pack(weighted.select(*columns), *own).withColumns({
        "score": F.col("weight") + gumbel_noise(id_col, seed), "_row": F.monotonically_increasing_id()}), "scores")
    # Ascending keys: the highest score first, then the smallest id.
    scored = scored.withColumns({"_key": -F.col("score"), "_tie": F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1))})
    able = scored.where(F.col("n_words") >= min_words)
    wanted = able.count() * percent // 100
    if not wanted:
        return unpack(scored.withColumn("rank", F.lit(None).cast("long")), columns, "score", "rank")
    key, above = smallest(able, "_key", wanted)
    tie, _ = smallest(able.where(F.col("_key") == key), "_tie", wanted - above)
    chosen = (F.col("n_words") >= min_words) & ((F.col("_key") < key) | (F.col("_key") == key) & (F.col("_tie") <= tie))
    order = ["_key", "_tie", "_row"]
    ranges = stored(scored.where(chosen).repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "drawn")
    # One row per range, so at most as many as there are shuffle partitions.
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    rank = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) + F.col("_before")
    # Equal rows at the cut were all let through; those beyond the wanted number lose their rank here.
    ranked = ranges.join(F.broadcast(before), "_range").withColumn("rank", F.when(rank <= wanted, rank))
    rest = scored.where(~F.coalesce(chosen, F.lit(False))).withColumn("rank", F.lit(None).cast("long"))
    return unpack(ranked, columns, "score", "rank").unionByName(unpack(rest, columns, "score", "rank"))


def benchmark_like_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Five percent of the documents, drawn to resemble the benchmark texts; every document's score."""
    docs = spark.read.parquet(table_path(sf_dir, "documents")).select("doc_id", "text")
    limit_batches(spark)
    gains = bucket_gains(bucket_counts(docs), bucket_counts(spark.read.parquet(table_path(sf_dir, "benchmark"))))
    return draw(with_weights(docs, gains).drop("text")).select("doc_id", "n_features", "weight", "score", "rank", "n_words")
