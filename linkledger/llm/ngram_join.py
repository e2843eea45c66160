"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

1. Documents with equal n-gram sets form a class; one stands for all.
2. Min-hash keys bring classes together that may be similar.  Their number
   follows from the threshold such that a pair at the threshold shares no key
   with a probability below 1e-11.  Classes tied by keys form neighbourhoods.
3. Within a neighbourhood the join is exact.  N-grams are hashed into groups; the
   counts per group make a point.  Two sets cannot share more than the sum of
   the smaller counts, and the points lie in an R-tree whose boxes bound that
   sum for all points below them.  Pairs that pass are compared in full.
4. Links become connected components.

Neighbourhoods are packed into tasks of bounded size.  One that is too large for
a task is cut into tiles by set size, and pairs of tiles of comparable size make
a task each.

Defined results: documents without words have no n-grams and no links; a document
shorter than n words has one n-gram, all its words; repeated rows are linked (they
share their set); a null id is never a component's id unless all its ids are null;
an empty table gives an empty table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkledger.llm.components import connected_components
from linkledger.llm.hashing import Block, Runs, blocks, mix
from linkledger.llm.rows import KEYS, pack, unpack, with_row_keys
from linkledger.llm.storage import limit_batches, stored
from linkledger.sources.tables import table_path

ROWS_PER_KEY = 5
MISS = 1e-11
GROUPS = 64
LEAF = 32
TASK_NGRAMS = 1_500_000
TEXT_BITS = 12
GROUP = "_group"


def ngram_sets(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-gram hashes (52 bits) of each text of a block, sorted, and where each text's begin."""
    runs, count = Runs(block.hashes), np.diff(block.first)
    starts, text = block.windows(size)
    short = np.flatnonzero((count > 0) & (count < size))
    starts = np.concatenate((starts, block.first[short]))
    ends = np.concatenate((starts[:len(text)] + size, block.first[short + 1]))
    text = np.concatenate((text, short)).astype(np.uint64)
    values = (text << np.uint64(64 - TEXT_BITS)) | (runs.spans(starts, ends) >> np.uint64(TEXT_BITS))
    values.sort()
    values = values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values
    first = np.searchsorted(values >> np.uint64(64 - TEXT_BITS), np.arange(len(count) + 1, dtype=np.uint64))
    return values & np.uint64((1 << (64 - TEXT_BITS)) - 1), first


def key_count(percent: int) -> int:
    """Keys that a pair at the threshold needs to miss all of them with a probability below ``MISS``."""
    return math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** ROWS_PER_KEY))


def _least_by_bin(values: np.ndarray, first: np.ndarray, bins: int) -> np.ndarray:
    """One-permutation min-hashes: the hash range is cut into bins, and each set gives its least value per bin.

    An empty bin borrows from another, looked for in an order that depends on the
    bin only, so that similar sets borrow alike.
    """
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    place = text * bins + ((values >> np.uint64(20)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    new = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
    least = np.zeros((len(first) - 1) * bins, np.uint64)
    full = np.zeros(len(least), bool)
    least[place[new]], full[place[new]] = mix(values[new]), True
    empty, turn = np.flatnonzero(~full), 0
    while len(empty):
        turn += 1
        bin_no = empty % bins
        other = empty - bin_no + (mix((bin_no + turn * bins).astype(np.uint64)) % np.uint64(bins)).astype(np.int64)
        found = full[other]
        least[empty[found]] = mix(least[other[found]] + np.uint64(1))
        empty = empty[~found]
    return least.reshape(-1, bins)


def _signatures(texts: pa.Array, size: int, keys: int) -> tuple[np.ndarray, ...]:
    """Per text: set size, two hashes of the whole set, and the min-hash keys."""
    counts = np.zeros(len(texts), np.int64)
    whole = np.zeros((2, len(texts)), np.uint64)
    bands = np.zeros((len(texts), keys), np.uint64)
    for row, block in blocks(texts, lower=True):
        values, first = ngram_sets(block, size)
        count = np.diff(first)
        counts[row:row + len(count)] = count
        full = np.flatnonzero(count)
        if not len(full):
            continue
        at, spread = first[full], mix(values)
        whole[0, row + full] = np.add.reduceat(spread, at)
        whole[1, row + full] = np.add.reduceat(mix(spread + np.uint64(1)), at)
        least = _least_by_bin(values, np.append(at, first[-1]), keys * ROWS_PER_KEY).reshape(len(full), keys, ROWS_PER_KEY)
        band = np.broadcast_to(np.arange(keys, dtype=np.uint64), (len(full), keys))
        for turn in range(ROWS_PER_KEY):
            band = mix(band ^ least[:, :, turn])
        bands[row + full] = band
    return counts, whole[0], whole[1], bands


class _Tree:
    """Points (counts per group) in boxes of ``LEAF`` points, packed by size and then by their widest groups."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.order = np.arange(len(points))
        self._pack(points, sizes, 0, len(points))
        at = np.arange(0, len(points), LEAF)
        self.points, self.sizes = points[self.order], sizes[self.order]
        self.tops = np.maximum.reduceat(self.points, at)
        self.least, self.most = np.minimum.reduceat(self.sizes, at), np.maximum.reduceat(self.sizes, at)

    def _pack(self, points: np.ndarray, sizes: np.ndarray, start: int, end: int) -> None:
        if end - start <= LEAF:
            return
        own = self.order[start:end]
        spread = np.ptp(sizes[own]), np.ptp(points[own], axis=0)
        by = sizes[own] if spread[0] > 4 * spread[1].max() else points[own, int(spread[1].argmax())]
        self.order[start:end] = own[np.argsort(by, kind="stable")]
        middle = start + (end - start) // (2 * LEAF) * LEAF
        if middle == start:
            middle += LEAF
        self._pack(points, sizes, start, middle)
        self._pack(points, sizes, middle, end)

    def near(self, point: np.ndarray, size: int, percent: int) -> np.ndarray:
        """Points whose sets may reach the threshold with a set of this size and these counts."""
        def possible(shared: np.ndarray, other: np.ndarray) -> np.ndarray:
            return (100 + percent) * shared >= percent * (size + other)

        boxes = possible(np.minimum(self.tops, point).sum(axis=1), self.least)
        boxes &= (100 * self.most >= percent * size) & (percent * self.least <= 100 * size)
        at = (np.flatnonzero(boxes)[:, None] * LEAF + np.arange(LEAF)).ravel()
        at = at[at < len(self.order)]
        at = at[possible(np.minimum(self.points[at], point).sum(axis=1), self.sizes[at])]
        return self.order[at]


def links(values: np.ndarray, first: np.ndarray, percent: int) -> np.ndarray:
    """Each linked set with the first one of its component: ``values[first[i]:first[i + 1]]`` is set i.

    Two sets link when their intersection is at least ``percent`` of their union.
    """
    sizes = np.diff(first)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    group = (values >> np.uint64(8)) % np.uint64(GROUPS)
    points = np.bincount(owner * GROUPS + group.astype(np.int64), minlength=len(sizes) * GROUPS).reshape(-1, GROUPS)
    points = points.astype(np.int32)
    tree = _Tree(points, sizes)
    names, dense = np.unique(values, return_inverse=True)
    marked = np.zeros(len(names), np.int64)
    label = np.arange(len(sizes))
    for one in range(len(sizes)):
        others = tree.near(points[one], sizes[one], percent)
        others = others[(others > one) & (label[others] != label[one])]
        if not len(others):
            continue
        own = dense[first[one]:first[one + 1]]
        marked[own] = 1
        length = sizes[others]
        start = np.cumsum(length) - length
        at = np.arange(length.sum()) - np.repeat(start - first[others], length)
        shared = np.add.reduceat(marked[dense[at]], start)
        marked[own] = 0
        for other in others[100 * shared >= percent * (sizes[one] + length - shared)]:
            joined = sorted((label[one], label[other]))
            label[label == joined[1]] = joined[0]
    linked = np.flatnonzero(label != np.arange(len(sizes)))
    return np.column_stack((linked, label[linked]))


def _tasks(members: DataFrame, percent: int) -> DataFrame:
    """Members of neighbourhoods (``node``, ``near``, ``n``) with the tasks that compare them.

    ``part`` keeps neighbourhoods of one task apart.
    """
    total = members.agg(F.coalesce(F.sum("n"), F.lit(0))).scalar()
    sizes = stored(members.groupBy(F.col("near").alias("_near")).agg(F.sum("n").alias("_weight")), "neighbourhoods")
    placed = members.join(sizes, F.col("near") == F.col("_near"))
    small = placed.where(F.col("_weight") <= TASK_NGRAMS).withColumn(
        "task", F.struct(F.lit(0).cast("long").alias("near"),
                         F.pmod(F.xxhash64("near"), (F.ceil(total / F.lit(TASK_NGRAMS)) + 1).cast("long")).alias("a"),
                         F.lit(0).cast("long").alias("b")))
    level = F.floor(F.ln("n") / -math.log(percent / 100)).cast("long")
    large = placed.where(F.col("_weight") > TASK_NGRAMS).withColumn("_level", level)
    tiles = stored(large.groupBy(F.col("near").alias("_in"), F.col("_level").alias("_at")).agg(
        F.ceil(2 * F.sum("n") / TASK_NGRAMS).alias("_tiles")), "tiles")
    width = F.lit(1 << 20)
    mine = large.join(tiles, (F.col("near") == F.col("_in")) & (F.col("_level") == F.col("_at"))).withColumn(
        "_tile", F.col("_level") * width + F.pmod(F.xxhash64("node"), F.col("_tiles"))).drop("_in", "_at", "_tiles")
    near_tiles = tiles.withColumn("_no", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_tiles") - 1))).withColumn(
        "_to", F.explode(F.array(F.col("_at") - 1, F.col("_at"), F.col("_at") + 1))).select(
        "_in", "_to", (F.col("_at") * width + F.col("_no")).alias("_other"))
    paired = mine.join(near_tiles, (F.col("near") == F.col("_in")) & (F.col("_level") == F.col("_to"))).withColumn(
        "task", F.struct("near", F.least("_tile", "_other").alias("a"), F.greatest("_tile", "_other").alias("b")))
    return small.select("task", *members.columns).unionByName(paired.select("task", *members.columns))


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Per document: id, row keys, a number of its group, ``n_shingles`` and ``component_id``, the smallest id reachable by links."""
    limit_batches(docs.sparkSession)
    keys = key_count(percent)
    keyed = with_row_keys(docs.select(id_col, text_col), id_col, text_col)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count, one, two, bands = _signatures(batch.column(1), size, keys)
            offsets = pa.array(np.arange(len(count) + 1, dtype=np.int32) * keys)
            yield pa.record_batch(
                [batch.column(0), batch.column(2), batch.column(3), pa.array(count), pa.array(one.view(np.int64)),
                 pa.array(two.view(np.int64)), pa.ListArray.from_arrays(offsets, pa.array(bands.view(np.int64).ravel()))],
                ["id", *KEYS, "n", "node", "check", "bands"])

    id_type = dict(docs.dtypes)[id_col]
    signed = stored(keyed.mapInArrow(
        sign, f"id {id_type}, {KEYS[0]} long, {KEYS[1]} int, n long, node long, check long, bands array<long>"), "ngram-signatures")
    classes = stored(
        signed.where("n > 0").groupBy("node", "check").agg(
            F.min("id").alias("id"), F.min(F.struct(*KEYS)).alias("key"), F.first("n").alias("n"),
            F.first("bands").alias("bands")).select("node", "id", "key.*", "n", "bands"), "ngram-classes")
    banded = classes.select("node", F.explode("bands").alias("band"))
    hubs = stored(banded.groupBy("band").agg(F.min("node").alias("hub"), F.count(F.lit(1)).alias("_n"))
                  .where("_n > 1").drop("_n"), "ngram-hubs")
    near = stored(connected_components(banded.join(hubs, "band").select(F.col("node").alias("a"), F.col("hub").alias("b"))),
                  "ngram-neighbourhoods")
    members = stored(classes.select("node", *KEYS, "n").join(near, "node").withColumnRenamed("root", "near"), "ngram-members")
    texts = keyed.select(*KEYS, text_col).join(_tasks(members, percent), list(KEYS)).select(
        "task", "near", "node", F.col(text_col).alias("text"))

    def compare(table: pa.Table) -> pa.Table:
        nodes, at = np.unique(table["node"].to_numpy(), return_index=True)
        at = at[np.lexsort((nodes, table["near"].to_numpy()[at]))]
        table = table.take(pa.array(at)).combine_chunks()
        nodes, near = table["node"].to_numpy(), table["near"].to_numpy()
        values, first = [], [np.zeros(1, np.int64)]
        for _, block in blocks(table["text"].chunk(0), lower=True):
            own, begin = ngram_sets(block, size)
            values.append(own)
            first.append(begin[1:] + first[-1][-1])
        values, first = np.concatenate(values), np.concatenate(first)
        edges = np.flatnonzero(np.concatenate(([True], near[1:] != near[:-1], [True])))
        found = [np.zeros((0, 2), np.int64)]
        for start, end in zip(edges, edges[1:], strict=False):
            begin = first[start:end + 1]
            found.append(start + links(values[begin[0]:begin[-1]], begin - begin[0], percent))
        a, b = np.concatenate(found).T
        return pa.table({"a": nodes[a], "b": nodes[b]})

    verified = connected_components(texts.groupBy("task").applyInArrow(compare, "a long, b long"))
    named = classes.select("node", "id").join(verified, "node", "left").select(
        "node", "id", F.coalesce("root", "node").alias("root"))
    least = named.groupBy("root").agg(F.min("id").alias("component_id"))
    groups = stored(named.join(least, "root").select("node", F.col("root").alias(GROUP), "component_id"), "ngram-groups")
    alone = F.when(F.col("n") == 0, F.col("id")).otherwise(F.col("component_id"))
    return signed.select("id", *KEYS, "n", "node").join(groups, "node", "left").select(
        F.col("id").alias(id_col), *KEYS, GROUP, F.col("n").alias("n_shingles"), alone.alias("component_id"))


def one_of_each_group(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """The documents without near duplicates: of each group, the one with the smallest id stays.

    Where that id is repeated or all are missing, the row's hash decides.  Documents
    without words are all kept.  Of repeated rows one stays.
    """
    groups = near_duplicate_groups(docs, size, percent, id_col, text_col)
    first = F.min(F.struct(F.col(id_col).isNull(), id_col, *KEYS)).alias("first")
    stays = groups.where("n_shingles > 0").groupBy(GROUP).agg(first).select(
        *[F.col("first")[key].alias(key) for key in KEYS], F.lit(True).alias("_stays"))
    found = with_row_keys(pack(docs, id_col, text_col), id_col, text_col).join(stays, list(KEYS), "left")
    repeated = Window.partitionBy(id_col, *KEYS).orderBy(F.lit(0))
    wordless = F.coalesce(F.trim(F.translate(text_col, "\t\n\x0b\x0c\r", "     ")), F.lit("")) == ""
    left = found.where(F.col("_stays") | wordless).withColumn("_copy", F.row_number().over(repeated))
    return unpack(left.where((F.col("_copy") == 1) | wordless), docs.columns)


def near_duplicates_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose sets of 4-word n-grams agree to 85% or more."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    return near_duplicate_groups(docs, size=4, percent=85).drop(*KEYS, GROUP)
