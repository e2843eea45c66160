"""Mixing sources to target shares of words.

Every source gets a target number of words.  A target above the source's size
means whole passes over it (epochs) first; the part of a pass that is left is
filled with documents drawn by exponential keys: ``-ln(u) / quality``, smallest
first, so a document of twice the quality is drawn twice as readily.

The draw needs running totals in key order.  They are built in two steps, per
slice of the key range and then within the slice, so that no task has to sort
a whole source.  Slices widen with the key, which keeps them small at any level
of quality.

Defined results: documents without text have size 0 and are never taken; a null
source is a source of its own, after all others; ties of keys go by document id;
quality below 0.001, null or NaN counts as 0.001; an empty table gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkledger.llm.storage import stored
from linkledger.sources.tables import table_path

SLICES_PER_E = 256  # slices of the key range between any key and 2.718 times that key


def word_count(text: str) -> Column:
    """Words of a text column: runs of characters other than ASCII white space."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def text_quality(text: str) -> Column:
    """Share of characters that belong to prose, squared: symbol runs and tables weigh less."""
    odd = F.length(F.regexp_replace(F.col(text), r"[\p{L}\p{N}\s.,]+", ""))
    return F.pow(1 - odd / F.greatest(F.length(text), F.lit(1)), F.lit(2))


def source_targets(sizes: DataFrame, share: float, weights: tuple[float, ...], max_epochs: float) -> DataFrame:
    """``source``, ``source_size``, ``target``: ``share`` times all words, split by weight.

    Weights repeat over the sources in order.  A target stops at ``max_epochs``
    times the source's size; the excess goes to the others by weight, until none
    is above.  Sorted by the level at which each source fills up, that common
    level per unit of weight has a closed form, so no repetition is needed.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "_weight", F.element_at(cycle, ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int")))
    cap = F.col("source_size") * float(max_epochs)
    filled = Window.orderBy(cap / F.col("_weight"), F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    onwards = filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * share - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum(
        "_weight").over(onwards)
    return sources.withColumn("_level", level).select(
        "source", "source_size", F.least(cap, F.col("_weight") * F.max("_level").over(everything)).alias("target"))


def mix_sources(docs: DataFrame, share: float = 1.5, weights: tuple[float, ...] = (5, 2, 1), max_epochs: float = 2,
                quality: Column | None = None, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """One row per document: id, ``size``, ``source_size``, ``target`` and ``taken``, all in words.

    ``taken / size`` is how often the mix repeats the document.  A source's taken
    words differ from its target by at most half the size of one document.
    """
    u = (F.abs(F.xxhash64(F.lit(seed), id_col, text_col) % F.lit(1 << 52)) + 1) / float((1 << 52) + 1)
    good = F.greatest(F.coalesce(F.nanvl(quality if quality is not None else F.lit(1.0), F.lit(0.0)), F.lit(0.0)),
                      F.lit(0.001))
    drawn = stored(
        docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(text_col).alias("size"),
                    F.greatest(-F.ln(u) / good, F.lit(1e-300)).alias("key"))
        .withColumn("slice", F.floor(F.ln("key") * SLICES_PER_E)), "mix-keys")
    targets = source_targets(drawn, share, weights, max_epochs)
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = drawn.groupBy("source", "slice").agg(F.sum("size").alias("_words")).withColumn(
        "_before", F.coalesce(F.sum("_words").over(earlier), F.lit(0)))
    plan = slices.join(targets, slices["source"].eqNullSafe(targets["source"])).select(
        slices["source"].alias("_source"), F.col("slice").alias("_slice"), "_before", "source_size", "target")
    within = Window.partitionBy("source", "slice").orderBy("key", "id").rowsBetween(Window.unboundedPreceding, -1)
    placed = drawn.withColumn("_ahead", F.coalesce(F.sum("size").over(within), F.lit(0))).join(
        plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("slice") == F.col("_slice")))
    epochs = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    left = F.col("target") - epochs * F.col("source_size")
    drawn_in_part = F.col("_before") + F.col("_ahead") + F.col("size") / 2 <= left
    return placed.select(F.col("id").alias(id_col), "size", "source_size", "target",
                         (F.col("size") * (epochs + drawn_in_part.cast("long"))).alias("taken"))


def source_mix_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents mixed to 150% of their words, sources weighing 5, 2, 1 in turn, none beyond two epochs."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    return mix_sources(docs, quality=text_quality("text"))
