"""What each filter of a cleaning chain removes, in every order the filters can take.

The corpus is read once: every document becomes a mask of the filters it fails, and
documents are counted by part and mask.  With five filters a part has at most 32
such cells.  A walk through all subsets of filters, in Gray-code order, then switches
one filter on or off at a time.  Each cell keeps a counter of the active filters it
fails; when that leaves or reaches zero, the cell's documents leave or rejoin the
running survivors.  Any step of any order is the difference of two stored states.

Defined results: a null text is empty; a null part is the empty string; a document
without labels is neither good nor toxic, one with several labels is what any of them says;
a null id is neither smaller nor larger than another; an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkledger.sources.tables import table_path

MEASURES = ("docs", "good", "toxic")
STEP_SCHEMA = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
               "unique_fails long, good_lost long, toxic_lost long, shapley long")


def survivors(cells: np.ndarray) -> np.ndarray:
    """What is left under every subset of filters, from the amounts per mask of failed filters (first axis)."""
    masks, failed = np.arange(len(cells)), np.zeros(len(cells), np.int64)
    running, states, active = cells.sum(axis=0), np.zeros_like(cells), 0
    states[0] = running
    for step in range(1, len(cells)):
        toggled = step & -step
        active ^= toggled
        hit = masks & toggled > 0
        if active & toggled:
            running = running - cells[hit & (failed == 0)].sum(axis=0)
            failed[hit] += 1
        else:
            failed[hit] -= 1
            running = running + cells[hit & (failed == 0)].sum(axis=0)
        states[active] = running
    return states


def every_order(cells: np.ndarray, names: str) -> dict[str, list]:
    """Columns of one row per order of filters and step, for the cells of one part."""
    states, count = survivors(cells), len(names)
    everything = len(cells) - 1
    failing = [int(cells[np.arange(len(cells)) >> one & 1 == 1, 0].sum()) for one in range(count)]
    rows, shapley = [], [0] * count
    for order in permutations(range(count)):
        active = 0
        for step, one in enumerate(order, 1):
            before, after = states[active], states[active | 1 << one]
            lost = before - after
            shapley[one] += int(lost[0])
            unique = states[everything ^ 1 << one][0] - states[everything][0]
            rows.append(("".join(names[i] for i in order), step, one, after[0], lost[0], failing[one] - lost[0], unique, lost[1], lost[2]))
            active |= 1 << one
    order, step, one, *amounts = zip(*rows, strict=True)
    return {"filter_order": order, "step": step, **dict(zip(
        ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"), amounts, strict=True)),
        "shapley": [shapley[i] for i in one]}


def audit_orders(masks: DataFrame, names: str) -> DataFrame:
    """Every order and step for rows of ``part``, ``mask`` (bit n: fails filter n), ``docs``, ``good`` and ``toxic``."""
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, found in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                cells = np.zeros((1 << len(names), len(MEASURES)), np.int64)
                for cell in found:
                    cells[cell["mask"]] = [cell[name] for name in MEASURES]
                columns = every_order(cells, names)
                columns = {"part": [part] * len(columns["step"]), **columns}
                yield pa.RecordBatch.from_pydict(columns, pa.schema([
                    (name, pa.string() if name in ("part", "filter_order") else pa.int32() if name == "step" else pa.int64())
                    for name in columns]))

    cells = masks.groupBy("part", "mask").agg(*[F.sum(name).alias(name) for name in MEASURES])
    # At most one entry per mask in each list.
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("mask", *MEASURES)).alias("cells"))
    return parts.mapInArrow(walk, STEP_SCHEMA)


def text_failures(text: Column) -> list[Column]:
    """Too short, too repetitive, too many capitals, and signs of markup or code."""
    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    return [F.size(words) < 50,
            100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
            100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.length(text),
            text.rlike(r"[#$%&*|]")]


def failure_masks(docs: DataFrame, labels: DataFrame, part_col: str = "source", id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Documents counted by part and mask; the last filter fails texts that a smaller id has, too.

    Copies are counted within each part before they meet, so a text that fills a third
    of the corpus is never gathered in one place.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    failures = text_failures(text)
    mask = sum((F.when(fails, 1 << bit).otherwise(0) for bit, fails in enumerate(failures)), F.lit(0))
    found = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"), mask.alias("mask"),
                        F.sha2(text.cast("binary"), 256).alias("digest"))
    is_one = lambda name: F.max(F.coalesce(F.col(name) == 1, F.lit(False)).cast("long"))
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(is_one("quality").alias("good"), is_one("toxic").alias("toxic"))
    own = found.groupBy("id", "part", "mask", "digest").agg(F.count("*").alias("docs")).join(marks, "id", "left").withColumns(
        {name: F.coalesce(F.col(name) * F.col("docs"), F.lit(0)) for name in ("good", "toxic")})
    copies = own.groupBy("digest", "part", "mask").agg(
        F.min("id").alias("first"), *[F.sum(name).alias(name) for name in MEASURES],
        *[F.coalesce(F.min_by(name, "id"), F.lit(0)).alias(f"first_{name}") for name in MEASURES],
        *[F.sum(F.when(F.col("id").isNull(), F.col(name)).otherwise(0)).alias(f"free_{name}") for name in MEASURES])
    # One row per part that holds the text.
    is_first = F.col("first") == F.min("first").over(Window.partitionBy("digest"))
    passing = {name: F.col(f"free_{name}") + F.when(is_first, F.col(f"first_{name}")).otherwise(0) for name in MEASURES}
    split = copies.select("part", "mask", *MEASURES, *[passing[name].alias(f"passing_{name}") for name in MEASURES])
    kept = F.struct("mask", *[F.col(f"passing_{name}").alias(name) for name in MEASURES])
    failed = F.struct((F.col("mask") + (1 << len(failures))).alias("mask"),
                      *[(F.col(name) - F.col(f"passing_{name}")).alias(name) for name in MEASURES])
    return split.select("part", F.inline(F.array(kept, failed)))


def filter_orders_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All 120 orders of five text filters, for every source."""
    docs, labels = (spark.read.parquet(table_path(sf_dir, name)) for name in ("documents", "labels"))
    return audit_orders(failure_masks(docs, labels), "ABCDE")
