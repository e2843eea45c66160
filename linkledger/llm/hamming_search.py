"""Exact nearest neighbours of binary codes by multi-index hashing.

A code is cut into m segments, and an index is kept per segment.  Round r looks up
every segment value at r flipped bits.  A code at distance below m * (r + 1) has a
segment with at most r differing bits, so after round r all of those have been
met.  A query is settled once its k-th neighbour lies below that bound; the others
go on to the next round.  After the last round every code has been met.

Equal codes are searched once, whatever their number, and only the k smallest ids
of a code can be among the neighbours, so large groups of copies stay cheap.

Defined results: rows without vector have no code, and neither ask nor answer;
missing and NaN components count as 0; of equal distances the smaller id comes
first; a row is its own neighbour at distance 0; fewer than k codes in all give
fewer neighbours; an empty table gives an empty table.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkledger.llm.storage import stored
from linkledger.sources.tables import table_path


def sign_code(vector: str, segments: int, width: int) -> Column:
    """Signs of a vector column as ``segments`` integers of ``width`` bits; null for a null vector."""
    @F.arrow_udf("array<int>")
    def code(vectors: pa.Array) -> pa.Array:
        bits = np.zeros((len(vectors), segments * width), np.int64)
        for row, vector in enumerate(vectors):
            if vector.is_valid:
                values = np.nan_to_num(vector.values.to_numpy(zero_copy_only=False).astype(float))
                bits[row, :len(values)] = values > 0
        parts = bits.reshape(-1, segments, width) @ (1 << np.arange(width))
        offsets = pa.array(np.arange(len(vectors) + 1, dtype=np.int32) * segments)
        return pa.ListArray.from_arrays(offsets, pa.array(parts.ravel().astype(np.int32)))

    return F.when(F.col(vector).isNotNull(), code(vector))


def _differences(a: str, b: str) -> Column:
    """Differing bits per segment."""
    return F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y)))


def _ranked(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query").orderBy("distance", "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int, segments: int, width: int) -> DataFrame:
    """``query`` (a code), ``rank``, ``id``, ``distance``: the k nearest rows of ``codes`` (``id``, ``code``)
    for each distinct code of ``queries``."""
    smallest = Window.partitionBy("code").orderBy("id")
    held = stored(codes.withColumn("_no", F.row_number().over(smallest)).where(F.col("_no") <= k)
                  .groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids")), "codes")
    index = stored(held.select(F.posexplode("code").alias("segment", "value"), "code", "ids"), "code-index")
    waiting = stored(queries.select(F.col("code").alias("query")).distinct(), "code-queries")
    best, done = None, []
    for radius in range(width + 1):
        masks = [sum(1 << bit for bit in flipped) for flipped in combinations(range(width), radius)]
        probes = waiting.select("query", F.posexplode("query").alias("segment", "_own")).select(
            "query", "segment", F.explode(F.transform(F.lit(masks), lambda m: F.col("_own").bitwiseXOR(m))).alias("value"))
        # A code can be met in several segments; it counts where its difference is least, the first of equals.
        met_at = F.array_min(F.transform("_bits", lambda bits, at: bits * segments + at))
        # Spark takes the probes for as small as the queries they come from, and would broadcast them.
        found = (probes.hint("merge").join(index, ["segment", "value"]).withColumn("_bits", _differences("query", "code"))
                 .where(met_at == radius * segments + F.col("segment"))
                 .select("query", F.explode("ids").alias("id"),
                         F.aggregate("_bits", F.lit(0), lambda a, b: a + b).alias("distance")))
        if best is not None:
            found = found.unionAll(best.join(waiting, "query", "left_semi"))
        best = stored(_ranked(found, k).drop("rank"), "code-neighbours")
        settled = best.groupBy("query").agg(F.count(F.lit(1)).alias("_n"), F.max("distance").alias("_far")).where(
            (F.col("_n") == k) & (F.col("_far") < segments * (radius + 1))).select("query")
        if radius == width:
            done.append(best)
            break
        done.append(best.join(settled, "query", "left_semi"))
        waiting = stored(waiting.join(settled, "query", "left_anti"), "code-queries")
        if waiting.isEmpty():
            break
    out = done[0]
    for more in done[1:]:
        out = out.unionAll(more)
    return _ranked(out, k)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``neighbor_id``, ``distance``: the k nearest rows by sign code for each query row.

    Segments widen with the number of rows, which keeps the entries per segment
    value few at every size; narrower ones would meet more rows, wider ones need
    more lookups per round.
    """
    rows, size = vectors.where(F.col(vector_col).isNotNull()).agg(
        F.count(F.lit(1)), F.coalesce(F.max(F.size(vector_col)), F.lit(1))).first()
    segments = max(1, round(max(1, size) / max(10, min(20, math.log2(rows + 1) - 4))))
    width = math.ceil(max(1, size) / segments)
    codes = stored(vectors.select(F.col(id_col).alias("id"), sign_code(vector_col, segments, width).alias("code"),
                                  F.coalesce(is_query, F.lit(False)).alias("asks")).where("code is not null"), "sign-codes")
    asking = codes.where("asks").select(F.col("id").alias("query_id"), F.col("code").alias("query"))
    near = nearest_codes(codes.select("id", "code"), codes.where("asks"), k, segments, width)
    return asking.join(near, "query").select("query_id", "rank", F.col("id").alias("neighbor_id"), "distance")


def nearest_vectors_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest embeddings by sign code for every twentieth embedding."""
    return nearest_vectors(spark.read.parquet(table_path(sf_dir, "embeddings")), F.col("vec_id") % 20 == 0)
