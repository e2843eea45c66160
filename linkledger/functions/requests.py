"""Selecting API calls as typed requests.

Requests apply in ``(ts, call_id)`` order; ``order_key`` is that order as one
comparable struct, usable with ``max_by``/``min_by`` and as a join condition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkledger.functions import json_body as J
from linkledger.session import run_folder


def calls(api_calls: DataFrame, method: str, path_pattern: str) -> DataFrame:
    """Calls with this method whose whole path matches ``path_pattern``; adds the parsed body ``v``."""
    chosen = api_calls.filter((F.col("method") == method) & F.col("path").rlike(path_pattern))
    return chosen.withColumn("v", J.parse("body"))


def order_key(ts: str = "ts", call_id: str = "call_id") -> Column:
    return F.struct(F.col(ts).alias("ts"), F.col(call_id).alias("call_id"))


def path_id(pattern: str, group: int = 1) -> Column:
    """An integer id captured from the path, NULL if it is not a whole number."""
    return F.regexp_extract(F.col("path"), pattern, group).try_cast("bigint")


def new_ids(df: DataFrame, existing: DataFrame, order: list[Column], id_col: str = "id") -> DataFrame:
    """Assign ids after the current maximum, in ``order``, without gaps or repeats.

    The sorted rows are stored once with their partition and place in it.  Both
    the partitions' sizes and the rows are then read from that table, since
    sorting twice may cut the partitions differently.
    """
    spark = df.sparkSession
    path = run_folder(spark, "numbered_rows")
    df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    part = F.shiftright("_place", 33)
    sizes = rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    base = existing.select(F.coalesce(F.max(id_col), F.lit(0))).scalar()
    local = F.col("_place") - F.shiftleft(part, 33)
    # one row per partition of the sort, so the broadcast stays small
    return rows.withColumn("_part", part).join(F.broadcast(offsets), "_part").withColumn(
        id_col, base + F.col("_offset") + local + 1).drop("_place", "_part", "_offset")
