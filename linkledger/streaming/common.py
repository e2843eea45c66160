"""Shared pieces of the streaming jobs: sources, output tables and state."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linkledger.sources.schemas import TABLES

STATE = "spark.sql.streaming.stateStore"
STATE_CLASSES = "org.apache.spark.sql.execution.streaming.state"
HEAP_STATE = f"{STATE_CLASSES}.HDFSBackedStateStoreProvider"


def stream_glob(location: str, name: str) -> str:
    """A path pattern matching ``<location>/<name>.parquet`` whether it is one file or a folder of files."""
    return os.path.join(location, f"{name}.parque[t]")


def read_stream(spark: SparkSession, location: str, name: str, max_files: int | None = None) -> DataFrame:
    """Table ``name`` as a file stream with its declared schema, files taken in name order."""
    reader = spark.readStream.schema(TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_glob(location, name))


def ensure_table(spark: SparkSession, path: str, schema: StructType | str, partition_by: list[str]) -> None:
    """Create an empty partitioned table at ``path`` unless one is already there."""
    try:
        spark.read.schema(schema).parquet(path).limit(0).collect()
        return
    except Exception:
        pass
    spark.createDataFrame([], schema).write.mode("append").partitionBy(*partition_by).parquet(path)


def keep_state_on_disk(spark: SparkSession) -> None:
    """Let stateful queries keep their keys in RocksDB and save only what a micro-batch changed.

    A query's state then costs executor disk instead of heap, and a micro-batch
    costs what its own rows cost.  A store chosen for the cluster is kept.
    """
    if spark.conf.get(f"{STATE}.providerClass", HEAP_STATE) == HEAP_STATE:
        spark.conf.set(f"{STATE}.providerClass", f"{STATE_CLASSES}.RocksDBStateStoreProvider")
        spark.conf.set(f"{STATE}.rocksdb.changelogCheckpointing.enabled", "true")


def aggregation_state(spark: SparkSession, checkpoint: str) -> DataFrame | None:
    """The groups (``key``) and totals (``value``) a streaming aggregation holds, or None before its first micro-batch."""
    operators = spark.read.format("state-metadata").load(checkpoint).filter("operatorName = 'stateStoreSave'")
    found = operators.select("operatorId").first()
    return None if found is None else spark.read.format("statestore").option("operatorId", found[0]).load(checkpoint)
