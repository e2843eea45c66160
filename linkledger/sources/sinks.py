"""Writers for results and snapshots.

Snapshots and ledgers are written as Parquet; a job that changes a table writes
a new snapshot folder and never updates files in place.  Per-batch outputs have
a folder per ``batch_id`` (with dates below it for clicks) that is replaced as a
whole, so re-running a batch leaves only its new rows, even if there are none.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "overwrite", dynamic: bool = True) -> None:
    """Write ``df``; with ``partition_by``, overwrite only the partitions present in ``df``
    (``dynamic``), or replace the whole table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode",
                                                          "dynamic" if dynamic else "static")
    writer.parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int | str, partition_by: list[str] | None = None) -> None:
    """Replace everything that batch ``batch_id`` has in the table at ``path`` by ``df``.

    With ``partition_by``, each of its values becomes about one file.
    """
    if partition_by:
        df = df.repartition(*partition_by)
    write_parquet(df, os.path.join(path, f"batch_id={batch_id}"), partition_by, dynamic=False)


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a table was written at ``path`` to its end, which Spark marks with a file."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(mark)


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """JSON lines with NULL fields written as ``null`` instead of being dropped."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


def write_text(df: DataFrame, column: str, path: str, mode: str = "overwrite") -> None:
    """One line per row from a single string column."""
    df.select(column).write.mode(mode).text(path)


def export(df: DataFrame, path: str, fmt: str = "json", column: str | None = None) -> None:
    """Write a result as JSON lines (nulls kept), Parquet, or plain text of one column."""
    if fmt == "json":
        write_json(df, path)
    elif fmt == "text":
        write_text(df, column or df.columns[0], path)
    else:
        df.write.mode("overwrite").format(fmt).save(path)
