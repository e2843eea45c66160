"""Intermediate tables that outlive the executor that wrote them, and bounded batches of texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkledger.session import run_folder


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` once to the shared checkpoint folder and read it back.

    What follows no longer depends on the steps before, so it is computed once
    and a lost executor costs only its own tasks.  A join of two tables read
    back like this can also be split at a hot key by adaptive execution.
    """
    path = run_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def limit_batches(spark: SparkSession, rows: int = 1000, megabytes: int = 8) -> None:
    """Send at most ``rows`` rows and about ``megabytes`` at a time between Spark and Python.

    Spark's defaults suit numbers; with texts a batch would take tens of megabytes
    several times over in every task.  Lower settings are kept.
    """
    for name, most in (("maxRecordsPerBatch", rows), ("maxBytesPerBatch", megabytes << 20)):
        name = f"spark.sql.execution.arrow.{name}"
        if not 0 < int(spark.conf.get(name).rstrip("b")) <= most:
            spark.conf.set(name, str(most))
