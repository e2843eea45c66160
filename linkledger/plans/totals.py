"""Totals over all posted batches, without adding up every batch each time.

Each batch posts its own totals per link or publisher.  Whenever ``FANOUT`` of them
are there, they are combined into one stored table; ``FANOUT`` of those are combined
again, and so on.  A snapshot after a thousand batches so reads at most a few dozen
tables.

A combined table is named after the very files it was made from.  Running a batch
again writes new files, so what was made from the old ones is no longer found and is
made anew; nothing is ever taken back or paid twice.  Tables that are not found any
more stay on disk and may be deleted.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from linkledger.sources.sinks import is_written, write_parquet

FANOUT = 16


def _name(parts: list[str]) -> str:
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()[:32]


def _in_order(folder: str) -> list[tuple[int, str]]:
    """Sort key that puts batch 10 after batch 9, so that new batches come last and full groups stay as they are."""
    return [(int(part), "") if part.isdigit() else (-1, part) for part in re.split(r"(\d+)", folder)]


def combined_totals(posted: DataFrame, combine: Callable[[DataFrame], DataFrame], store: str) -> DataFrame:
    """``combine`` over all rows of ``posted``, a table with a folder per batch; ``store`` keeps the tables in between.

    ``combine`` must give the same result over partial results as over all rows, and keep the columns.
    """
    spark = posted.sparkSession
    schema = StructType([field for field in posted.schema if field.name != "batch_id"])
    files = defaultdict(list)
    for file in posted.inputFiles():
        folder, name = unquote(file).rsplit("/", 1)
        files[folder].append(name)
    level = [(folder, _name(sorted(files[folder]))) for folder in sorted(files, key=_in_order)]

    def total(parts: list[tuple[str, str]]) -> DataFrame:
        return combine(spark.read.schema(schema).parquet(*[folder for folder, _ in parts]))

    apart = []
    while len(level) >= FANOUT:
        full = len(level) // FANOUT * FANOUT
        apart += level[full:]
        groups, level = [level[at:at + FANOUT] for at in range(0, full, FANOUT)], []
        for group in groups:
            name = _name([part for _, part in group])
            folder = f"{store}/{name}"
            if not is_written(spark, folder):
                write_parquet(total(group), folder)
            level.append((folder, name))
    return total(level + apart) if files else combine(posted.drop("batch_id"))
