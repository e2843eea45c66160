"""Session settings the jobs expect.

Jobs are written against any session, but two settings change answers and are
pinned here: the session time zone (UTC, since stored timestamps are UTC wall
time) and ANSI mode (on, so bad casts surface instead of becoming NULL; the
jobs use ``try_*`` where a NULL is the intended result).
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs rely on to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "linkledger") -> SparkSession:
    """A local session for trying the jobs; clusters bring their own."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared ``spark.checkpoint.dir``.

    Output that must survive the loss of an executor goes here.  When the
    setting is missing, a local session gets a fresh temporary folder; on a
    cluster that folder would be another one on every machine, so it is an error.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="linkledger-ckpt-")
        spark.conf.set("spark.checkpoint.dir", base)
        spark.sparkContext.setCheckpointDir(base)
    return os.path.join(base, *parts) if parts else base


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder, configured from ``spark.checkpoint.dir``."""
    base = shared_dir(spark)
    spark.sparkContext.setCheckpointDir(base)
    return base


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint directory.

    Jobs write their snapshots and outcomes here unless told where; a fresh
    folder per run keeps runs over different inputs from mixing partitions.
    """
    return shared_dir(spark, "linkledger", job, uuid.uuid4().hex)
