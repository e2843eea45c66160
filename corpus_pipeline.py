"""From raw documents to a training mix, in five stages.

Each stage takes (spark, docs, folder of the tables) and returns the documents it
keeps.  ``run`` writes every stage's result and reads it back for the next, so a
lost executor costs no more than part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkledger.llm import decontaminate, line_dedup, mixing, ngram_join, toxicity
from linkledger.llm.rows import pack, unpack
from linkledger.llm.storage import stored
from linkledger.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score below 0.3."""
    model = toxicity.fit_from_tables(spark, docs, sf_dir)
    return docs.where(toxicity.toxicity(model, "text", spark) < 0.3)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lines that ten or more documents share stay in the first of them only; documents with nothing else left go."""
    kept = line_dedup.drop_repeated_lines(pack(docs, "doc_id", "text", "n_chars"), min_docs=10, keep_first=True)
    return unpack(kept.where((F.col("n_dropped") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose 5-word n-grams agree to 80% or more."""
    return ngram_join.one_of_each_group(docs, size=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.without_items(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix, with how many ``copies`` it takes of each."""
    drawn = mixing.mix_sources(docs, quality=mixing.text_quality("text"))
    copies = drawn.where("taken > 0").select(
        F.col("doc_id").alias("_id"), (F.col("taken") / F.col("size")).cast("int").alias("copies")).groupBy("_id").agg(
        F.max("copies").alias("copies"))
    return unpack(pack(docs, "doc_id").join(copies, F.col("doc_id").eqNullSafe(F.col("_id"))), docs.columns, "copies")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table below ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
