"""Tables as CSV or JSON lines, without values that quietly turn into NULL.

Every value is read as text and then cast to its column's type.  A row with a value
that doesn't fit is refused and tells which column and text it was; Spark's own typed
readers would blank the value and keep the row.

In CSV, ``\\N`` stands for NULL, so empty text stays text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from linkledger.sources.sinks import write_parquet

BAD_COLUMNS = ["bad_column", "bad_value"]
BROKEN = "_broken_line"
CSV_OPTIONS = {"header": True, "nullValue": r"\N", "emptyValue": "", "escape": '"', "multiLine": True,
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_text_table(df: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write a table as text that ``read_text_table`` reads back exactly."""
    texts = df.select(*[F.col(name).cast("string").alias(name) for name in df.columns])
    if fmt == "json":
        texts.write.mode("overwrite").option("ignoreNullFields", False).json(path)
    else:
        texts.write.mode("overwrite").options(**CSV_OPTIONS | {"emptyValue": '""'}).csv(path)


def read_text_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "csv") -> DataFrame:
    """The columns of ``schema`` with ``bad_column`` and ``bad_value``, the first value of a row that doesn't fit its type.

    Both are NULL for good rows.  A line that is no row of the table at all has a
    ``bad_value`` only.
    """
    texts = StructType()
    for name in [*schema.names, BROKEN]:
        texts = texts.add(name, StringType())
    reader = spark.read.schema(texts).option("columnNameOfCorruptRecord", BROKEN)
    rows = reader.json(path) if fmt == "json" else reader.options(**CSV_OPTIONS).csv(path)
    typed = {field.name: F.col(field.name).try_cast(field.dataType) for field in schema}
    bad = F.when(F.col(BROKEN).isNotNull(), F.struct(F.lit(None).cast("string").alias("column"), F.col(BROKEN).alias("value")))
    for name, value in typed.items():
        bad = bad.when(F.col(name).isNotNull() & value.isNull(), F.struct(F.lit(name).alias("column"), F.col(name).alias("value")))
    return rows.select(*[value.alias(name) for name, value in typed.items()], bad.alias("_bad")).select(
        *schema.names, F.col("_bad.column").alias("bad_column"), F.col("_bad.value").alias("bad_value"))


def load_text_table(spark: SparkSession, path: str, schema: StructType, out: str, fmt: str = "csv") -> DataFrame:
    """Write good rows to ``out``/accepted and the others, with column and text, to ``out``/refused.

    Returns all rows with ``accepted``; refused ones keep only their first column.
    """
    rows = read_text_table(spark, path, schema, fmt)
    good = F.col("bad_value").isNull()
    write_parquet(rows.filter(good).drop(*BAD_COLUMNS), os.path.join(out, "accepted"))
    write_parquet(rows.filter(~good).select(schema.names[0], *BAD_COLUMNS), os.path.join(out, "refused"))
    accepted = spark.read.parquet(os.path.join(out, "accepted")).withColumn("accepted", F.lit(True))
    refused = spark.read.parquet(os.path.join(out, "refused")).withColumn("accepted", F.lit(False))
    return accepted.unionByName(refused, allowMissingColumns=True)
