from datetime import datetime

import pytest
from pyspark.sql import functions as F

from linkledger.functions.zones import parse_iso_utc, utc_instant, utc_wall


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_conversions_ignore_the_session_zone(new_york):
    df = new_york.createDataFrame([(datetime(2025, 2, 1, 23, 50),)], "ts timestamp_ntz")
    row = df.select(
        F.unix_seconds(utc_instant(F.col("ts"))).alias("epoch"),
        utc_wall(utc_instant(F.col("ts"))).alias("back"),
        utc_wall(F.window(utc_instant(F.col("ts")), "1 hour").start).alias("hour"),
        parse_iso_utc(F.lit("2025-02-01T23:50:00.000Z")).alias("z"),
        parse_iso_utc(F.lit("2025-02-02T01:50:00+02:00")).alias("offset"),
        parse_iso_utc(F.lit("2025-02-01")).alias("day"),
        parse_iso_utc(F.lit("next week")).alias("bad")).first()
    assert row.epoch == 1738453800
    assert row.back == datetime(2025, 2, 1, 23, 50)
    assert row.hour == datetime(2025, 2, 1, 23, 0)
    assert row.z == datetime(2025, 2, 1, 23, 50) and row.offset == datetime(2025, 2, 1, 23, 50)
    assert row.day == datetime(2025, 2, 1) and row.bad is None
