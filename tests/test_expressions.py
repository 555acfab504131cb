"""Column expressions: display text, time rendering and path parsing."""

import datetime as dt

from pyspark.sql import functions as F

from airvault.functions import format_cell, parse_partition_path, partition_path, utc_iso_z, utc_text


def test_format_cell(spark):
    values = [None, 3.0, 1.005, 0.125, 1234.5, -0.0, -2.5, 0.375, -0.125, 2.675, 1e20]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.t for r in df.select(format_cell(F.col("v")).alias("t")).collect()]
    assert got == ["", "3", "1.00", "0.13", "1234.50", "0", "-2.50", "0.38", "-0.13", "2.67", "100000000000000000000"]


def test_times_ignore_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 1, 23, 59, 59, 999999),)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Denver")
        row = df.select(utc_text(F.col("t")).alias("a"), utc_iso_z(F.col("t")).alias("b")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row.a == "2024-03-01 23:59:59" and row.b == "2024-03-01T23:59:59Z"


def test_partition_keys(spark):
    rows = [
        ("air-quality/station=a/date=2024-01-05/a_2024-01-05.parquet", 10),
        ("air-quality/station=a/date=2024-01-05/_SUCCESS", 0),
        ("air-quality/station=a/date=2024-01-05/x.parquet.crc", 10),
        ("air-quality/station=a/date=2024-1-5/a.parquet", 10),
        ("air-quality/station=a/date=2024-13-45/a.parquet", 10),
        ("air-quality/station=a/date=2024-02-30/a.parquet", 10),
        ("air-quality/station=a/date=2024-01-06/empty.parquet", 0),
        ("air-quality-backup/station=a/date=2024-01-05/a.parquet", 10),
        ("air-quality/README.txt", 10),
        ("air-quality/station=007/date=2024-02-29/007_2024-02-29.parquet", 10),
    ]
    df = spark.createDataFrame(rows, "path string, size long")
    keys = parse_partition_path(F.col("path"), F.col("size"), "air-quality")
    got = [(r.s, r.d) for r in df.select(keys["station"].alias("s"), keys["date"].alias("d")).collect()]
    assert got[0] == ("a", dt.date(2024, 1, 5)) and got[-1] == ("007", dt.date(2024, 2, 29))
    assert all(g == (None, None) for g in got[1:-1])


def test_partition_path(spark):
    df = spark.createDataFrame([("s 1", dt.date(2024, 1, 2))], "station string, date date")
    got = df.select(partition_path("air-quality//", F.col("station"), F.col("date")).alias("p")).first().p
    assert got == "air-quality/station=s 1/date=2024-01-02/s 1_2024-01-02.parquet"
