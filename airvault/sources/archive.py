"""Reads of the station-by-day archive.

The archive is Parquet partitioned by ``station`` then ``date``. It is always
read with the canonical schema: partition values are never type-inferred, so
a station such as '007' stays text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airvault.functions import partition_path, utc_date, utc_instant
from airvault.schema import DEFAULT_ARCHIVE_PREFIX, PARTITION_KEYS, READING_COLUMNS, READINGS_SCHEMA, canonical_readings
from airvault.sources.drift import footers_of, read_files
from airvault.sources.files import list_files
from airvault.sources.manifest import load_manifest


def archive_scan(spark: SparkSession, root: str) -> DataFrame:
    """The whole archive as one table, in archive column order."""
    from airvault.session import conf_scope
    from airvault.storage import listing_conf

    with conf_scope(spark, listing_conf(root)):
        df = spark.read.schema(READINGS_SCHEMA).option("basePath", root).parquet(root)
    return df.select(*READING_COLUMNS)


def archive_rows(spark: SparkSession, root: str) -> DataFrame:
    """All rows of an archive of either layout, whose files tasks list and read.

    ``archive_scan`` can skip stations and days but keeps every file on the driver;
    this suits reads that need the whole of a large archive.
    """
    return read_files(list_files(spark, root)).select(*READING_COLUMNS)


def readings_table(readings: DataFrame) -> DataFrame:
    """Any frame of readings in the canonical column order and types."""
    return canonical_readings(readings)


def station_time_filter(readings: DataFrame, station: str, lo, hi, prune_dates: bool = False) -> DataFrame:
    """One station's samples with lo <= time_stamp < hi (half-open).

    The stored date is not used, because a sample can be stored under the
    day before its time. ``prune_dates`` adds a date predicate padded by one
    day on each side, which lets a partitioned archive skip other days.
    """
    lo_ts = utc_instant(lo)
    hi_ts = utc_instant(hi)
    cond = (F.col("station") == F.lit(station)) & (F.col("time_stamp") >= lo_ts) & (F.col("time_stamp") < hi_ts)
    if prune_dates:
        cond = cond & F.col("date").between(F.date_sub(utc_date(lo_ts), 1), F.date_add(utc_date(hi_ts), 1))
    return readings.filter(cond)


# One station's samples over a half-open range (the default request), in SQL.
STATION_TIME_FILTER_SQL = """
SELECT * FROM air_readings
WHERE station = 'kestrelflat'
  AND time_stamp >= TIMESTAMPTZ '2024-02-10 00:00:00+00'
  AND time_stamp < TIMESTAMPTZ '2024-02-11 00:00:00+00'
"""


# The whole archive in canonical column order, in SQL over the readings table.
ARCHIVE_SCAN_SQL = f"""
SELECT {", ".join(f'"{col}"' for col in READING_COLUMNS)} FROM air_readings
"""

# Object key of each stored station-day under the default base, in SQL over the readings table.
PARTITION_PATH_SQL = """
WITH days AS (SELECT DISTINCT station, date FROM air_readings)
SELECT station, date,
       'air-quality/station=' || station || '/date=' || strftime(date, '%Y-%m-%d') || '/'
       || station || '_' || strftime(date, '%Y-%m-%d') || '.parquet' AS path
FROM days
"""


def read_station_days(station_days: DataFrame, store_root: str, prefix: str = DEFAULT_ARCHIVE_PREFIX) -> DataFrame:
    """Rows of the chosen station-days of an archive with one named file for each.

    Each file's key follows from its station and day, so nothing is listed and
    no other file is opened. Days without a file give no rows.
    """
    pairs = station_days.select(*PARTITION_KEYS).dropna().distinct()
    key = partition_path(f"{store_root.rstrip('/')}/{prefix}/", F.col("station"), F.col("date"))
    return read_files(pairs.select(key.alias("path")))


def open_stations(spark: SparkSession, manifest_path: str, store_root: str, prefix: str = DEFAULT_ARCHIVE_PREFIX, days: int = 7) -> DataFrame:
    """What the explorer finds when it opens each station: its last listed ``days``, their files and rows.

    Only the manifest and the keys computed from it lead to the files; a
    listed day without its file raises. Stations without days give no row.
    """
    listed = load_manifest(spark, manifest_path).stations
    recent = F.slice(F.reverse(F.array_sort("dates")), 1, days)
    chosen = listed.select("id", F.explode(recent.cast("array<date>")).alias("date"))
    key = partition_path(f"{store_root.rstrip('/')}/{prefix}/", F.col("id"), F.col("date"))
    chosen = chosen.withColumn("path", key)
    files = footers_of(chosen.repartition("path")).filter(F.col("position") == 1).select("path", "rows")
    return chosen.join(files, "path").groupBy("id").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count(F.lit(1)).alias("files"), F.sum("rows").alias("rows")
    )
