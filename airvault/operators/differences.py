"""Finding where two copies of an archive differ without comparing all their rows.

Each copy keeps a digest of every station-day: its number of rows and the sum
of their hashes, which doesn't depend on their order or files. Digests add up
to those of stations, so equal stations are passed over first, then equal days.
Only the files of days that differ are opened, and their rows compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airvault.schema import DEFAULT_ARCHIVE_PREFIX, PARTITION_KEYS, READING_KEYS, measure_hashes
from airvault.sinks.named_files import write_named_files
from airvault.sources.archive import read_station_days

_DIGEST = ["rows", "sum"]


def station_day_digests(readings: DataFrame) -> DataFrame:
    """One row per station-day: rows, and sum of a hash of each row."""
    row = F.xxhash64(*READING_KEYS, *measure_hashes()).cast("decimal(20,0)")
    return readings.groupBy(*PARTITION_KEYS).agg(F.count(F.lit(1)).alias("rows"), F.sum(row).alias("sum"))


def store_copy(readings: DataFrame, store_root: str, prefix: str = DEFAULT_ARCHIVE_PREFIX) -> None:
    """Write an archive with one named file for each station-day, and its digests beside it."""
    write_named_files(readings, store_root, f"{store_root}/receipts", prefix)
    station_day_digests(readings).write.parquet(f"{store_root}/digests")


def _differing(first: DataFrame, second: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose digests, added up, aren't the same on both sides."""
    first, second = (side.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in _DIGEST)) for side in (first, second))
    same = [F.col(f"a.{name}").eqNullSafe(F.col(f"b.{name}")) for name in _DIGEST]
    joined = first.alias("a").join(second.alias("b"), keys, "full_outer")
    return joined.filter(~(same[0] & same[1])).select(*keys)


def archive_difference(spark: SparkSession, store_root: str, other_root: str, prefix: str = DEFAULT_ARCHIVE_PREFIX) -> DataFrame:
    """The station-days on which two stored copies differ.

    ``rows_first`` and ``rows_second`` are each copy's rows, ``only_first`` and
    ``only_second`` those without a counterpart, equal in all columns, in the
    other. A row has one counterpart at most, so repeated rows count.
    """
    digests = [spark.read.parquet(f"{root}/digests") for root in (store_root, other_root)]
    stations = _differing(*digests, ["station"])
    days = _differing(*(side.join(stations, "station", "left_semi") for side in digests), PARTITION_KEYS)
    sides = [read_station_days(days, root, prefix).select(*READING_KEYS, *measure_hashes(), F.lit(k).alias("copy")) for k, root in enumerate((store_root, other_root))]
    counts = sides[0].unionByName(sides[1]).groupBy(*READING_KEYS, "first", "second").agg(F.count_if(F.col("copy") == 0).alias("a"), F.count_if(F.col("copy") == 1).alias("b"))
    beyond = lambda one, other: F.sum(F.greatest(F.col(one) - F.col(other), F.lit(0)))
    return counts.groupBy(*PARTITION_KEYS).agg(
        F.sum("a").alias("rows_first"), F.sum("b").alias("rows_second"), beyond("a", "b").alias("only_first"), beyond("b", "a").alias("only_second"))
