"""The archive's object listing and the inventory of stored station-days.

Only object keys and sizes are used; file contents are never read. The
listing can be a table of keys, or a live listing of an archive folder
by the executors.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airvault.functions import parse_partition_path as _parse
from airvault.schema import DEFAULT_ARCHIVE_PREFIX
from airvault.sources.files import list_files


def parse_partition_path(listing: DataFrame, prefix: str = DEFAULT_ARCHIVE_PREFIX) -> DataFrame:
    """Every object with the station and day its key names, or nulls."""
    keys = _parse(F.col("path"), F.col("size"), prefix)
    return listing.select("path", keys["station"].alias("station"), keys["date"].alias("date"))


def partition_inventory(listing: DataFrame, prefix: str = DEFAULT_ARCHIVE_PREFIX) -> DataFrame:
    """Data files with the station-day each one holds; other objects are left out."""
    keys = _parse(F.col("path"), F.col("size"), prefix)
    return (
        listing.select("path", keys["station"].alias("station"), keys["date"].alias("date"), "size")
        .filter(F.col("station").isNotNull())
    )


def distinct_partitions(inventory: DataFrame) -> DataFrame:
    """The set of stored station-days: the archive inventory used by planning."""
    return inventory.select("station", "date").distinct()


def list_archive_objects(spark: SparkSession, store_root: str, unescape: bool = True) -> DataFrame:
    """A live listing of an archive folder, shaped like an object-listing table.

    ``path`` is relative to ``store_root``. Spark escapes special characters
    of partition values in folder names; ``unescape`` turns '%XX' back into
    the character, so keys name the stations as written.
    """
    root = store_root.rstrip("/")
    root_path = urlparse(root).path or root
    files = list_files(spark, root)
    rel = F.regexp_replace(F.col("path"), r"^.*?\Q" + root_path + r"\E/", "")
    if unescape:
        rel = F.url_decode(F.regexp_replace(rel, r"\+", "%2B"))
    return files.select(rel.alias("path"), "size", "last_modified")


def live_inventory(spark: SparkSession, store_root: str, prefix: str = DEFAULT_ARCHIVE_PREFIX) -> DataFrame:
    """Stored station-days of an archive folder, read from its file names."""
    return distinct_partitions(partition_inventory(list_archive_objects(spark, store_root), prefix))


# The data files of an object listing with their station-day, in SQL over the listing table.
PARTITION_INVENTORY_SQL = r"""
WITH keyed AS (
  SELECT path, size,
         regexp_extract(path, 'station=([^/]+)/date=([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS station,
         TRY_CAST(regexp_extract(path, 'station=([^/]+)/date=([0-9]{4}-[0-9]{2}-[0-9]{2})/', 2) AS DATE) AS date
  FROM archive_listing
)
SELECT path, station, date, size FROM keyed
WHERE starts_with(path, 'air-quality/') AND ends_with(path, '.parquet') AND size > 0
  AND station <> '' AND date IS NOT NULL
"""

# The stored station-days of an object listing, in SQL over the listing table.
INVENTORY_SQL = f"""
SELECT DISTINCT station, date FROM ({PARTITION_INVENTORY_SQL}) AS files
"""

DISTINCT_PARTITIONS_SQL = INVENTORY_SQL

# Station and day of every listed object, null for non-data objects, in SQL over the listing table.
PARSE_PARTITION_PATH_SQL = r"""
WITH keyed AS (
  SELECT path, size,
         regexp_extract(path, 'station=([^/]+)/date=([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS station,
         TRY_CAST(regexp_extract(path, 'station=([^/]+)/date=([0-9]{4}-[0-9]{2}-[0-9]{2})/', 2) AS DATE) AS date
  FROM archive_listing
), flagged AS (
  SELECT *, starts_with(path, 'air-quality/') AND ends_with(path, '.parquet') AND size > 0
            AND station <> '' AND date IS NOT NULL AS is_data
  FROM keyed
)
SELECT path, CASE WHEN is_data THEN station END AS station, CASE WHEN is_data THEN date END AS date
FROM flagged
"""
