"""The station metadata feed: one record per returned station, in feed order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def station_metadata_source(directory: DataFrame) -> DataFrame:
    """Feed records that name a station, with coordinates renamed lat and lon."""
    return directory.filter(F.col("station").isNotNull() & (F.col("station") != "")).select(
        "pos", "station", "name",
        F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), "elevation",
    )


def latest_station_metadata(metadata: DataFrame) -> DataFrame:
    """The last listed record of each station, taken whole.

    A later record replaces an earlier one entirely, so a null latitude in
    the last record stays null.
    """
    last = F.max(F.struct("pos", "name", "lat", "lon", "elevation")).alias("m")
    return metadata.groupBy("station").agg(last).select(
        "station", "m.name", "m.lat", "m.lon", "m.elevation"
    )


# Feed records that name a station, in SQL over the directory table.
STATION_METADATA_SOURCE_SQL = """
SELECT pos, station, name, latitude AS lat, longitude AS lon, elevation
FROM station_directory WHERE station IS NOT NULL AND station <> ''
"""

# The last listed record of each station, taken whole, in SQL over the directory table.
LATEST_STATION_METADATA_SQL = f"""
WITH meta AS ({STATION_METADATA_SOURCE_SQL}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY station ORDER BY pos DESC) AS rn FROM meta)
SELECT station, name, lat, lon, elevation FROM ranked WHERE rn = 1
"""
