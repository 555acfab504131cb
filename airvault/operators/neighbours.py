"""Comparing a station's level with that of the stations around it.

Stations are points on the unit sphere, in cubic cells of halving size. The
finest cell of a station that holds more than k reporting stations bounds the
distance to its k nearest, so only the cells around it are searched: exact
results without pairing all stations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airvault.operators.levels import fine_dust
from airvault.schema import PARTITION_KEYS
from airvault.sources.directory import LATEST_STATION_METADATA_SQL
from airvault.storage import written

EARTH_KM = 6371.0
#: Cell sizes are 5 / 2^level of the sphere's radius: one cell for all at levels 0 and 1, about a kilometre at the last.
FINEST_LEVEL = 15


def nearest_others(places: DataFrame, k: int, within: tuple[str, ...] = ()) -> DataFrame:
    """The k nearest other stations of each station, by great-circle distance.

    ``places`` has one row per station, or per station and each value of the
    columns ``within``, which are then compared only among themselves; lat and lon
    are in radians. Adds the other station's columns, named other_..., km and
    rank. Equal distances go to the smaller station id.
    """
    keys, cell = [*within, "station"], [*within, "level", "x", "y", "z"]
    carried = [name for name in places.columns if name not in within]
    axes = {"x": F.cos("lat") * F.cos("lon"), "y": F.cos("lat") * F.sin("lon"), "z": F.sin("lat")}
    size = F.lit(5.0) / F.pow(F.lit(2.0), F.col("level"))
    cells = places.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(FINEST_LEVEL)))).withColumns(
        {axis: F.floor((at + 1) / size) for axis, at in axes.items()}
    )
    crowd = F.count(F.lit(1)).over(Window.partitionBy(*cell))
    reach = cells.select(*cell, "station", crowd.alias("crowd")).groupBy(*keys).agg(
        F.coalesce(F.max(F.when((F.col("crowd") > k) & (F.col("level") > 0), F.col("level"))), F.lit(1)).alias("fine")
    )
    # Cells twice as large as the bounding one are wider than its diagonal.
    around = cells.join(reach, keys).filter(F.col("level") == F.col("fine") - 1)
    for axis in axes:
        around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    other = cells.select(*cell, *(F.col(name).alias(f"other_{name}") for name in carried))
    pairs = around.join(other, cell).filter(F.col("station") != F.col("other_station"))

    half = lambda name: F.pow(F.sin((F.col(f"other_{name}") - F.col(name)) / 2), 2)
    arc = half("lat") + F.cos("lat") * F.cos("other_lat") * half("lon")
    far = 2 * EARTH_KM * F.asin(F.sqrt(F.least(arc, F.lit(1.0))))
    nearest = Window.partitionBy(*keys).orderBy("km", "other_station")
    found = pairs.select(*within, *carried, *(f"other_{name}" for name in carried), far.alias("km")).withColumn("rank", F.row_number().over(nearest))
    return found.filter(F.col("rank") <= k)


def _located(metadata: DataFrame) -> DataFrame:
    """Stations with both coordinates, in radians."""
    return metadata.filter(~F.isnan("lat") & ~F.isnan("lon")).select("station", F.radians("lat").alias("lat"), F.radians("lon").alias("lon"))


def neighbour_check(readings: DataFrame, metadata: DataFrame, k: int = 5) -> DataFrame:
    """Each station-day's mean pm2_5_atm_a beside the median of the k nearest stations reporting that day.

    ``metadata`` has one row per station with lat and lon. Null and NaN values
    are left out, and so are stations without a position. Equal distances go
    to the smaller station id; fewer than k stations are all taken.
    """
    days = fine_dust(readings).groupBy(*PARTITION_KEYS).agg(F.avg("value").alias("value"))
    placed = written(days.join(_located(metadata), "station"), "station-levels")
    return nearest_others(placed, k, ("date",)).groupBy(*PARTITION_KEYS).agg(
        F.first("value").alias("value"), F.count(F.lit(1)).cast("int").alias("neighbours"),
        F.median("other_value").alias("neighbour_median"), F.max("km").alias("farthest_km"),
    )


def time_aligned_stations(readings: DataFrame, metadata: DataFrame, minutes: float = 10) -> DataFrame:
    """Each station's pm2_5_atm_a samples beside those its nearest neighbour took at about the same time.

    A sample's match is the neighbour's nearest in time, at most ``minutes`` away;
    of two equally near the earlier, of several at one time the smallest value.
    Samples without a match are left out, and so are stations without a position.

    Both stations' samples are sorted together, a UTC day at a time, and each
    looks back and ahead for the other's last one. The neighbour's samples near
    midnight go to both days.
    """
    reach = int(minutes * 60_000_000)
    rows = fine_dust(readings).select("station", "time_stamp", "at", "value")
    places = written(rows.select("station").distinct().join(_located(metadata), "station"), "reporting-stations")
    partners = written(nearest_others(places, 1).select("station", F.col("other_station").alias("partner")), "partners")

    day = lambda at: F.floor(at / 86_400_000_000)
    own = rows.join(partners, "station").select("station", "partner", day(F.col("at")).alias("day"), "at", "time_stamp", "value", F.lit(None).cast("struct<at: bigint, value: double>").alias("match"))
    theirs = rows.groupBy(F.col("station").alias("partner"), "at").agg(F.min("value").alias("value")).join(partners, "partner")
    days = F.explode(F.sequence(day(F.col("at") - reach), day(F.col("at") + reach)))
    both = own.unionByName(theirs.select("station", "partner", days.alias("day"), "at", F.struct("at", "value").alias("match")), allowMissingColumns=True)

    group = Window.partitionBy("station", "day")
    before, after = (F.last("match", True).over(group.orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)) for order in (F.col("at"), F.col("at").desc()))
    away = lambda name: F.coalesce(F.abs(F.col("at") - F.col(f"{name}.at")), F.lit(2**62))
    matched = both.withColumns({"before": before, "after": after}).filter("match is null")
    nearest = F.when(away("before") <= away("after"), F.col("before")).otherwise(F.col("after"))
    return matched.withColumn("nearest", nearest).filter(away("nearest") <= reach).select(
        "station", "time_stamp", "value", "partner", F.timestamp_micros("nearest.at").alias("partner_time"), F.col("nearest.value").alias("partner_value"))


# The same by comparing all pairs of stations, for five neighbours, in SQL over the readings and directory tables.
NEIGHBOUR_CHECK_SQL = f"""
WITH days AS (
  SELECT station, date, avg(pm2_5_atm_a) AS value, any_value(radians(lat)) AS lat, any_value(radians(lon)) AS lon
  FROM air_readings JOIN ({LATEST_STATION_METADATA_SQL}) USING (station)
  WHERE pm2_5_atm_a IS NOT NULL AND NOT isnan(pm2_5_atm_a) AND lat IS NOT NULL AND lon IS NOT NULL
  GROUP BY station, date
), pairs AS (
  SELECT a.station, a.date, a.value, b.station AS other, b.value AS level,
         2 * {EARTH_KM} * asin(sqrt(least(1, sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))) AS km
  FROM days a JOIN days b ON a.date = b.date AND a.station <> b.station
), ranked AS (SELECT *, row_number() OVER (PARTITION BY station, date ORDER BY km, other) AS place FROM pairs)
SELECT station, date, any_value(value) AS value, CAST(count(*) AS INTEGER) AS neighbours, median(level) AS neighbour_median, max(km) AS farthest_km
FROM ranked WHERE place <= 5 GROUP BY station, date
"""

# Samples of nearest neighbours at most ten minutes apart, by comparing all pairs, in SQL over the readings and directory tables.
TIME_ALIGNED_STATIONS_SQL = f"""
WITH rows AS (
  SELECT row_number() OVER () AS id, station, time_stamp, pm2_5_atm_a AS value FROM air_readings WHERE pm2_5_atm_a IS NOT NULL AND NOT isnan(pm2_5_atm_a)
), places AS (
  SELECT station, radians(lat) AS lat, radians(lon) AS lon FROM ({LATEST_STATION_METADATA_SQL})
  WHERE lat IS NOT NULL AND lon IS NOT NULL AND station IN (SELECT station FROM rows)
), pairs AS (
  SELECT a.station, b.station AS partner,
         2 * {EARTH_KM} * asin(sqrt(least(1, sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))) AS km
  FROM places a JOIN places b ON a.station <> b.station
), nearest AS (SELECT station, partner FROM pairs QUALIFY row_number() OVER (PARTITION BY station ORDER BY km, partner) = 1)
SELECT r.station, r.time_stamp, r.value, n.partner, p.time_stamp AS partner_time, p.value AS partner_value
FROM rows r JOIN nearest n ON r.station = n.station
JOIN rows p ON p.station = n.partner AND p.time_stamp BETWEEN r.time_stamp - INTERVAL 10 MINUTES AND r.time_stamp + INTERVAL 10 MINUTES
QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY abs(epoch_us(p.time_stamp) - epoch_us(r.time_stamp)), p.time_stamp, p.value) = 1
"""
