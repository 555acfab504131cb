"""The station catalogue: registered and archived stations, their metadata and stored days.

Joins are plain equi-joins on the station id (exact text). Spark's planner
broadcasts a side only when its measured size is under the broadcast limit
and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airvault.functions import display_name, iso_date_text, station_label as _label
from airvault.operators.ranking import global_position
from airvault.sources.listing import INVENTORY_SQL, PARTITION_INVENTORY_SQL
from airvault.sources.directory import LATEST_STATION_METADATA_SQL
from airvault.sources.registry import DEPLOYMENT_KEYS_SQL, has_station


def first_deployment(keys: DataFrame) -> DataFrame:
    """Each station's first listed record, which may not be its earliest."""
    first = F.min(F.struct("page_no", "pos", "deployment_id", "sensor", "deployment_date")).alias("f")
    return keys.filter(has_station()).groupBy("station").agg(first).select(
        "station", "f.page_no", "f.pos", "f.deployment_id", "f.sensor", "f.deployment_date"
    )


def dates_by_station(inventory: DataFrame) -> DataFrame:
    """Each archived station's distinct stored dates, ascending."""
    return inventory.groupBy("station").agg(F.sort_array(F.collect_set("date")).alias("dates"))


def attach_station_dates(first: DataFrame, by_station: DataFrame) -> DataFrame:
    """Registered stations with their stored dates; an empty list, never null, without any."""
    empty = F.array().cast("array<date>")
    return first.select("station").join(by_station, on="station", how="left").select(
        "station", F.coalesce(F.col("dates"), empty).alias("dates")
    )


def enrich_stations(first: DataFrame, latest_meta: DataFrame) -> DataFrame:
    """Registered stations with name, position and elevation; nulls without metadata."""
    return first.select("station").join(latest_meta, on="station", how="left").select(
        "station", "name", "lat", "lon", "elevation"
    )


def orphan_stations(inventory: DataFrame, keys: DataFrame) -> DataFrame:
    """Archived stations that no registry record names, with their stored-day count."""
    registered = keys.filter(has_station()).select("station").distinct()
    return (
        inventory.join(registered, on="station", how="left_anti")
        .groupBy("station").agg(F.countDistinct("date").alias("n_dates"))
    )


def station_manifest(first: DataFrame, inventory: DataFrame, latest_meta: DataFrame) -> DataFrame:
    """Every registered or archived station, as the explorer lists it.

    Registered stations come first from the registry; archived stations the
    registry does not know join them with a null deployment date. Stations
    found only in the metadata are left out.
    """
    by_station = dates_by_station(inventory)
    ids = first.select("station", "deployment_date").join(by_station, on="station", how="full_outer")
    empty = F.array().cast("array<string>")
    return ids.join(latest_meta, on="station", how="left").select(
        F.col("station").alias("id"),
        display_name(F.col("name"), F.col("station")).alias("name"),
        "lat", "lon", "elevation",
        iso_date_text(F.col("deployment_date")).alias("deployment_date"),
        F.coalesce(F.transform("dates", lambda d: iso_date_text(d)), empty).alias("dates"),
    )


def manifest_order(manifest: DataFrame) -> DataFrame:
    """Position of each station in ascending code-point order of ids."""
    return global_position(manifest.select("id"), ["id"])


def station_label(manifest: DataFrame) -> DataFrame:
    return manifest.select("id", _label(F.col("name"), F.col("id"), F.col("dates")).alias("label"))


def station_status(manifest: DataFrame) -> DataFrame:
    return manifest.select(
        "id",
        (F.size("dates") > 0).alias("has_data"),
        (F.col("lat").isNotNull() & F.col("lon").isNotNull()).alias("located"),
    )


def station_bounds(manifest: DataFrame) -> DataFrame:
    """Bounding box of located stations; no row when none is located."""
    located = manifest.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return located.agg(
        F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"),
        F.min("lon").alias("min_lon"), F.max("lon").alias("max_lon"),
        F.count(F.lit(1)).alias("n_located"),
    ).filter(F.col("n_located") > 0)


def default_station(manifest: DataFrame) -> DataFrame:
    """The station the explorer opens with: the first by id with data, else the first."""
    pick = F.min(F.struct((F.size("dates") == 0).alias("no_data"), F.col("id"))).alias("p")
    return manifest.agg(pick).filter(F.col("p").isNotNull()).select(
        F.col("p.id").alias("id"), (~F.col("p.no_data")).alias("has_data")
    )


def station_lookup(requests: DataFrame, manifest: DataFrame) -> DataFrame:
    """Each request's manifest entry; unknown station ids give nothing."""
    entries = manifest.select(F.col("id"), "name", F.size("dates").alias("n_dates"))
    return requests.select("request_id", F.col("station").alias("id")).join(entries, on="id", how="inner").select(
        "request_id", "id", "name", "n_dates"
    )


def station_coverage(inventory: DataFrame) -> DataFrame:
    return inventory.groupBy("station").agg(
        F.countDistinct("date").alias("days"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )


def coverage_gaps(inventory: DataFrame) -> DataFrame:
    """Runs of missing days strictly between each station's first and last stored day."""
    days = inventory.select("station", "date").distinct()
    nxt = F.lead("date").over(Window.partitionBy("station").orderBy("date"))
    return (
        days.withColumn("_next", nxt)
        .filter(F.datediff(F.col("_next"), F.col("date")) > 1)
        .select(
            "station",
            F.date_add(F.col("date"), 1).alias("gap_start"),
            F.date_sub(F.col("_next"), 1).alias("gap_end"),
            (F.datediff(F.col("_next"), F.col("date")) - 1).cast("int").alias("days"),
        )
    )


def archive_storage_by_station(inventory_files: DataFrame) -> DataFrame:
    """Data files, bytes and stored days of each station."""
    return inventory_files.groupBy("station").agg(
        F.count("path").alias("files"), F.sum("size").cast("long").alias("bytes"), F.countDistinct("date").alias("days")
    )


_EDGE_SPACE = r"^[ \t\r\n]+|[ \t\r\n]+$"


def _trimmed(col):
    return F.regexp_replace(col, _EDGE_SPACE, "")


def station_id_variants(keys: DataFrame, inventory: DataFrame) -> DataFrame:
    """Registry ids that match a known station only after trimming or case folding."""
    known = inventory.select(F.col("station").alias("known_station")).distinct()
    known = known.withColumn("_norm", F.lower(_trimmed(F.col("known_station"))))
    ids = keys.filter(has_station()).select("station").distinct()
    ids = ids.join(known.select(F.col("known_station").alias("station")), on="station", how="left_anti")
    ids = ids.withColumn("_norm", F.lower(_trimmed(F.col("station"))))
    kind = (
        F.when(_trimmed(F.col("station")) == F.col("known_station"), F.lit("space"))
        .when(F.lower(F.col("station")) == F.lower(F.col("known_station")), F.lit("case"))
        .otherwise(F.lit("both"))
    )
    return ids.join(known, on="_norm", how="inner").select("station", "known_station", kind.alias("kind"))


# The station manifest in SQL over the page, listing and directory tables.
STATION_MANIFEST_SQL = f"""
WITH keys AS ({DEPLOYMENT_KEYS_SQL}),
inventory AS ({INVENTORY_SQL}),
first_dep AS (
  SELECT station, first(deployment_date ORDER BY page_no, pos) AS deployment_date
  FROM keys WHERE station IS NOT NULL AND station <> '' GROUP BY station
), by_station AS (
  SELECT station, list(CAST(date AS VARCHAR) ORDER BY date) AS dates FROM inventory GROUP BY station
), meta AS (
  SELECT station, last(name ORDER BY pos) AS name, last(latitude ORDER BY pos) AS lat,
         last(longitude ORDER BY pos) AS lon, last(elevation ORDER BY pos) AS elevation
  FROM station_directory WHERE station IS NOT NULL AND station <> '' GROUP BY station
), ids AS (
  SELECT coalesce(f.station, b.station) AS id, f.deployment_date, b.dates
  FROM first_dep f FULL OUTER JOIN by_station b ON f.station = b.station
)
SELECT ids.id, coalesce(nullif(m.name, ''), ids.id) AS name, m.lat, m.lon, m.elevation,
       CAST(ids.deployment_date AS VARCHAR) AS deployment_date,
       coalesce(ids.dates, CAST([] AS VARCHAR[])) AS dates
FROM ids LEFT JOIN meta m ON ids.id = m.station
"""

# Stored days, first and last date per station, in SQL over the listing table.
STATION_COVERAGE_SQL = f"""
WITH inventory AS ({INVENTORY_SQL})
SELECT station, count(*) AS days, min(date) AS first_date, max(date) AS last_date
FROM inventory GROUP BY station
"""

# Runs of missing days between stored days, in SQL over the listing table.
COVERAGE_GAPS_SQL = f"""
WITH inventory AS ({INVENTORY_SQL}),
nxt AS (SELECT station, date, lead(date) OVER (PARTITION BY station ORDER BY date) AS next_date FROM inventory)
SELECT station, CAST(date + 1 AS DATE) AS gap_start, CAST(next_date - 1 AS DATE) AS gap_end,
       CAST(next_date - date - 1 AS INTEGER) AS days
FROM nxt WHERE next_date - date > 1
"""

# Each archived station's stored dates, ascending, in SQL over the listing table
# (as ISO text, the form the comparison uses for dates inside lists).
DATES_BY_STATION_SQL = f"""
WITH inventory AS ({INVENTORY_SQL})
SELECT station, list(CAST(date AS VARCHAR) ORDER BY date) AS dates FROM inventory GROUP BY station
"""

# Archived stations that no registry record names, in SQL over the page and listing tables.
ORPHAN_STATIONS_SQL = f"""
WITH keys AS ({DEPLOYMENT_KEYS_SQL}),
inventory AS ({INVENTORY_SQL})
SELECT station, count(*) AS n_dates FROM inventory
WHERE station NOT IN (SELECT station FROM keys WHERE station IS NOT NULL AND station <> '')
GROUP BY station
"""

# Data files, bytes and stored days per station, in SQL over the listing table.
ARCHIVE_STORAGE_BY_STATION_SQL = f"""
WITH files AS ({PARTITION_INVENTORY_SQL})
SELECT station, count(*) AS files, CAST(sum(size) AS BIGINT) AS bytes, count(DISTINCT date) AS days
FROM files GROUP BY station
"""

# Each station's first listed record, in SQL over the page table.
FIRST_DEPLOYMENT_SQL = f"""
WITH keys AS ({DEPLOYMENT_KEYS_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station ORDER BY page_no, pos) AS rn
  FROM keys WHERE station IS NOT NULL AND station <> ''
)
SELECT station, page_no, pos, deployment_id, sensor, deployment_date FROM ranked WHERE rn = 1
"""

# Registered stations with their latest metadata, in SQL over the page and directory tables.
ENRICH_STATIONS_SQL = f"""
WITH first_dep AS ({FIRST_DEPLOYMENT_SQL}),
meta AS ({LATEST_STATION_METADATA_SQL})
SELECT f.station, m.name, m.lat, m.lon, m.elevation
FROM first_dep f LEFT JOIN meta m ON f.station = m.station
"""

# Whether each manifest station has data and a position, in SQL over the three tables.
STATION_STATUS_SQL = f"""
WITH manifest AS ({STATION_MANIFEST_SQL})
SELECT id, len(dates) > 0 AS has_data, lat IS NOT NULL AND lon IS NOT NULL AS located FROM manifest
"""

# The bounding box of located manifest stations, in SQL over the three tables.
STATION_BOUNDS_SQL = f"""
WITH manifest AS ({STATION_MANIFEST_SQL})
SELECT min(lat) AS min_lat, max(lat) AS max_lat, min(lon) AS min_lon, max(lon) AS max_lon, count(*) AS n_located
FROM manifest WHERE lat IS NOT NULL AND lon IS NOT NULL
HAVING count(*) > 0
"""

# Display labels of manifest stations, in SQL over the three tables.
STATION_LABEL_SQL = f"""
WITH manifest AS ({STATION_MANIFEST_SQL})
SELECT id, name || ' (' || id || ')' || CASE WHEN len(dates) = 0 THEN ' — no data' ELSE '' END AS label
FROM manifest
"""

# Manifest stations in byte order of their ids, in SQL over the three tables.
MANIFEST_ORDER_SQL = f"""
WITH manifest AS ({STATION_MANIFEST_SQL})
SELECT id, CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS position FROM manifest
"""

# The station the explorer opens with, in SQL over the three tables.
DEFAULT_STATION_SQL = f"""
WITH manifest AS ({STATION_MANIFEST_SQL})
SELECT id, len(dates) > 0 AS has_data FROM manifest
ORDER BY len(dates) > 0 DESC, id LIMIT 1
"""

# Registered stations with their stored dates (ISO text), in SQL over the page and listing tables.
ATTACH_STATION_DATES_SQL = f"""
WITH first_dep AS ({FIRST_DEPLOYMENT_SQL}),
by_station AS ({DATES_BY_STATION_SQL})
SELECT f.station, coalesce(b.dates, CAST([] AS VARCHAR[])) AS dates
FROM first_dep f LEFT JOIN by_station b ON f.station = b.station
"""

# Registry ids equal to a known station only after trimming edge spaces, tabs
# and line breaks or folding case, in SQL over the page and listing tables.
STATION_ID_VARIANTS_SQL = rf"""
WITH keys AS ({DEPLOYMENT_KEYS_SQL}),
known AS (SELECT DISTINCT station AS k FROM ({INVENTORY_SQL})),
ids AS (
  SELECT DISTINCT station AS s FROM keys
  WHERE station IS NOT NULL AND station <> '' AND station NOT IN (SELECT k FROM known)
)
SELECT s AS station, k AS known_station,
       CASE WHEN regexp_replace(s, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') = k THEN 'space'
            WHEN lower(s) = lower(k) THEN 'case' ELSE 'both' END AS kind
FROM ids JOIN known
  ON lower(regexp_replace(s, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) = lower(regexp_replace(k, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'))
"""

# Each request's station resolved to its manifest entry, in SQL over the request and manifest tables.
STATION_LOOKUP_SQL = f"""
WITH manifest AS ({STATION_MANIFEST_SQL})
SELECT r.request_id, m.id, m.name, CAST(len(m.dates) AS INTEGER) AS n_dates
FROM view_requests r JOIN manifest m ON r.station = m.id
"""
