"""Planning a catch-up run: which station-days to request, and from which sensor.

Deployments have no end date, and the first listed deployment of a station
claims every day from its start, so registry order decides the sensor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airvault.functions import date_literal, day_start_epoch
from airvault.schema import API_MEASURE_FIELDS, PARTITION_KEYS
from airvault.sources.history import PARSED_PAYLOADS_SQL
from airvault.sources.listing import INVENTORY_SQL
from airvault.sources.registry import DEPLOYMENT_KEYS_SQL, VALID_DEPLOYMENTS_SQL

SPINE_COLUMNS = ["page_no", "pos", "station", "sensor", "date"]


def deployment_day_spine(valid: DataFrame, today) -> DataFrame:
    """One row per valid deployment and per day from its start to yesterday.

    A deployment dated today or later gives no rows; the filter runs first,
    because ``sequence`` would count down otherwise.
    """
    yesterday = F.date_sub(date_literal(today), 1)
    return (
        valid.filter(F.col("deployment_date") <= yesterday)
        .select("page_no", "pos", "station", "sensor",
                F.explode(F.sequence(F.col("deployment_date"), yesterday)).alias("date"))
    )


def missing_partitions(spine: DataFrame, inventory: DataFrame) -> DataFrame:
    """Spine rows whose station-day is not stored yet."""
    return spine.join(inventory.select(*PARTITION_KEYS), on=PARTITION_KEYS, how="left_anti").select(*SPINE_COLUMNS)


def fetch_plan(missing: DataFrame) -> DataFrame:
    """Each missing station-day, given to the first listed deployment that covers it.

    A min over (page_no, pos) combines map-side, so only one small row per
    station-day and task is shuffled.
    """
    first = F.min(F.struct("page_no", "pos", "sensor")).alias("first")
    return missing.groupBy(*PARTITION_KEYS).agg(first).select(
        "station", "date", "first.sensor", "first.page_no", "first.pos"
    )


def attempted_inventory(inventory: DataFrame, planned_landings: DataFrame) -> DataFrame:
    """Station-days that are stored or were answered, and whether they have a file.

    ``planned_landings`` are parsed responses to planned requests. An answer
    without samples counts as done but leaves no file.
    """
    answered = planned_landings.filter(F.col("reason").isNull()).select("station", "date", (F.col("samples") > 0).alias("has_file"))
    stored = inventory.select("station", "date", F.lit(True).alias("has_file"))
    return stored.unionByName(answered).groupBy("station", "date").agg(F.max("has_file").alias("has_file"))


def day_request_bounds(plan: DataFrame) -> DataFrame:
    """The history request of each planned station-day: the day's UTC bounds and fields."""
    start = day_start_epoch(F.col("date"))
    return plan.select(
        "station", "date", "sensor",
        start.alias("start_timestamp"),
        (start + F.lit(86400)).alias("end_timestamp"),
        F.lit(0).cast("int").alias("average"),
        F.lit(",".join(API_MEASURE_FIELDS)).alias("fields"),
    )


def replacement_refetch(readings: DataFrame, plan: DataFrame, valid: DataFrame) -> DataFrame:
    """Station-days held or planned for another sensor than the one deployed there by then.

    The current sensor is that of the station's latest deployment on or before the
    date, of several on one date the last listed. ``rows`` counts the stored samples
    of ``held_sensor``, 0 for planned days; ``sensor`` is the one to ask instead. Days
    before a station's first deployment have no current sensor and no row.
    """
    stored = readings.groupBy(*PARTITION_KEYS, "sensor").agg(F.count(F.lit(1)).alias("rows"))
    planned = plan.join(stored, PARTITION_KEYS, "left_anti").select(*PARTITION_KEYS, "sensor", F.lit(0).cast("long").alias("rows"))
    held = stored.unionByName(planned).withColumnRenamed("sensor", "held_sensor")
    changes = valid.groupBy("station", "deployment_date").agg(F.max_by("sensor", F.struct("page_no", "pos")).alias("sensor"))
    until = F.lead("deployment_date").over(Window.partitionBy("station").orderBy("deployment_date"))
    spans = changes.withColumn("until", until)
    current = (F.col("date") >= F.col("deployment_date")) & (F.col("until").isNull() | (F.col("date") < F.col("until")))
    return held.join(spans, "station").filter(current & (F.col("held_sensor") != F.col("sensor"))).select(*PARTITION_KEYS, "held_sensor", "sensor", "rows")


def shadowed_deployments(valid: DataFrame, today) -> DataFrame:
    """Valid deployments whose every spine day an earlier listed one already covers.

    Spines all end yesterday, so the earlier deployments of a station cover
    exactly the days from their smallest start on. A deployment is shadowed
    when it has a spine day and an earlier listed one starts no later.
    """
    yesterday = F.date_sub(date_literal(today), 1)
    earlier = Window.partitionBy("station").orderBy("page_no", "pos").rowsBetween(Window.unboundedPreceding, -1)
    return (
        valid.withColumn("_earliest_before", F.min("deployment_date").over(earlier))
        .filter((F.col("deployment_date") <= yesterday) & (F.col("_earliest_before") <= F.col("deployment_date")))
        .select("page_no", "pos", "station", "sensor", "deployment_date")
    )


def landing_counts(payloads: DataFrame, keys=("station", "date", "sensor")) -> DataFrame:
    return payloads.groupBy(*keys).agg(F.count(F.lit(1)).alias("landings"))


def chosen_landings(plan: DataFrame, payloads: DataFrame, first: DataFrame) -> DataFrame:
    """Per planned station-day: how many responses landed and which one the run takes."""
    keys = ["station", "date", "sensor"]
    counts = landing_counts(payloads.join(plan.select(*keys), on=keys, how="left_semi"))
    taken = first.select(*keys, "payload_id", "samples")
    return (
        plan.select(*keys)
        .join(counts, on=keys, how="left")
        .join(taken, on=keys, how="left")
        .select(
            *keys,
            F.coalesce(F.col("landings"), F.lit(0)).cast("long").alias("landings"),
            "payload_id",
            F.coalesce(F.col("samples"), F.lit(0)).cast("long").alias("samples"),
        )
    )


def advance_inventory(inventory: DataFrame, written: DataFrame) -> DataFrame:
    """The inventory plus the station-days this run wrote."""
    return inventory.select(*PARTITION_KEYS).unionByName(written.select(*PARTITION_KEYS)).distinct()


# The deployment day spine for a run on 2024-04-01, in SQL over the page table.
DEPLOYMENT_DAY_SPINE_SQL = f"""
WITH keys AS ({DEPLOYMENT_KEYS_SQL}),
valid AS (
  SELECT * FROM keys
  WHERE station IS NOT NULL AND station <> '' AND sensor IS NOT NULL AND deployment_date IS NOT NULL
)
SELECT page_no, pos, station, sensor,
       CAST(unnest(generate_series(CAST(deployment_date AS TIMESTAMP), TIMESTAMP '2024-03-31', INTERVAL 1 DAY)) AS DATE) AS date
FROM valid WHERE deployment_date <= DATE '2024-03-31'
"""

# Spine days the archive does not hold, in SQL over the page and listing tables.
MISSING_PARTITIONS_SQL = f"""
WITH spine AS ({DEPLOYMENT_DAY_SPINE_SQL}),
inventory AS ({INVENTORY_SQL})
SELECT s.* FROM spine s ANTI JOIN inventory i ON s.station = i.station AND s.date = i.date
"""

# The fetch plan for a run on 2024-04-01, in SQL over the page and listing tables.
FETCH_PLAN_SQL = f"""
WITH missing AS ({MISSING_PARTITIONS_SQL})
SELECT station, date,
       first(sensor ORDER BY page_no, pos) AS sensor,
       first(page_no ORDER BY page_no, pos) AS page_no,
       first(pos ORDER BY page_no, pos) AS pos
FROM missing GROUP BY station, date
"""

# The history request of each planned station-day, in SQL over the page and listing tables.
DAY_REQUEST_BOUNDS_SQL = f"""
WITH plan AS ({FETCH_PLAN_SQL})
SELECT station, date, sensor,
       CAST(epoch(CAST(date AS TIMESTAMP)) AS BIGINT) AS start_timestamp,
       CAST(epoch(CAST(date AS TIMESTAMP)) AS BIGINT) + 86400 AS end_timestamp,
       CAST(0 AS INTEGER) AS average,
       '{",".join(API_MEASURE_FIELDS)}' AS fields
FROM plan
"""

# Deployments whose every spine day an earlier listed deployment of the
# station also has, day by day, in SQL over the page table.
SHADOWED_DEPLOYMENTS_SQL = f"""
WITH spine AS ({DEPLOYMENT_DAY_SPINE_SQL}),
covered AS (
  SELECT s.page_no, s.pos, s.station, s.sensor,
         EXISTS (SELECT 1 FROM spine e WHERE e.station = s.station AND e.date = s.date
                 AND (e.page_no < s.page_no OR (e.page_no = s.page_no AND e.pos < s.pos))) AS cov
  FROM spine s
), shadowed AS (
  SELECT page_no, pos FROM covered GROUP BY page_no, pos HAVING bool_and(cov)
), valid AS (
  SELECT * FROM ({DEPLOYMENT_KEYS_SQL})
  WHERE station IS NOT NULL AND station <> '' AND sensor IS NOT NULL AND deployment_date IS NOT NULL
)
SELECT v.page_no, v.pos, v.station, v.sensor, v.deployment_date
FROM valid v JOIN shadowed s ON v.page_no = s.page_no AND v.pos = s.pos
"""

# Per planned station-day: responses landed and the one the run takes (the
# earliest usable one with samples, ties to the smaller id), in SQL over the
# page, listing and payload tables.
CHOSEN_LANDINGS_SQL = f"""
WITH plan AS ({FETCH_PLAN_SQL}),
counts AS (SELECT station, date, sensor, count(*) AS landings FROM history_payloads GROUP BY station, date, sensor),
eligible AS (
  SELECT station, date, sensor, payload_id, len(data) AS samples,
         row_number() OVER (PARTITION BY station, date, sensor ORDER BY fetched_at, payload_id) AS rn
  FROM ({PARSED_PAYLOADS_SQL}) WHERE reason IS NULL AND len(data) > 0
)
SELECT p.station, p.date, p.sensor, coalesce(c.landings, 0) AS landings, e.payload_id,
       CAST(coalesce(e.samples, 0) AS BIGINT) AS samples
FROM plan p
LEFT JOIN counts c ON p.station = c.station AND p.date = c.date AND p.sensor = c.sensor
LEFT JOIN eligible e ON p.station = e.station AND p.date = e.date AND p.sensor = e.sensor AND e.rn = 1
"""

# Station-days held or planned for a sensor that was replaced by then, in SQL over the page, listing and readings tables.
REPLACEMENT_REFETCH_SQL = f"""
WITH valid AS ({VALID_DEPLOYMENTS_SQL}),
stored AS (SELECT station, date, sensor AS held_sensor, count(*) AS rows FROM air_readings GROUP BY ALL),
held AS (
  SELECT * FROM stored
  UNION ALL SELECT station, date, sensor, 0 FROM ({FETCH_PLAN_SQL}) ANTI JOIN stored USING (station, date)
), latest AS (
  SELECT h.*, v.sensor FROM held h JOIN valid v ON v.station = h.station AND v.deployment_date <= h.date
  QUALIFY row_number() OVER (PARTITION BY h.station, h.date, held_sensor ORDER BY v.deployment_date DESC, page_no DESC, pos DESC) = 1
)
SELECT station, date, held_sensor, sensor, rows FROM latest WHERE held_sensor <> sensor
"""
