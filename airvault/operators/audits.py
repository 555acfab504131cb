"""Audits of the archive and its inputs, and display renderings of stored values.

These report; they never change the archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airvault.functions import day_start_epoch, epoch_millis, format_cell, utc_date, utc_iso_z, utc_text
from airvault.schema import MEASURES, PARTITION_KEYS, READING_COLUMNS, c, measure_hashes
from airvault.sources.history import PARSED_PAYLOADS_SQL
from airvault.sources.listing import INVENTORY_SQL

# Relative standard deviation asked of the distinct-count sketches: well
# inside a 5% error bound.
SKETCH_RSD = 0.01


def out_of_day_samples(readings: DataFrame) -> DataFrame:
    """Samples whose time is before their stored day or at/after the next midnight."""
    secs = F.unix_micros(F.col("time_stamp"))
    start = day_start_epoch(F.col("date")) * F.lit(1_000_000)
    side = F.when(secs < start, F.lit("before")).when(secs >= start + F.lit(86_400_000_000), F.lit("after"))
    return readings.select("station", "date", "sensor", "time_stamp", side.alias("side")).filter(F.col("side").isNotNull())


def repeated_samples(readings: DataFrame) -> DataFrame:
    """Rows stored more than once, equal in all 36 columns, nulls equal to nulls.

    Rows are counted by their keys, time and two 64-bit hashes of the measures
    and of which ones are null, so one scan suffices and no measure is shuffled.
    """
    keys = ["station", "date", "sensor", "time_stamp"]
    return (
        readings.select(*keys, *measure_hashes()).groupBy(*keys, "first", "second").agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
        .select(*keys, "copies")
    )


def late_payloads(parsed: DataFrame, inventory: DataFrame) -> DataFrame:
    """Landed responses for station-days the archive already holds."""
    return parsed.join(inventory.select(*PARTITION_KEYS), on=PARTITION_KEYS, how="left_semi").select(
        "payload_id", "station", "date", "sensor", "fetched_at", F.col("reason").isNull().alias("usable")
    )


def listing_archive_reconcile(inventory: DataFrame, readings: DataFrame) -> DataFrame:
    """Station-days the listing shows without rows, or rows hold without a listed file."""
    listed = inventory.select(*PARTITION_KEYS).distinct().withColumn("_l", F.lit(True))
    stored = readings.select(*PARTITION_KEYS).distinct().withColumn("_s", F.lit(True))
    both = listed.join(stored, on=PARTITION_KEYS, how="full_outer")
    side = F.when(F.col("_s").isNull(), F.lit("listed_only")).when(F.col("_l").isNull(), F.lit("stored_only"))
    return both.select(*PARTITION_KEYS, side.alias("side")).filter(F.col("side").isNotNull())


def approx_station_coverage(readings: DataFrame) -> DataFrame:
    """Per station: sketched distinct days and the row count."""
    return readings.groupBy("station").agg(
        F.approx_count_distinct("date", SKETCH_RSD).cast("double").alias("days_est"),
        F.count(F.lit(1)).cast("double").alias("rows_est"),
    )


def approx_station_day_count(readings: DataFrame) -> DataFrame:
    """Sketched distinct stations, station-days and sensors of the whole archive."""
    return readings.agg(
        F.approx_count_distinct("station", SKETCH_RSD).cast("double").alias("stations_est"),
        F.approx_count_distinct(F.struct("station", "date"), SKETCH_RSD).cast("double").alias("station_days_est"),
        F.approx_count_distinct("sensor", SKETCH_RSD).cast("double").alias("sensors_est"),
    )


def measure_values(readings: DataFrame) -> DataFrame:
    """Distinct values across the 32 measure columns, null included once.

    One scan: the 32 values of a row are exploded and deduplicated with a
    map-side partial aggregate before the shuffle.
    """
    values = F.explode(F.array(*[c(m) for m in MEASURES])).alias("value")
    return readings.select(values).distinct()


def format_cells(values: DataFrame) -> DataFrame:
    return values.select("value", format_cell(F.col("value")).alias("text"))


def timestamp_render(readings: DataFrame) -> DataFrame:
    times = readings.select("time_stamp").distinct()
    return times.select(
        "time_stamp",
        epoch_millis(F.col("time_stamp")).alias("ts_ms"),
        utc_text(F.col("time_stamp")).alias("time_text"),
        utc_iso_z(F.col("time_stamp")).alias("iso_z"),
    )


def numeric_coercion(readings: DataFrame) -> DataFrame:
    sensors = readings.select("sensor").distinct()
    return sensors.select("sensor", F.col("sensor").cast("double").alias("sensor_double"))


# Samples outside their stored day, in SQL over the readings table.
OUT_OF_DAY_SAMPLES_SQL = """
SELECT station, date, sensor, time_stamp,
       CASE WHEN epoch_us(time_stamp) < (date - DATE '1970-01-01') * 86400000000 THEN 'before' ELSE 'after' END AS side
FROM air_readings
WHERE epoch_us(time_stamp) < (date - DATE '1970-01-01') * 86400000000
   OR epoch_us(time_stamp) >= (date - DATE '1970-01-01' + 1) * 86400000000
"""

# Rows stored more than once, in SQL over the readings table.
REPEATED_SAMPLES_SQL = f"""
SELECT station, date, sensor, time_stamp, count(*) AS copies
FROM air_readings
GROUP BY {", ".join(READING_COLUMNS)}
HAVING count(*) > 1
"""


def daily_measure_summary(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per station-day and chartable measure: samples with a value, min, max and mean.

    All 32 measures are aggregated in one wide pass per station-day (partial
    aggregates combine map-side), and only the small result is unpivoted and
    joined to the measure catalogue; the planner broadcasts the catalogue
    when its measured size allows.
    """
    aggs = []
    for m in MEASURES:
        aggs += [
            F.count(c(m)).alias(f"{m}__n"), F.min(c(m)).alias(f"{m}__min"),
            F.max(c(m)).alias(f"{m}__max"), F.avg(c(m)).alias(f"{m}__mean"),
        ]
    wide = readings.groupBy(*PARTITION_KEYS).agg(*aggs)
    long = wide.select(
        *PARTITION_KEYS,
        F.explode(F.array(*[
            F.struct(F.lit(m).alias("variable"), F.col(f"{m}__n").alias("samples"), F.col(f"{m}__min").alias("min_value"),
                     F.col(f"{m}__max").alias("max_value"), F.col(f"{m}__mean").alias("mean_value"))
            for m in MEASURES
        ])).alias("s"),
    ).select(*PARTITION_KEYS, "s.*")
    chartable = catalog.filter(F.col("chartable")).select("variable", "label", "unit")
    return long.join(chartable, on="variable", how="inner").select(
        "station", "date", "variable", "label", "unit",
        F.col("samples").cast("long").alias("samples"), "min_value", "max_value", "mean_value",
    )


# Station-days only the listing or only the readings hold, in SQL over both tables.
LISTING_ARCHIVE_RECONCILE_SQL = f"""
WITH listed AS ({INVENTORY_SQL}),
stored AS (SELECT DISTINCT station, date FROM air_readings)
SELECT l.station, l.date, 'listed_only' AS side FROM listed l ANTI JOIN stored s ON l.station = s.station AND l.date = s.date
UNION ALL
SELECT s.station, s.date, 'stored_only' AS side FROM stored s ANTI JOIN listed l ON l.station = s.station AND l.date = s.date
"""

# Each distinct sample time as epoch milliseconds and UTC texts, in SQL over the readings table.
TIMESTAMP_RENDER_SQL = """
SELECT DISTINCT time_stamp, epoch_ms(time_stamp) AS ts_ms,
       strftime(time_stamp, '%Y-%m-%d %H:%M:%S') AS time_text,
       strftime(time_stamp, '%Y-%m-%dT%H:%M:%SZ') AS iso_z
FROM air_readings
"""

# Each distinct sensor id as a double, in SQL over the readings table.
NUMERIC_COERCION_SQL = """
SELECT DISTINCT sensor, CAST(sensor AS DOUBLE) AS sensor_double FROM air_readings
"""

# Landed responses for station-days the listing already holds, in SQL over both tables.
LATE_PAYLOADS_SQL = f"""
WITH parsed AS ({PARSED_PAYLOADS_SQL}),
inventory AS ({INVENTORY_SQL})
SELECT payload_id, station, date, sensor, fetched_at, reason IS NULL AS usable
FROM parsed p SEMI JOIN inventory i ON p.station = i.station AND p.date = i.date
"""


def channel_agreement(readings: DataFrame, limit: float = 0.5, least: int = 10) -> DataFrame:
    """Whether a sensor's two channels agree, for each station-day and quantity.

    ``gap`` is the channels' summed difference relative to their mean level, over
    rows with both. A channel is dead without values and stuck when at least
    ``least`` values are all equal while the other's vary; channels diverge when
    the gap exceeds ``limit``.
    """
    quantities = [name[:-2] for name in MEASURES if name.endswith("_a")]
    value = lambda name: F.nanvl(F.col(name), F.lit(None).cast("double"))
    totals = []
    for q in quantities:
        a, b = value(f"{q}_a"), value(f"{q}_b")
        totals.append(F.struct(
            F.lit(q).alias("quantity"), F.count(a).alias("n_a"), F.count(b).alias("n_b"),
            (F.min(a) == F.max(a)).alias("flat_a"), (F.min(b) == F.max(b)).alias("flat_b"),
            F.sum(F.abs(a - b)).alias("apart"), F.sum(F.when(a.isNotNull() & b.isNotNull(), (F.abs(a) + F.abs(b)) / 2)).alias("level"),
        ).alias(q))
    days = readings.groupBy("station", "date").agg(*totals)
    rows = days.select("station", "date", F.explode(F.array(*quantities)).alias("q")).select("station", "date", "q.*")
    gap = F.when(F.col("level") == 0, 0.0).otherwise(F.col("apart") / F.nullif("level", F.lit(0.0)))
    verdict = (
        F.when((F.col("n_a") == 0) & (F.col("n_b") == 0), "no_data")
        .when(F.col("n_a") == 0, "dead_a").when(F.col("n_b") == 0, "dead_b")
        .when((F.col("n_a") >= least) & F.col("flat_a") & ~F.col("flat_b"), "stuck_a")
        .when((F.col("n_b") >= least) & F.col("flat_b") & ~F.col("flat_a"), "stuck_b")
        .when(F.col("gap").isNull(), "unpaired").when(F.col("gap") > limit, "diverging").otherwise("agree")
    )
    return rows.withColumn("gap", gap).select("station", "date", "quantity", "n_a", "n_b", "gap", verdict.alias("verdict"))


def smoke_episodes(readings: DataFrame, limit: float = 15.0) -> DataFrame:
    """Runs of consecutive stored days whose mean pm2_5_atm_a is at least ``limit``.

    Readings are summed up by day first. ``mean`` is over all values of the
    episode, and ``peak_at`` the earliest time of its largest value.
    """
    value = F.col("pm2_5_atm_a")
    highest = F.max(F.struct(value.alias("value"), (-F.unix_micros("time_stamp")).alias("before"))).alias("top")
    days = (
        readings.filter(value.isNotNull() & ~F.isnan(value)).groupBy(*PARTITION_KEYS)
        .agg(F.sum(value).alias("total"), F.count(value).alias("n"), highest)
        .filter(F.col("total") / F.col("n") >= limit)
    )
    # Consecutive days keep the same distance from their rank.
    rank = F.row_number().over(Window.partitionBy("station").orderBy("date"))
    return days.withColumn("run", F.date_sub("date", rank)).groupBy("station", "run").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count(F.lit(1)).cast("int").alias("days"),
        (F.sum("total") / F.sum("n")).alias("mean"), F.max("top").alias("top"),
    ).select("station", "start_date", "end_date", "days", "mean", F.col("top.value").alias("peak"), F.timestamp_micros(-F.col("top.before")).alias("peak_at"))


def clean_readings(readings: DataFrame) -> DataFrame:
    """Readings without the values of stuck channels, under the UTC day of their time, each once."""
    stuck = channel_agreement(readings).filter(F.col("verdict").startswith("stuck_"))
    channel = F.concat("quantity", F.substring("verdict", 6, 2))
    blanked = stuck.groupBy(*PARTITION_KEYS).agg(F.collect_set(channel).alias("stuck"))
    kept = lambda m: F.when(~F.coalesce(F.array_contains("stuck", F.lit(m)), F.lit(False)), c(m)).alias(m)
    rows = readings.join(blanked, on=PARTITION_KEYS, how="left")
    rows = rows.select("station", utc_date(F.col("time_stamp")).alias("date"), "sensor", "time_stamp", *(kept(m) for m in MEASURES))
    return rows.distinct().select(*READING_COLUMNS)
