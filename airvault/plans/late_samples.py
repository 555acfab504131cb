"""Folding responses that landed late into days the archive already holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airvault.functions import epoch_seconds_to_utc
from airvault.schema import DEFAULT_ARCHIVE_PREFIX, MEASURES, PARTITION_KEYS, READING_COLUMNS
from airvault.sinks.named_files import write_named_files
from airvault.sources import history
from airvault.sources.archive import read_station_days
from airvault.sources.history import LABELLED_SAMPLES_SQL
from airvault.storage import shared_work_dir, written

SAMPLE_KEYS = ["station", "date", "sensor", "time_stamp"]


def missed_samples(archive: DataFrame, payloads: DataFrame) -> DataFrame:
    """Samples of stored station-days and sensors that the archive lacks.

    Of several with the same station, day, sensor and time, the one of the
    response fetched last counts (then the larger payload_id, then the last in
    its data), so neither the order of responses nor a repeated merge matters.
    """
    known = archive.select(*SAMPLE_KEYS[:3]).distinct()
    late = history.usable(history.parse_payloads(payloads.join(known, SAMPLE_KEYS[:3], "left_semi")))
    rows = history.decode_rows(late, carry=(*SAMPLE_KEYS[:3], "fetched_at", "payload_id"), place="place")
    rows = rows.withColumn("time_stamp", epoch_seconds_to_utc(F.col("epoch_s"))).filter(F.col("time_stamp").isNotNull())
    new = rows.join(archive.select(*SAMPLE_KEYS), SAMPLE_KEYS, "left_anti")
    last = F.max_by(F.struct(*MEASURES), F.struct("fetched_at", "payload_id", "place"))
    return new.groupBy(*SAMPLE_KEYS).agg(last.alias("measures")).select(*SAMPLE_KEYS, "measures.*")


def merge_late_samples(payloads: DataFrame, store_root: str, prefix: str = DEFAULT_ARCHIVE_PREFIX) -> DataFrame:
    """Add missed samples to an archive with one named file for each station-day.

    Only files of station-days that responses landed for are opened, and only
    those that gain samples are replaced. Returns all rows of the replaced ones,
    with ``added`` true for new rows.
    """
    archive = written(read_station_days(payloads, store_root, prefix), "answered-days")
    new = written(missed_samples(archive, payloads), "missed-samples")
    stored = archive.join(new.select(*PARTITION_KEYS).distinct(), PARTITION_KEYS, "left_semi")
    merged = stored.select(*READING_COLUMNS, F.lit(False).alias("added")).unionByName(new.select(*READING_COLUMNS, F.lit(True).alias("added")))
    write_named_files(merged.drop("added"), store_root, shared_work_dir(payloads.sparkSession, "receipts"), prefix)
    return merged


# Rows of station-days that gain samples, in SQL over the readings and payload tables, where no response repeats a time.
MERGED_DAYS_SQL = f"""
WITH late AS (
  SELECT s.*, fetched_at FROM ({LABELLED_SAMPLES_SQL}) s JOIN history_payloads USING (payload_id)
  WHERE (s.station, s.date, s.sensor) IN (SELECT (station, date, sensor) FROM air_readings) AND time_stamp IS NOT NULL
), new AS (
  SELECT * EXCLUDE (payload_id, fetched_at) FROM late ANTI JOIN air_readings USING (station, date, sensor, time_stamp)
  QUALIFY row_number() OVER (PARTITION BY station, date, sensor, time_stamp ORDER BY fetched_at DESC, payload_id DESC) = 1
)
SELECT {", ".join(READING_COLUMNS)}, false AS added FROM air_readings SEMI JOIN new USING (station, date)
UNION ALL SELECT {", ".join(READING_COLUMNS)}, true FROM new
"""
