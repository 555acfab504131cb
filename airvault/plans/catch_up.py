"""The nightly catch-up run.

plan -> choose landed responses -> decode -> write -> advance inventory ->
publish manifest. The archive itself is the only state: a run lists what is
stored, plans what is missing and writes it, so a stopped or failed run is
finished by simply running again.

The plan is saved before anything is written, because it is computed from
the archive it writes into and a lazy plan would otherwise change under the
write. Each station-day is written whole by one task.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airvault.operators import planning, stations
from airvault.operators.planning import CHOSEN_LANDINGS_SQL
from airvault.schema import DEFAULT_ARCHIVE_PREFIX, DEFAULT_TODAY, PARTITION_KEYS, READINGS_SCHEMA
from airvault.sinks.manifest import DEFAULT_BUCKET_BASE, DEFAULT_GENERATED_AT, manifest_document, publish_manifest
from airvault.sinks.named_files import write_named_files
from airvault.sinks.partitioned import write_partitions
from airvault.sources import directory, history, listing, registry
from airvault.sources.history import LABELLED_SAMPLES_SQL
from airvault.sources.listing import INVENTORY_SQL
from airvault.sources.archive import archive_scan, read_station_days
from airvault.storage import path_exists

log = logging.getLogger(__name__)

PLAN_KEYS = ["station", "date", "sensor"]


class IncompleteRun(RuntimeError):
    """Some planned station-days had only failed responses; the rest were written.

    ``report`` is the folder of the run's report, if it keeps one.
    """

    def __init__(self, message: str, report: str | None = None):
        super().__init__(message)
        self.report = report


@dataclass
class CatchUpResult:
    store_root: str
    archive_root: str
    written_days: DataFrame
    inventory: DataFrame
    quarantine: DataFrame
    rejects: DataFrame
    unfinished: DataFrame
    manifest_path: str
    prefix: str
    layout: str

    def written_rows(self) -> DataFrame:
        """Rows of the station-days this run wrote, read back from the archive.

        With named files no others are opened.
        """
        if self.layout == "named":
            return read_station_days(self.written_days, self.store_root, self.prefix)
        spark = self.written_days.sparkSession
        return archive_scan(spark, self.archive_root).join(self.written_days, on=PARTITION_KEYS, how="left_semi")


def stored_inventory(spark: SparkSession, listing_table: DataFrame | None, store_root: str, prefix: str) -> DataFrame:
    """Stored station-days: those of a listing table plus those of the live archive."""
    parts = []
    if listing_table is not None:
        parts.append(listing.distinct_partitions(listing.partition_inventory(listing_table, prefix)))
    if path_exists(spark, f"{store_root.rstrip('/')}/{prefix}"):
        parts.append(listing.live_inventory(spark, store_root, prefix))
    if not parts:
        return spark.createDataFrame([], "station string, date date")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def run_catch_up(
    spark: SparkSession,
    *,
    registry_pages: DataFrame,
    payloads: DataFrame,
    station_directory: DataFrame,
    store_root: str,
    work_dir: str,
    listing_table: DataFrame | None = None,
    today=DEFAULT_TODAY,
    prefix: str = DEFAULT_ARCHIVE_PREFIX,
    layout: str = "named",
    generated_at: str = DEFAULT_GENERATED_AT,
    bucket_base: str = DEFAULT_BUCKET_BASE,
    raise_on_failure: bool = False,
    manifest_dir: str | None = None,
) -> CatchUpResult:
    """Plan, decode, write and publish one catch-up run.

    ``payloads`` are landed history responses (``history_payloads`` shape).
    For each planned station-day the run takes the first usable response
    with samples for the planned sensor. Unusable responses are kept in a
    quarantine report with their reason; registry records that cannot be
    archived go to a rejects report. ``layout`` is 'named' (one file per
    station-day at the key that the explorer computes, keys inside) or
    'partitioned' (Spark's partition overwrite). With ``raise_on_failure`` the run raises after writing, and before it
    publishes, when a planned day had only failed responses. The manifest goes to
    ``manifest_dir``, by default ``<work_dir>/manifest``.
    """
    work = work_dir.rstrip("/")
    archive_root = f"{store_root.rstrip('/')}/{prefix}"

    keys = registry.deployment_keys(registry.deployments_source(registry_pages))
    registry.registry_rejects(keys).write.mode("overwrite").parquet(f"{work}/rejects")
    valid = registry.valid_deployments(keys)

    inventory = stored_inventory(spark, listing_table, store_root, prefix)
    spine = planning.deployment_day_spine(valid, today)
    plan = planning.fetch_plan(planning.missing_partitions(spine, inventory))
    plan.write.mode("overwrite").parquet(f"{work}/plan")
    plan = spark.read.parquet(f"{work}/plan")

    planned = payloads.join(plan.select(*PLAN_KEYS), on=PLAN_KEYS, how="left_semi")
    landings = history.parse_payloads(planned).select(*history.PAYLOAD_KEYS, "reason", "samples")
    landings.write.mode("overwrite").parquet(f"{work}/landings")
    landings = spark.read.parquet(f"{work}/landings")
    history.payload_quarantine(landings).write.mode("overwrite").parquet(f"{work}/quarantine")
    first = history.first_landings(landings, PLAN_KEYS)
    first.select(*PLAN_KEYS, "payload_id").write.mode("overwrite").parquet(f"{work}/taken")
    taken = spark.read.parquet(f"{work}/taken")

    chosen = history.parse_payloads(planned.join(taken.select("payload_id"), on="payload_id", how="left_semi"))
    rows = history.annotate_readings(chosen)
    if layout == "named":
        write_named_files(rows, store_root, f"{work}/receipts", prefix)
    elif layout == "partitioned":
        write_partitions(rows, archive_root)
    else:
        raise ValueError(f"unknown layout {layout!r}")

    written_days = taken.select(*PARTITION_KEYS).distinct()
    unfinished = plan.join(written_days, on=PARTITION_KEYS, how="left_anti")
    if raise_on_failure:
        failed = landings.filter(~F.col("status").eqNullSafe(200)).join(unfinished, on=PLAN_KEYS, how="left_semi")
        if not failed.isEmpty():
            raise IncompleteRun("some planned station-days had only failed responses; rerun to fetch them")
    advanced = stored_inventory(spark, listing_table, store_root, prefix)
    advanced.write.mode("overwrite").parquet(f"{work}/inventory")
    advanced = spark.read.parquet(f"{work}/inventory")

    first_dep = stations.first_deployment(keys)
    meta = directory.latest_station_metadata(directory.station_metadata_source(station_directory))
    manifest = stations.station_manifest(first_dep, advanced, meta)
    manifest_path = publish_manifest(manifest_document(manifest, generated_at, bucket_base), manifest_dir or f"{work}/manifest")

    result = CatchUpResult(
        store_root=store_root,
        archive_root=archive_root,
        written_days=written_days,
        inventory=advanced,
        quarantine=spark.read.parquet(f"{work}/quarantine"),
        rejects=spark.read.parquet(f"{work}/rejects"),
        unfinished=unfinished,
        manifest_path=manifest_path,
        prefix=prefix,
        layout=layout,
    )
    return result


# The rows a catch-up run on 2024-04-01 writes: the labelled samples of each
# planned station-day's chosen response, in SQL over the page, listing and
# payload tables.
INCREMENTAL_ARCHIVE_SQL = f"""
WITH chosen AS ({CHOSEN_LANDINGS_SQL})
SELECT s.* EXCLUDE (payload_id) FROM ({LABELLED_SAMPLES_SQL}) s
SEMI JOIN chosen c ON s.payload_id = c.payload_id
"""

# The inventory after that run: listed station-days plus those written.
ADVANCE_INVENTORY_SQL = f"""
WITH chosen AS ({CHOSEN_LANDINGS_SQL})
SELECT station, date FROM ({INVENTORY_SQL})
UNION
SELECT station, date FROM chosen WHERE payload_id IS NOT NULL
"""
