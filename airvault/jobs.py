"""Runnable reports and reads over one folder of input tables.

Each function takes a session and the folder that holds the input tables
(``<dir>/<table>.parquet``) and returns a DataFrame. They wire the readers
in ``airvault.sources`` to the operators; nothing here is specific to one
data set.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airvault.operators import audits, charts, explorer, fronts, levels, neighbours, planning, stations, summaries
from airvault.schema import DEFAULT_ARCHIVE_PREFIX, DEFAULT_TODAY
from airvault.sources import archive, directory, history, listing, registry
from airvault.sources.tables import read_table

DEFAULT_STATION = "kestrelflat"
DEFAULT_LO = "2024-02-10 00:00:00"
DEFAULT_HI = "2024-02-11 00:00:00"


class Inputs:
    """Lazily built inputs and shared intermediate frames of one tables folder."""

    def __init__(self, spark: SparkSession, tables_dir: str, prefix: str = DEFAULT_ARCHIVE_PREFIX):
        self.spark = spark
        self.tables_dir = tables_dir
        self.prefix = prefix

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def records(self) -> DataFrame:
        return registry.deployments_source(self.table("registry_pages"))

    @cached_property
    def keys(self) -> DataFrame:
        return registry.deployment_keys(self.records)

    @cached_property
    def valid(self) -> DataFrame:
        return registry.valid_deployments(self.keys)

    @cached_property
    def files(self) -> DataFrame:
        return listing.partition_inventory(self.table("archive_listing"), self.prefix)

    @cached_property
    def inventory(self) -> DataFrame:
        return listing.distinct_partitions(self.files)

    @cached_property
    def metadata(self) -> DataFrame:
        return directory.station_metadata_source(self.table("station_directory"))

    @cached_property
    def latest_meta(self) -> DataFrame:
        return directory.latest_station_metadata(self.metadata)

    @cached_property
    def first(self) -> DataFrame:
        return stations.first_deployment(self.keys)

    @cached_property
    def manifest(self) -> DataFrame:
        return stations.station_manifest(self.first, self.inventory, self.latest_meta)

    @cached_property
    def parsed(self) -> DataFrame:
        return history.parse_payloads(self.table("history_payloads"))

    @cached_property
    def readings(self) -> DataFrame:
        return archive.readings_table(self.table("air_readings"))

    @cached_property
    def stored(self) -> DataFrame:
        return explorer.stored_dates(self.readings)

    @cached_property
    def request_dates(self) -> DataFrame:
        return explorer.request_dates(explorer.resolve_requests(self.table("view_requests"), self.stored))

    @cached_property
    def request_rows(self) -> DataFrame:
        return explorer.request_rows(self.request_dates, self.readings)

    def plan(self, today=DEFAULT_TODAY) -> DataFrame:
        spine = planning.deployment_day_spine(self.valid, today)
        return planning.fetch_plan(planning.missing_partitions(spine, self.inventory))


# Registry and planning


def deployments_source(spark, tables_dir):
    return Inputs(spark, tables_dir).records


def deployment_keys(spark, tables_dir):
    return Inputs(spark, tables_dir).keys


def valid_deployments(spark, tables_dir):
    return Inputs(spark, tables_dir).valid


def registry_rejects(spark, tables_dir):
    return registry.registry_rejects(Inputs(spark, tables_dir).keys)


def repeated_registry_records(spark, tables_dir):
    return registry.repeated_registry_records(Inputs(spark, tables_dir).records)


def deployment_day_spine(spark, tables_dir, today=DEFAULT_TODAY):
    return planning.deployment_day_spine(Inputs(spark, tables_dir).valid, today)


def missing_partitions(spark, tables_dir, today=DEFAULT_TODAY):
    i = Inputs(spark, tables_dir)
    return planning.missing_partitions(planning.deployment_day_spine(i.valid, today), i.inventory)


def fetch_plan(spark, tables_dir, today=DEFAULT_TODAY):
    return Inputs(spark, tables_dir).plan(today)


def day_request_bounds(spark, tables_dir, today=DEFAULT_TODAY):
    return planning.day_request_bounds(Inputs(spark, tables_dir).plan(today))


def shadowed_deployments(spark, tables_dir, today=DEFAULT_TODAY):
    return planning.shadowed_deployments(Inputs(spark, tables_dir).valid, today)


def replacement_refetch(spark, tables_dir, today=DEFAULT_TODAY):
    """Station-days to fetch again because their sensor had been replaced."""
    i = Inputs(spark, tables_dir)
    return planning.replacement_refetch(i.readings, i.plan(today), i.valid)


def chosen_landings(spark, tables_dir, today=DEFAULT_TODAY):
    i = Inputs(spark, tables_dir)
    plan = i.plan(today)
    keys = ["station", "date", "sensor"]
    planned = i.table("history_payloads").join(plan.select(*keys), on=keys, how="left_semi")
    landings = history.parse_payloads(planned).select(*history.PAYLOAD_KEYS, "reason", "samples")
    first = history.first_landings(landings, keys)
    return planning.chosen_landings(plan, i.table("history_payloads"), first)


# Listing and inventory


def parse_partition_path(spark, tables_dir):
    return listing.parse_partition_path(read_table(spark, tables_dir, "archive_listing"))


def partition_inventory(spark, tables_dir):
    return Inputs(spark, tables_dir).files


def distinct_partitions(spark, tables_dir):
    return Inputs(spark, tables_dir).inventory


def dates_by_station(spark, tables_dir):
    return stations.dates_by_station(Inputs(spark, tables_dir).inventory)


def station_coverage(spark, tables_dir):
    return stations.station_coverage(Inputs(spark, tables_dir).inventory)


def coverage_gaps(spark, tables_dir):
    return stations.coverage_gaps(Inputs(spark, tables_dir).inventory)


def archive_storage_by_station(spark, tables_dir):
    return stations.archive_storage_by_station(Inputs(spark, tables_dir).files)


def listing_archive_reconcile(spark, tables_dir):
    i = Inputs(spark, tables_dir)
    return audits.listing_archive_reconcile(i.inventory, i.readings)


# Station catalogue and manifest


def station_metadata_source(spark, tables_dir):
    return Inputs(spark, tables_dir).metadata


def latest_station_metadata(spark, tables_dir):
    return Inputs(spark, tables_dir).latest_meta


def first_deployment(spark, tables_dir):
    return Inputs(spark, tables_dir).first


def attach_station_dates(spark, tables_dir):
    i = Inputs(spark, tables_dir)
    return stations.attach_station_dates(i.first, stations.dates_by_station(i.inventory))


def enrich_stations(spark, tables_dir):
    i = Inputs(spark, tables_dir)
    return stations.enrich_stations(i.first, i.latest_meta)


def orphan_stations(spark, tables_dir):
    i = Inputs(spark, tables_dir)
    return stations.orphan_stations(i.inventory, i.keys)


def station_manifest(spark, tables_dir):
    return Inputs(spark, tables_dir).manifest


def manifest_order(spark, tables_dir):
    return stations.manifest_order(Inputs(spark, tables_dir).manifest)


def station_label(spark, tables_dir):
    return stations.station_label(Inputs(spark, tables_dir).manifest)


def station_status(spark, tables_dir):
    return stations.station_status(Inputs(spark, tables_dir).manifest)


def station_bounds(spark, tables_dir):
    return stations.station_bounds(Inputs(spark, tables_dir).manifest)


def default_station(spark, tables_dir):
    return stations.default_station(Inputs(spark, tables_dir).manifest)


def station_lookup(spark, tables_dir):
    i = Inputs(spark, tables_dir)
    return stations.station_lookup(i.table("view_requests"), i.manifest)


def station_id_variants(spark, tables_dir):
    i = Inputs(spark, tables_dir)
    return stations.station_id_variants(i.keys, i.inventory)


# Landed history responses


def decode_history(spark, tables_dir):
    return history.decode_history(Inputs(spark, tables_dir).parsed)


def payload_quarantine(spark, tables_dir):
    return history.payload_quarantine(Inputs(spark, tables_dir).parsed)


def select_measures(spark, tables_dir):
    return history.select_measures(Inputs(spark, tables_dir).parsed)


def epoch_to_utc(spark, tables_dir):
    return history.epoch_to_utc(Inputs(spark, tables_dir).parsed)


def annotate_readings(spark, tables_dir):
    return history.annotate_readings(history.usable(Inputs(spark, tables_dir).parsed))


def late_payloads(spark, tables_dir):
    i = Inputs(spark, tables_dir)
    return audits.late_payloads(i.parsed, i.inventory)


# Archive reads and audits


def archive_scan(spark, tables_dir):
    return Inputs(spark, tables_dir).readings


def station_time_filter(spark, tables_dir, station=DEFAULT_STATION, lo=DEFAULT_LO, hi=DEFAULT_HI):
    return archive.station_time_filter(Inputs(spark, tables_dir).readings, station, lo, hi)


def out_of_day_samples(spark, tables_dir):
    return audits.out_of_day_samples(Inputs(spark, tables_dir).readings)


def repeated_samples(spark, tables_dir):
    return audits.repeated_samples(Inputs(spark, tables_dir).readings)


def approx_station_coverage(spark, tables_dir):
    return audits.approx_station_coverage(Inputs(spark, tables_dir).readings)


def approx_station_day_count(spark, tables_dir):
    return audits.approx_station_day_count(Inputs(spark, tables_dir).readings)


def format_cells(spark, tables_dir):
    return audits.format_cells(audits.measure_values(Inputs(spark, tables_dir).readings))


def timestamp_render(spark, tables_dir):
    return audits.timestamp_render(Inputs(spark, tables_dir).readings)


def numeric_coercion(spark, tables_dir):
    return audits.numeric_coercion(Inputs(spark, tables_dir).readings)


def partition_path(spark, tables_dir, base="air-quality/"):
    from airvault.functions import partition_path as path_of

    stored = Inputs(spark, tables_dir).stored
    return stored.select("station", "date", path_of(base, stored["station"], stored["date"]).alias("path"))


# Explorer


def recent_days_window(spark, tables_dir):
    return explorer.recent_days_window(Inputs(spark, tables_dir).stored)


def date_range_filter(spark, tables_dir):
    return explorer.date_range_filter(Inputs(spark, tables_dir).request_dates)


def explorer_request_rows(spark, tables_dir):
    return explorer.explorer_request_rows(Inputs(spark, tables_dir).request_rows)


def load_summary(spark, tables_dir):
    i = Inputs(spark, tables_dir)
    return explorer.load_summary(i.request_dates, i.readings)


def variable_series(spark, tables_dir):
    i = Inputs(spark, tables_dir)
    return explorer.for_each_request(explorer.variable_series(explorer.asked_rows(i.request_dates, i.readings, "variable")))


def chart_downsampling(spark, tables_dir, points=100):
    """Each request's series with few enough points to draw."""
    i = Inputs(spark, tables_dir)
    shown = explorer.shared_dates(i.request_dates, "variable")
    rows = explorer.request_rows(explorer.dates_once(shown, "variable"), i.readings)
    return charts.thin_series(explorer.variable_series(rows, "date"), points, shown)


def page_rows(spark, tables_dir):
    i = Inputs(spark, tables_dir)
    shown = explorer.shared_dates(i.request_dates)
    return explorer.page_rows(explorer.request_rows(explorer.dates_once(shown), i.readings), shown=shown)


def row_search(spark, tables_dir):
    i = Inputs(spark, tables_dir)
    searching = i.request_dates.filter(F.col("search").isNotNull())
    return explorer.for_each_request(explorer.row_search(explorer.asked_rows(searching, i.readings, "search", searchable=True)))


def explorer_rows(spark, tables_dir):
    return explorer.explorer_rows(Inputs(spark, tables_dir).readings)


def time_order(spark, tables_dir):
    return explorer.time_order(Inputs(spark, tables_dir).readings)


# Writing runs. Each gets a fresh folder under the session's checkpoint folder.


def catch_up(spark, tables_dir, today=DEFAULT_TODAY, layout="named", work_dir=None):
    """Run the nightly catch-up over the tables folder into a fresh store."""
    from airvault.plans.catch_up import run_catch_up
    from airvault.storage import shared_work_dir

    work = work_dir or shared_work_dir(spark, "catch-up")
    i = Inputs(spark, tables_dir)
    return run_catch_up(
        spark,
        registry_pages=i.table("registry_pages"),
        payloads=i.table("history_payloads"),
        station_directory=i.table("station_directory"),
        listing_table=i.table("archive_listing"),
        store_root=f"{work}/store",
        work_dir=f"{work}/run",
        today=today,
        layout=layout,
    )


def incremental_archive(spark, tables_dir, today=DEFAULT_TODAY):
    """Rows the nightly catch-up writes, read back from the archive it wrote."""
    return catch_up(spark, tables_dir, today).written_rows()


def advance_inventory(spark, tables_dir, today=DEFAULT_TODAY):
    """The inventory after the catch-up: stored station-days plus those written."""
    return catch_up(spark, tables_dir, today).inventory


def named_file_sink(spark, tables_dir, base=DEFAULT_ARCHIVE_PREFIX):
    """Write the first usable landing of each station-day as one named file; receipts."""
    from airvault.sinks.named_files import write_named_files
    from airvault.storage import shared_work_dir

    work = shared_work_dir(spark, "named-files")
    first = history.parse_first_landings(read_table(spark, tables_dir, "history_payloads"), ["station", "date"])
    rows = history.annotate_readings(first)
    return write_named_files(rows, f"{work}/store", f"{work}/receipts", base)


def manifest_sink(spark, tables_dir, generated_at=None, bucket_base=None):
    """Publish the manifest JSON document and read it back as one row."""
    from airvault.sinks.manifest import (
        DEFAULT_BUCKET_BASE, DEFAULT_GENERATED_AT, manifest_document, publish_manifest,
    )
    from airvault.sources.manifest import MANIFEST_SCHEMA
    from airvault.storage import shared_work_dir

    doc = manifest_document(
        Inputs(spark, tables_dir).manifest,
        generated_at or DEFAULT_GENERATED_AT,
        bucket_base or DEFAULT_BUCKET_BASE,
    )
    path = publish_manifest(doc, shared_work_dir(spark, "manifest"))
    return spark.read.schema(MANIFEST_SCHEMA).option("multiLine", True).json(path)


def daily_measure_summary(spark, tables_dir):
    """Per station-day statistics of each chartable measure, for charts over long ranges."""
    i = Inputs(spark, tables_dir)
    return audits.daily_measure_summary(i.readings, i.table("measure_catalog"))


def channel_agreement(spark, tables_dir):
    """Per station-day and quantity, whether the two channels agree or one is dead, stuck or diverging."""
    return audits.channel_agreement(Inputs(spark, tables_dir).readings)


def smoke_episodes(spark, tables_dir, limit=15.0):
    """Each station's runs of smoky days, with their length and peak."""
    return audits.smoke_episodes(Inputs(spark, tables_dir).readings, limit)


def smoke_fronts(spark, tables_dir, limit=15.0, km=250.0, least=2):
    """Regional smoke events: smoky days of stations close in space and time."""
    i = Inputs(spark, tables_dir)
    return fronts.smoke_fronts(i.readings, i.latest_meta, limit, km, least)


def neighbour_check(spark, tables_dir, k=5):
    """Each station-day's fine-dust level beside that of the k nearest reporting stations."""
    i = Inputs(spark, tables_dir)
    return neighbours.neighbour_check(i.readings, i.latest_meta, k)


def time_aligned_stations(spark, tables_dir, minutes=10):
    """Each station's samples beside its nearest neighbour's at about the same time."""
    i = Inputs(spark, tables_dir)
    return neighbours.time_aligned_stations(i.readings, i.latest_meta, minutes)


def spike_filter(spark, tables_dir, hours=3, factor=3, floor=5, least=5):
    """Samples that jump out of the hours around them."""
    return levels.spike_filter(Inputs(spark, tables_dir).readings, hours, factor, floor, least)


def hourly_nowcast(spark, tables_dir):
    """Each station's fine-dust level per hour, as public maps average it."""
    return levels.hourly_nowcast(Inputs(spark, tables_dir).readings)


def channel_change_points(spark, tables_dir, penalty=0.5):
    """When a sensor's two channels began or ceased to disagree."""
    return levels.channel_change_points(channel_agreement(spark, tables_dir), penalty)


def stored_measure_quantiles(spark, tables_dir):
    """Store a summary of every station-day, then answer each request from these alone."""
    from airvault.storage import shared_work_dir

    i = Inputs(spark, tables_dir)
    path = shared_work_dir(spark, "summaries")
    summaries.daily_summaries(i.readings).write.parquet(path)
    return summaries.measure_quantiles(i.table("view_requests"), spark.read.parquet(path))


def cleaned_archive(spark, tables_dir):
    """Write a cleaned copy of the archive by station and day, sorted by time, and read it back."""
    from airvault.sinks.partitioned import write_partitions
    from airvault.storage import shared_work_dir

    root = f"{shared_work_dir(spark, 'cleaned')}/{DEFAULT_ARCHIVE_PREFIX}"
    write_partitions(audits.clean_readings(Inputs(spark, tables_dir).readings), root)
    return archive.archive_rows(spark, root)


def monthly_archive(spark, tables_dir, today=DEFAULT_TODAY):
    """Copy the archive into one file per station and month, fold the nightly catch-up in, and list the files."""
    from airvault.sinks.monthly import write_months
    from airvault.storage import shared_work_dir

    work = shared_work_dir(spark, "monthly")
    copied = write_months(Inputs(spark, tables_dir).readings, f"{work}/copy", f"{work}/copied")
    folded = write_months(incremental_archive(spark, tables_dir, today), f"{work}/copy", f"{work}/folded", fold=True)
    untouched = copied.join(folded, ["station", "month"], "left_anti").withColumn("rewritten", F.lit(False))
    return untouched.unionByName(folded.withColumn("rewritten", F.lit(True)))


def attempted_inventory(spark, tables_dir, today=DEFAULT_TODAY):
    """Station-days that need no further request, those that came back empty included."""
    i = Inputs(spark, tables_dir)
    planned = i.table("history_payloads").join(i.plan(today), on=["station", "date", "sensor"], how="left_semi")
    return planning.attempted_inventory(i.inventory, history.parse_payloads(planned))
