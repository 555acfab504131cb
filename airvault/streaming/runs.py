"""Recurring runs as Structured Streaming queries.

Sources are folders of Parquet files that land in arrival order (history
responses, or object-listing records). Each query keeps its progress in a
checkpoint folder, so a restart resumes after the last committed batch.
Batch side effects are idempotent per batch id: a replayed batch rewrites
exactly what its first attempt wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airvault.operators import planning, stations
from airvault.plans.catch_up import PLAN_KEYS, stored_inventory
from airvault.schema import DEFAULT_ARCHIVE_PREFIX, DEFAULT_TODAY, PARTITION_KEYS
from airvault.sinks.manifest import DEFAULT_BUCKET_BASE, DEFAULT_GENERATED_AT, manifest_document, publish_manifest
from airvault.sinks.named_files import write_named_files
from airvault.sources import directory, history, listing, registry
from airvault.sources.archive import read_station_days
from airvault.sources.tables import TABLE_SCHEMAS
from airvault.storage import checkpoint_base, path_exists


def run_available(stream_writer) -> None:
    """Run a stream until it has handled all that landed before it started."""
    q = stream_writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def stored_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The rows that all batches stored under a folder."""
    full = schema + ", batch_id long"
    if not path_exists(spark, folder):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(folder)


def write_batch(rows: DataFrame, folder: str, batch_id: int) -> None:
    """Store a batch's rows under its number, in place of an earlier try's."""
    rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("batch_id").parquet(folder)


def stream_inventory(
    spark: SparkSession,
    landing_dir: str,
    inventory_dir: str,
    checkpoint_dir: str,
    prefix: str = DEFAULT_ARCHIVE_PREFIX,
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Keep the set of stored station-days current from streamed object records.

    Keys are deduplicated in the stream's state and appended to a Parquet
    sink, whose commit log makes each batch land once even after a restart.
    """
    objects = (
        spark.readStream.schema(TABLE_SCHEMAS["archive_listing"])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )
    keys = listing.partition_inventory(objects, prefix).select(*PARTITION_KEYS).dropDuplicates(PARTITION_KEYS)
    run_available(
        keys.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint_dir).option("path", inventory_dir)
    )
    return spark.read.schema("station string, date date").parquet(inventory_dir)


def stream_manifest_refresh(
    spark: SparkSession,
    landing_dir: str,
    work_dir: str,
    registry_pages: DataFrame,
    station_directory: DataFrame,
    prefix: str = DEFAULT_ARCHIVE_PREFIX,
    generated_at: str = DEFAULT_GENERATED_AT,
    bucket_base: str = DEFAULT_BUCKET_BASE,
    max_files_per_trigger: int = 1,
) -> str:
    """Rewrite the manifest after every batch of streamed archive objects.

    Each batch saves its station-days under its batch id; the manifest is then
    rebuilt from all saved batches. Returns the manifest path.
    """
    work = work_dir.rstrip("/")
    keys = registry.deployment_keys(registry.deployments_source(registry_pages))
    first = stations.first_deployment(keys)
    meta = directory.latest_station_metadata(directory.station_metadata_source(station_directory))
    seen_dir = f"{work}/inventory"
    manifest_dir = f"{work}/manifest"

    def refresh(batch: DataFrame, batch_id: int) -> None:
        days = listing.partition_inventory(batch, prefix).select(*PARTITION_KEYS).distinct()
        write_batch(days, seen_dir, batch_id)
        inventory = stored_batches(spark, seen_dir, "station string, date date").select(*PARTITION_KEYS).distinct()
        manifest = stations.station_manifest(first, inventory, meta)
        publish_manifest(manifest_document(manifest, generated_at, bucket_base), manifest_dir)

    objects = (
        spark.readStream.schema(TABLE_SCHEMAS["archive_listing"])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )
    run_available(objects.writeStream.foreachBatch(refresh).option("checkpointLocation", f"{work}/checkpoint"))
    return f"{manifest_dir}/manifest.json"


def stream_archive(
    spark: SparkSession,
    landing_dir: str,
    work_dir: str,
    store_root: str,
    registry_pages: DataFrame,
    station_directory: DataFrame,
    listing_table: DataFrame | None = None,
    today=DEFAULT_TODAY,
    prefix: str = DEFAULT_ARCHIVE_PREFIX,
    generated_at: str = DEFAULT_GENERATED_AT,
    bucket_base: str = DEFAULT_BUCKET_BASE,
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Archive landed responses as they arrive; returns the rows written.

    Each start adds the station-days that are missing by then to the saved plan.
    In each batch the first usable response with samples for a planned
    station-day that no earlier batch wrote is decoded and written as a whole
    station-day. Responses that match no plan yet are kept, and the next start
    looks at them first. Unusable responses go to a quarantine report, and the
    manifest is republished.
    """
    work = work_dir.rstrip("/")
    keys = registry.deployment_keys(registry.deployments_source(registry_pages))
    plan_dir = f"{work}/plan"
    checkpoint_base(spark)
    stored = stored_inventory(spark, listing_table, store_root, prefix).checkpoint()
    spine = planning.deployment_day_spine(registry.valid_deployments(keys), today)
    missing = planning.fetch_plan(planning.missing_partitions(spine, stored)).select(*PLAN_KEYS)
    # A start that was stopped while saving its plan left no _SUCCESS; its number is used again.
    starts = 0
    while path_exists(spark, f"{plan_dir}/start={starts}/_SUCCESS"):
        starts += 1
    plans = [f"{plan_dir}/start={k}" for k in range(starts + 1)]
    read_plan = spark.read.schema("station string, date date, sensor bigint")
    if starts:
        missing = missing.join(read_plan.parquet(*plans[:-1]).select(*PARTITION_KEYS), on=PARTITION_KEYS, how="left_anti").select(*PLAN_KEYS)
    missing.write.mode("overwrite").parquet(plans[-1])
    plan = read_plan.parquet(*plans)
    first_dep = stations.first_deployment(keys)
    meta = directory.latest_station_metadata(directory.station_metadata_source(station_directory))
    written_dir = f"{work}/written"
    quarantine_dir = f"{work}/quarantine"
    waiting_dir = f"{work}/waiting"

    def archive_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        unplanned = batch.join(plan, on=PLAN_KEYS, how="left_anti").join(stored, on=PARTITION_KEYS, how="left_anti")
        write_batch(unplanned.select(batch.columns), waiting_dir, batch_id)
        earlier = stored_batches(spark, written_dir, "station string, date date").filter(F.col("batch_id") < batch_id)
        planned = (
            batch.join(plan, on=PLAN_KEYS, how="left_semi")
            .join(earlier.select(*PARTITION_KEYS), on=PARTITION_KEYS, how="left_anti")
        )
        landings = history.parse_payloads(planned)
        write_batch(history.payload_quarantine(landings), quarantine_dir, batch_id)
        first = history.first_landings(landings, PLAN_KEYS)
        write_named_files(history.annotate_readings(first), store_root, f"{work}/receipts/{batch_id}", prefix)
        write_batch(first.select(*PARTITION_KEYS), written_dir, batch_id)
        written = stored_batches(spark, written_dir, "station string, date date").select(*PARTITION_KEYS)
        manifest = stations.station_manifest(first_dep, stored.unionByName(written).distinct(), meta)
        publish_manifest(manifest_document(manifest, generated_at, bucket_base), f"{work}/manifest")
        batch.unpersist()

    if starts:
        columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in TABLE_SCHEMAS["history_payloads"])
        done = stored_batches(spark, written_dir, "station string, date date").select(*PARTITION_KEYS)
        kept = stored_batches(spark, waiting_dir, columns).drop("batch_id").join(plan, on=PLAN_KEYS, how="left_semi").join(done, on=PARTITION_KEYS, how="left_anti")
        archive_batch(kept.select(*TABLE_SCHEMAS["history_payloads"].names).checkpoint(), -starts)
    payloads = (
        spark.readStream.schema(TABLE_SCHEMAS["history_payloads"])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )
    run_available(payloads.writeStream.foreachBatch(archive_batch).option("checkpointLocation", f"{work}/checkpoint"))
    written = stored_batches(spark, written_dir, "station string, date date").select(*PARTITION_KEYS).distinct()
    return read_station_days(written, store_root, prefix)
