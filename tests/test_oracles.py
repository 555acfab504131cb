"""Queries against their SQL statements, run by DuckDB over the same tables."""

import duckdb
import pytest

from airvault import jobs
from airvault.plans import catch_up
from airvault.operators import audits, explorer, planning, stations
from airvault.sources import archive, directory, history, listing, registry
from tests.helpers import date_columns, pandas_rows, spark_rows

TABLES = ["registry_pages", "station_directory", "history_payloads", "air_readings", "archive_listing", "view_requests", "measure_catalog"]

CASES = [
    ("fetch_plan", planning.FETCH_PLAN_SQL),
    ("replacement_refetch", planning.REPLACEMENT_REFETCH_SQL),
    ("deployment_day_spine", planning.DEPLOYMENT_DAY_SPINE_SQL),
    ("missing_partitions", planning.MISSING_PARTITIONS_SQL),
    ("partition_inventory", listing.PARTITION_INVENTORY_SQL),
    ("dates_by_station", stations.DATES_BY_STATION_SQL),
    ("deployments_source", registry.DEPLOYMENTS_SOURCE_SQL),
    ("repeated_registry_records", registry.REPEATED_REGISTRY_RECORDS_SQL),
    ("deployment_keys", registry.DEPLOYMENT_KEYS_SQL),
    ("valid_deployments", registry.VALID_DEPLOYMENTS_SQL),
    ("first_deployment", stations.FIRST_DEPLOYMENT_SQL),
    ("station_metadata_source", directory.STATION_METADATA_SOURCE_SQL),
    ("latest_station_metadata", directory.LATEST_STATION_METADATA_SQL),
    ("enrich_stations", stations.ENRICH_STATIONS_SQL),
    ("station_status", stations.STATION_STATUS_SQL),
    ("station_bounds", stations.STATION_BOUNDS_SQL),
    ("station_label", stations.STATION_LABEL_SQL),
    ("registry_rejects", registry.REGISTRY_REJECTS_SQL),
    ("day_request_bounds", planning.DAY_REQUEST_BOUNDS_SQL),
    ("date_range_filter", explorer.DATE_RANGE_FILTER_SQL),
    ("explorer_request_rows", explorer.EXPLORER_REQUEST_ROWS_SQL),
    ("load_summary", explorer.LOAD_SUMMARY_SQL),
    ("page_rows", explorer.PAGE_ROWS_SQL),
    ("shadowed_deployments", planning.SHADOWED_DEPLOYMENTS_SQL),
    ("station_id_variants", stations.STATION_ID_VARIANTS_SQL),
    ("timestamp_render", audits.TIMESTAMP_RENDER_SQL),
    ("payload_quarantine", history.PAYLOAD_QUARANTINE_SQL),
    ("decode_history", history.DECODE_HISTORY_SQL),
    ("annotate_readings", history.ANNOTATE_READINGS_SQL),
    ("chosen_landings", planning.CHOSEN_LANDINGS_SQL),
    ("incremental_archive", catch_up.INCREMENTAL_ARCHIVE_SQL),
    ("advance_inventory", catch_up.ADVANCE_INVENTORY_SQL),
    ("station_lookup", stations.STATION_LOOKUP_SQL),
    ("archive_scan", archive.ARCHIVE_SCAN_SQL),
    ("epoch_to_utc", history.EPOCH_TO_UTC_SQL),
    ("select_measures", history.SELECT_MEASURES_SQL),
    ("late_payloads", audits.LATE_PAYLOADS_SQL),
    ("numeric_coercion", audits.NUMERIC_COERCION_SQL),
    ("variable_series", explorer.VARIABLE_SERIES_SQL),
    ("manifest_order", stations.MANIFEST_ORDER_SQL),
    ("default_station", stations.DEFAULT_STATION_SQL),
    ("attach_station_dates", stations.ATTACH_STATION_DATES_SQL),
    ("parse_partition_path", listing.PARSE_PARTITION_PATH_SQL),
    ("partition_path", archive.PARTITION_PATH_SQL),
    ("listing_archive_reconcile", audits.LISTING_ARCHIVE_RECONCILE_SQL),
    ("orphan_stations", stations.ORPHAN_STATIONS_SQL),
    ("archive_storage_by_station", stations.ARCHIVE_STORAGE_BY_STATION_SQL),
    ("station_manifest", stations.STATION_MANIFEST_SQL),
    ("distinct_partitions", listing.DISTINCT_PARTITIONS_SQL),
    ("station_coverage", stations.STATION_COVERAGE_SQL),
    ("coverage_gaps", stations.COVERAGE_GAPS_SQL),
    ("out_of_day_samples", audits.OUT_OF_DAY_SAMPLES_SQL),
    ("repeated_samples", audits.REPEATED_SAMPLES_SQL),
    ("station_time_filter", archive.STATION_TIME_FILTER_SQL),
    ("recent_days_window", explorer.RECENT_DAYS_WINDOW_SQL),
    ("time_order", explorer.TIME_ORDER_SQL),
]


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, data_root, folder_name, name, sql):
    folder = f"{data_root}/{folder_name}"
    got = getattr(jobs, name)(spark, folder)
    expected = duck(folder).execute(sql).df()
    assert spark_rows(got) == pandas_rows(expected, got.columns, date_columns(got))
