"""Streaming runs over small landed listings: results, and restarts that repeat nothing."""

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from airvault.plans.catch_up import run_catch_up
from airvault.sources.archive import archive_scan
from airvault.sources.tables import read_table
from airvault.streaming import runs
from tests.helpers import spark_rows


def land(spark, folder, rows):
    df = spark.createDataFrame(rows, "path string, size long, last_modified timestamp")
    df.coalesce(1).write.mode("append").parquet(folder)


def test_inventory_stream_restarts_without_repeats(spark, scratch):
    landing, inv, cp = f"{scratch}/landing", f"{scratch}/inventory", f"{scratch}/cp"
    t = dt.datetime(2024, 1, 2)
    land(spark, landing, [
        ("air-quality/station=a/date=2024-01-01/a_2024-01-01.parquet", 10, t),
        ("air-quality/station=a/date=2024-01-01/second.parquet", 10, t),
        ("air-quality/station=a/date=2024-01-01/_SUCCESS", 0, t),
    ])
    first = runs.stream_inventory(spark, landing, inv, cp)
    assert sorted((r.station, r.date.day) for r in first.collect()) == [("a", 1)]
    land(spark, landing, [
        ("air-quality/station=a/date=2024-01-01/a_2024-01-01.parquet", 10, t),
        ("air-quality/station=b/date=2024-01-03/b_2024-01-03.parquet", 10, t),
    ])
    again = runs.stream_inventory(spark, landing, inv, cp)
    assert sorted((r.station, r.date.day) for r in again.collect()) == [("a", 1), ("b", 3)]
    again = runs.stream_inventory(spark, landing, inv, cp)
    assert again.count() == 2


def test_manifest_refresh_after_each_batch(spark, scratch):
    import json

    registry = spark.createDataFrame(
        [(0, dt.datetime(2024, 4, 1), json.dumps({"records": [{"fields": {"Registration ID": 1, "Station ID": ["a"], "Deployment Date": "2024-01-01"}}]}))],
        "page_no long, fetched_at timestamp, body string",
    )
    directory = spark.createDataFrame([(0, "a", "Alpha", 45.0, -110.0, 900.0, "AQ")],
                                      "pos long, station string, name string, latitude double, longitude double, elevation double, network string")
    landing = f"{scratch}/landing"
    land(spark, landing, [("air-quality/station=z/date=2024-01-01/z_2024-01-01.parquet", 10, dt.datetime(2024, 1, 2))])
    path = runs.stream_manifest_refresh(spark, landing, f"{scratch}/run", registry, directory)
    doc = json.load(open(path))
    assert [(s["id"], s["dates"]) for s in doc["stations"]] == [("a", []), ("z", ["2024-01-01"])]
    land(spark, landing, [("air-quality/station=a/date=2024-01-05/a_2024-01-05.parquet", 10, dt.datetime(2024, 1, 6))])
    path = runs.stream_manifest_refresh(spark, landing, f"{scratch}/run", registry, directory)
    doc = json.load(open(path))
    assert [(s["id"], s["dates"]) for s in doc["stations"]] == [("a", ["2024-01-05"]), ("z", ["2024-01-01"])]


def test_archive_stream_takes_up_later_nights(spark, sf0001, scratch):
    payloads = read_table(spark, sf0001, "history_payloads")
    tables = {"registry_pages": read_table(spark, sf0001, "registry_pages"), "station_directory": read_table(spark, sf0001, "station_directory"),
              "listing_table": read_table(spark, sf0001, "archive_listing")}
    early = F.col("payload_id") % 3 > 0  # some responses land before their day is planned
    night = lambda today: runs.stream_archive(spark, f"{scratch}/landing", f"{scratch}/run", f"{scratch}/store", today=today, **tables)
    payloads.where(early).coalesce(1).write.parquet(f"{scratch}/landing")
    first = night("2024-03-28").select("station", "date").distinct().count()
    half_saved = Path(f"{scratch}/run/plan/start=1")  # as a start leaves it that was stopped while saving its plan
    half_saved.mkdir()
    (half_saved / "part-0.parquet").write_text("")
    payloads.where(~early).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
    both = night("2024-04-01")
    ordered = payloads.withColumn("fetched_at", F.when(early, F.lit(dt.datetime(2024, 1, 1))).otherwise(F.lit(dt.datetime(2024, 1, 2))))
    once = run_catch_up(spark, payloads=ordered, store_root=f"{scratch}/once", work_dir=f"{scratch}/work", today="2024-04-01", **tables)
    days = both.select("station", "date").distinct()
    assert days.count() > first > 0
    assert spark_rows(days) == spark_rows(once.written_days.select("station", "date"))
    assert both.count() > 0 and archive_scan(spark, once.archive_root).join(days, ["station", "date"], "left_anti").count() == 0
