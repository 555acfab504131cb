"""Physical plans: pushed filters, pruned columns and partitions, no Python in the reads."""

import datetime as dt
from pathlib import Path

from airvault import jobs
from airvault.schema import READINGS_SCHEMA
from airvault.sinks.named_files import write_named_files
from airvault.sources.archive import archive_scan, read_station_days, station_time_filter


def plan_text(df):
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_filters_and_columns_reach_the_scan(spark, sf001):
    df = jobs.station_time_filter(spark, sf001).select("station", "time_stamp")
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(station), IsNotNull(time_stamp), EqualTo(station,kestrelflat)" in text
    assert "ReadSchema: struct<station:string,time_stamp:timestamp>" in text


def test_only_chosen_files_are_opened(spark, scratch):
    days = [dt.date(2024, 1, d) for d in (1, 2, 3)]
    rows = [(s, day, 1, dt.datetime.combine(day, dt.time(1))) + (1.0,) * 32 for s in ("s'1", "s2") for day in days]
    write_named_files(spark.createDataFrame(rows, READINGS_SCHEMA), f"{scratch}/store", f"{scratch}/receipts")
    wanted = [("s'1", days[0]), ("s2", days[1]), ("s2", days[1]), ("s9", days[1]), (None, days[1])]
    for file in Path(f"{scratch}/store").rglob("*.parquet"):
        if not any(file.name == f"{s}_{day}.parquet" for s, day in wanted):
            file.write_text("not a Parquet file")  # made up: reading it would fail
    found = read_station_days(spark.createDataFrame(wanted, "station string, date date"), f"{scratch}/store")
    assert sorted((r.station, r.date) for r in found.collect()) == [("s'1", days[0]), ("s2", days[1])]


def test_registry_is_parsed_once(spark, sf0001):
    assert plan_text(jobs.valid_deployments(spark, sf0001)).count("from_json") == 4
    assert plan_text(jobs.fetch_plan(spark, sf0001)).count("from_json") == 4


def test_responses_are_parsed_once(spark, sf0001):
    assert plan_text(jobs.decode_history(spark, sf0001)).count("from_json") == 1


def test_repeated_samples_shuffle_no_measures(spark, sf0001):
    text = plan_text(jobs.repeated_samples(spark, sf0001))
    assert text.count("Scan parquet") == 2  # once in the tree, once in the details
    assert not any("pm2_5" in part.split("Arguments")[0] for part in text.split(") Exchange\n")[1:])


def test_reads_stay_in_the_jvm(spark, sf001):
    for name in ["fetch_plan", "station_manifest", "decode_history", "page_rows", "row_search", "time_order", "repeated_samples"]:
        text = plan_text(getattr(jobs, name)(spark, sf001))
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "MapInArrow" not in text, name
