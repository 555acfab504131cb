"""Late responses folded into a stored archive; all rows are made up for the test."""

import datetime as dt
import json
from pathlib import Path

from airvault.plans.late_samples import merge_late_samples
from airvault.schema import MEASURES, READINGS_SCHEMA
from airvault.sinks.named_files import named_file_key, write_named_files
from airvault.sources.archive import archive_scan
from airvault.sources.tables import TABLE_SCHEMAS

DAY = dt.date(2024, 1, 1)
START = 1704067200  # its first second


def test_latest_response_fills_gaps_once(spark, scratch):
    at = lambda s: dt.datetime(2024, 1, 1) + dt.timedelta(seconds=s)
    stored = [(s, DAY, 1, at(0), *([1.0] * len(MEASURES))) for s in ("s", "s", "other")]
    store, root = f"{scratch}/store", f"{scratch}/store/air-quality"
    write_named_files(spark.createDataFrame(stored, READINGS_SCHEMA), store, f"{scratch}/receipts")
    unasked = Path(named_file_key(root, "unasked", DAY))
    unasked.parent.mkdir(parents=True)
    unasked.write_text("not a Parquet file")  # made up: reading it would fail

    def response(number, station, hour, samples, sensor=1):
        text = json.dumps({"fields": ["time_stamp", "humidity_a"], "data": [[None if t is None else START + t, v] for t, v in samples]})
        return number, station, DAY, sensor, 200, dt.datetime(2024, 1, 2, hour), text

    payloads = spark.createDataFrame([
        response(1, "s", 5, [(0, 9), (60, 2), (60, 3), (None, 7)]),  # the later of two samples at one time
        response(2, "s", 4, [(60, 4), (120, 5)]),  # fetched earlier
        response(3, "s", 6, [(180, 6)], sensor=2),  # a sensor that the day doesn't have
        response(4, "other", 6, [(0, 6)]),
    ], TABLE_SCHEMAS["history_payloads"])
    merged = merge_late_samples(payloads, store)
    expected = [("s", at(0), 1.0, False)] * 2 + [("s", at(60), 3.0, True), ("s", at(120), 5.0, True)]
    assert sorted(tuple(r) for r in merged.select("station", "time_stamp", "humidity_a", "added").collect()) == sorted(expected)
    unasked.unlink()
    assert archive_scan(spark, root).count() == 5
    assert merge_late_samples(payloads, store).isEmpty()
    assert archive_scan(spark, root).count() == 5
