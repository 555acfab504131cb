"""Spikes, hourly averages, change points and samples of neighbours, against plain versions."""

import datetime as dt
import random

import duckdb
import numpy as np
import pandas as pd
import pytest

from airvault import jobs
from airvault.operators import levels, neighbours
from airvault.schema import MEASURES, READINGS_SCHEMA


def rows_by(frame, keys):
    for name in frame.columns:
        if "date" in name:
            frame[name] = frame[name].astype(str).str[:10]
        elif isinstance(frame[name].dtype, pd.DatetimeTZDtype):
            frame[name] = frame[name].dt.tz_convert(None)
    return frame.sort_values(keys, ignore_index=True)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", [("spike_filter", levels.SPIKE_FILTER_SQL), ("hourly_nowcast", levels.HOURLY_NOWCAST_SQL), ("time_aligned_stations", neighbours.TIME_ALIGNED_STATIONS_SQL)])
def test_equals_sql(spark, data_root, folder, name, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in ("air_readings", "station_directory"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_root}/{folder}/{table}.parquet')")
    expected = con.execute(sql).df()
    found = getattr(jobs, name)(spark, f"{data_root}/{folder}").toPandas()
    keys = [key for key in ("station", "hour", "time_stamp", "sensor", "value") if key in found.columns]
    assert len(expected) and found.columns.tolist() == expected.columns.tolist()
    pd.testing.assert_frame_equal(rows_by(found, keys), rows_by(expected, keys), check_dtype=False, rtol=1e-9)


def readings(spark, samples):
    """Made-up samples of (station, minute of 2024, pm2_5_atm_a)."""
    time = lambda minute: dt.datetime(2024, 1, 1) + dt.timedelta(minutes=minute)
    return spark.createDataFrame([(s, dt.date(2024, 1, 1), 1, time(at), *(v if m == "pm2_5_atm_a" else None for m in MEASURES)) for s, at, v in samples], READINGS_SCHEMA)


def test_spikes_across_midnight(spark):
    level = lambda at: 90.0 if at == 1439 else 80.0 if at in (1441, 1600) else 10.0 + at % 3
    rows = [("s", at, level(at)) for at in range(1380, 1500)] + [("s", 1600, 80.0), ("s", 1460, float("nan")), ("s", 1461, None), ("t", 1439, 90.0)]
    found = levels.spike_filter(readings(spark, rows), hours=1).collect()
    assert sorted((r.station, r.value) for r in found) == [("s", 80.0), ("s", 90.0)]
    assert levels.spike_filter(readings(spark, [])).isEmpty()


def test_spikes_of_a_busy_station(spark):
    """Made-up day of 60,000 samples: windows of 15,000 values or more, too many to hold or sort for each sample."""
    rng = np.random.default_rng(5)
    level = rng.normal(20, 4, 60_000).round(2)
    level[::6000] += 80
    second = np.arange(60_000) * 86_400 // 60_000
    frame = pd.DataFrame({"at": second, "pm2_5_atm_a": level})
    rows = spark.createDataFrame(frame).selectExpr("'s' station", "date'2024-01-01' date", "1L sensor", "timestamp_seconds(1704067200 + at) time_stamp", "pm2_5_atm_a")
    found = {(int(r.time_stamp.timestamp()) - 1704067200, r.value): (r.median, r.spread) for r in levels.spike_filter(rows).collect()}
    expected = {}
    for k in np.flatnonzero(np.abs(level - 20) > 14):
        near = level[(second >= second[k] - 10_800) & (second <= second[k] + 10_800)]
        middle = np.median(near)
        spread = np.median(np.abs(near - middle))
        if abs(level[k] - middle) > 3 * levels.NORMAL_SPREAD * spread:
            expected[second[k], level[k]] = (middle, spread)
    checked = {key: value for key, value in found.items() if abs(key[1] - 20) > 14}
    assert len(expected) >= 10 and checked.keys() == expected.keys()
    assert np.allclose([checked[key] for key in expected], list(expected.values()))


def slow_total(values, begins, penalty):
    parts = np.split(values, begins[1:])
    return sum(((part - part.mean()) ** 2).sum() + penalty for part in parts)


def test_segments_are_the_best_of_all():
    rng = np.random.default_rng(4)
    for n in range(1, 10):
        for _ in range(12):
            values = rng.choice([0.0, 0.1, 1.0, 1.3], n) + rng.normal(0, 0.05, n)
            choices = [[0, *(k for k in range(1, n) if mask >> k - 1 & 1)] for mask in range(2 ** (n - 1))]
            best = min(slow_total(values, choice, 0.3) for choice in choices)
            assert slow_total(values, levels.best_segments(values, 0.3), 0.3) == pytest.approx(best, abs=1e-9)


def test_planted_changes_are_found_on_their_day(spark):
    rng, day = random.Random(6), lambda k: dt.date(2024, 1, 1) + dt.timedelta(days=k)
    gaps = {"steady": [0.2] * 60, "noisy": [0.2 + rng.uniform(-0.05, 0.05) for _ in range(60)], "changed": [0.1] * 25 + [1.1] * 20 + [0.3] * 15, "once": [0.4]}
    rows = [("s", name, day(k), gap) for name, values in gaps.items() for k, gap in enumerate(values)] + [("s", "changed", day(70), None), ("s", "silent", day(1), None)]
    rng.shuffle(rows)
    agreement = spark.createDataFrame(rows, "station string, quantity string, date date, gap double")
    found = sorted(levels.channel_change_points(agreement).collect())
    assert [(r.quantity, r.start_date, r.end_date, r.days, r.change and round(r.change, 6)) for r in found] == [
        ("changed", day(0), day(24), 25, None), ("changed", day(25), day(44), 20, 1.0), ("changed", day(45), day(59), 15, -0.8),
        ("noisy", day(0), day(59), 60, None), ("once", day(0), day(0), 1, None), ("steady", day(0), day(59), 60, None)]


def test_matches_in_time(spark):
    """Made-up stations: b is the nearest of a and c; its samples lie around midnight."""
    rows = [("a", 1434, 1.0), ("a", 1445, 2.0), ("a", 1445, 2.0), ("a", 1470, 3.0), ("b", 1439, 5.0), ("b", 1439, 4.0), ("b", 1451, 6.0), ("b", 1451, None), ("c", 1461, 7.0), ("d", 1439, 8.0)]
    metadata = spark.createDataFrame([("a", 0.0, 0.0), ("b", 0.0, 1.0), ("c", 0.0, 2.1), ("d", None, 1.0), ("silent", 0.0, 0.1)], "station string, lat double, lon double")
    found = neighbours.time_aligned_stations(readings(spark, rows), metadata).collect()
    minute = lambda time: (time - dt.datetime(2024, 1, 1)).total_seconds() / 60
    assert sorted((r.station, minute(r.time_stamp), r.partner, minute(r.partner_time), r.partner_value) for r in found) == [
        ("a", 1434, "b", 1439, 4.0), ("a", 1445, "b", 1439, 4.0), ("a", 1445, "b", 1439, 4.0),
        ("b", 1439, "a", 1434, 1.0), ("b", 1439, "a", 1434, 1.0), ("b", 1451, "a", 1445, 2.0), ("c", 1461, "b", 1451, 6.0)]
