"""Smoke events against a comparison of all pairs of station-days."""

import datetime as dt
import random

import numpy as np
import pytest

from airvault import jobs
from airvault.operators.fronts import smoke_fronts
from airvault.schema import MEASURES, READINGS_SCHEMA


def all_pairs(days, places, limit, km, least):
    """``days`` is a list of (station, date, mean); ``places`` maps stations to degrees."""
    days = [d for d in days if d[2] >= limit and d[0] in places]
    if not days:
        return []
    lat, lon = np.radians([places[s] for s, *_ in days]).T
    half = np.sin((lat[:, None] - lat) / 2) ** 2 + np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    when = np.array([d.toordinal() for _, d, _ in days])
    close = (2 * 6371 * np.arcsin(np.sqrt(np.minimum(half, 1))) <= km) & (abs(when[:, None] - when) <= 1)
    dense = {i for i in range(len(days)) if len({days[j][0] for j in np.flatnonzero(close[i])}) >= least}
    events = []
    while dense:
        event, edge = set(), {dense.pop()}
        while edge:
            event |= edge
            edge = {j for i in edge for j in np.flatnonzero(close[i]).tolist()} & dense
            dense -= edge
        rows = [days[i] for i in event]
        start, origin = min((d, s) for s, d, _ in rows)
        events.append((start, origin, max(d for _, d, _ in rows), len({s for s, *_ in rows}), len(rows), max(v for *_, v in rows)))
    return sorted(events)


def found(frame):
    return sorted(tuple(row) for row in frame.collect())


def same(got, expected):
    assert [row[:5] for row in got] == [row[:5] for row in expected]
    assert [row[5] for row in got] == pytest.approx([row[5] for row in expected])


@pytest.mark.parametrize("km,least", [(30, 1), (60, 3), (30_000, 2)])
def test_equals_all_pairs(spark, km, least):
    """Made-up stations on both sides of the date line, some at one point, some without a position."""
    rng = random.Random(km + least)
    places = {f"s{k}": (rng.uniform(50, 54), rng.choice([rng.uniform(177, 180), rng.uniform(-180, -177), 179.0])) for k in range(60)}
    places |= {"t1": (10.0, 20.0), "t2": (10.0, 20.0), "pole": (90.0, 0.0)}
    days = [(s, dt.date(2024, 1, 1) + dt.timedelta(k), float(rng.randrange(40))) for s in [*places, "nowhere"] for k in range(20) if rng.random() < 0.4]
    rows = [(s, day, 1, dt.datetime(2024, 1, 1), *(value if m == "pm2_5_atm_a" else None for m in MEASURES)) for s, day, value in days]
    metadata = spark.createDataFrame([(s, *at) for s, at in places.items()] + [("nowhere", None, 20.0)], "station string, lat double, lon double")
    expected = all_pairs(days, places, 25, km, least)
    assert expected
    same(found(smoke_fronts(spark.createDataFrame(rows, READINGS_SCHEMA), metadata, 25, km, least)), expected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tables_equal_all_pairs(spark, data_root, folder):
    inputs = jobs.Inputs(spark, f"{data_root}/{folder}")
    means = inputs.readings.filter("not isnan(pm2_5_atm_a)").groupBy("station", "date").avg("pm2_5_atm_a").collect()
    places = {row.station: (row.lat, row.lon) for row in inputs.latest_meta.collect() if row.lat is not None and row.lon is not None}
    expected = all_pairs([tuple(row) for row in means if row[2] is not None], places, 15, 250, 2)
    same(found(jobs.smoke_fronts(spark, f"{data_root}/{folder}")), expected)


def test_no_readings(spark):
    metadata = spark.createDataFrame([("a", 1.0, 2.0)], "station string, lat double, lon double")
    assert smoke_fronts(spark.createDataFrame([], READINGS_SCHEMA), metadata).isEmpty()
