"""Quantiles from stored summaries, and differing copies, against the samples themselves."""

import math
from collections import Counter

import pytest

from airvault import jobs
from airvault.operators import differences, summaries
from airvault.schema import READINGS_SCHEMA, canonical_readings


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_are_within_the_stated_error(spark, data_root, folder):
    values = {}
    for r in jobs.variable_series(spark, f"{data_root}/{folder}").collect():
        if r.y is not None and not math.isnan(r.y):
            values.setdefault((r.request_id, r.variable), []).append(r.y)
    found = jobs.stored_measure_quantiles(spark, f"{data_root}/{folder}").collect()
    assert {(r.request_id, r.variable): r.n for r in found} == {key: len(ys) for key, ys in values.items()}
    for r in found:
        ys = values[r.request_id, r.variable]
        for name, share in summaries.QUANTILES.items():
            assert sum(y < r[name] for y in ys) <= (share + 0.02) * len(ys) and sum(y <= r[name] for y in ys) >= (share - 0.02) * len(ys)


def test_only_differing_days_are_opened(spark, sf0001, scratch, monkeypatch):
    readings = jobs.archive_scan(spark, sf0001)
    days = [tuple(r) for r in readings.groupBy("station", "date").count().orderBy("count", ascending=False).limit(3).select("station", "date").collect()]
    rows = [tuple(r) for r in readings.collect()]
    lost = next(r for r in rows if r[:2] == days[0])
    changed = [r for r in rows if r != lost and r[:2] != days[1]] + [lost[:3] + (lost[3],) + (float("nan"),) * 32] * 2 + [r for r in rows if r[:2] == days[2]]
    other = spark.createDataFrame(changed, READINGS_SCHEMA).repartition(5)
    differences.store_copy(readings, f"{scratch}/a")
    differences.store_copy(other, f"{scratch}/b")
    opened, read = [], differences.read_station_days
    monkeypatch.setattr(differences, "read_station_days", lambda days, *rest: opened.append(days) or read(days, *rest))
    found = {(r.station, r.date): tuple(r)[2:] for r in differences.archive_difference(spark, f"{scratch}/a", f"{scratch}/b").collect()}
    plain = lambda rows: Counter(tuple("nan" if v != v else v for v in r) for r in rows)
    expected = {}
    for day in days:
        a, b = (plain(r for r in side if r[:2] == day) for side in (rows, changed))
        expected[day] = (a.total(), b.total(), (a - b).total(), (b - a).total())
    assert found == expected
    assert {tuple(r) for r in opened[0].collect()} == set(days)
    assert differences.archive_difference(spark, f"{scratch}/a", f"{scratch}/a").isEmpty()


def test_station_ids_come_back_as_they_were(spark, sf0001, scratch):
    readings = jobs.archive_scan(spark, sf0001).limit(4).replace({"kestrelflat": "a%20b"}, subset="station")
    readings = canonical_readings(spark.createDataFrame([("a%20b", *tuple(r)[1:]) for r in readings.collect()], READINGS_SCHEMA))
    differences.store_copy(readings, f"{scratch}/a")
    back = differences.read_station_days(readings, f"{scratch}/a")
    assert {r.station for r in back.collect()} == {"a%20b"}
