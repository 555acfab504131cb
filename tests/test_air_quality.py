"""Smoke episodes, the cleaned copy and answered days, on small rows made up for the tests."""

import datetime as dt

from airvault import jobs
from airvault.operators import audits, planning
from airvault.schema import MEASURES, READINGS_SCHEMA


def readings(spark, rows):
    """Rows of (station, date, time, {measure: value})."""
    return spark.createDataFrame([(s, day, 1, time, *(values.get(m) for m in MEASURES)) for s, day, time, values in rows], READINGS_SCHEMA)


def at(day, hour=0):
    return dt.datetime(2024, 1, 1, hour) + dt.timedelta(days=day - 1)


def test_smoke_episodes(spark):
    levels = {1: [20.0, 30.0], 2: [15.0, None, float("nan")], 3: [14.0], 4: [40.0, 40.0], 6: [16.0], 7: [None]}
    rows = [("s", at(day).date(), at(day, hour), {"pm2_5_atm_a": v}) for day, values in levels.items() for hour, v in enumerate(values)]
    found = sorted(tuple(r) for r in audits.smoke_episodes(readings(spark, rows)).collect())
    day = lambda k: at(k).date()
    assert found == [
        ("s", day(1), day(2), 2, 65 / 3, 30.0, at(1, 1)),
        ("s", day(4), day(4), 1, 40.0, 40.0, at(4)),
        ("s", day(6), day(6), 1, 16.0, 16.0, at(6)),
    ]
    assert audits.smoke_episodes(readings(spark, [])).isEmpty()


def test_cleaned_readings(spark):
    first = at(1).date()
    rows = [("s", first, at(1, hour), {"voc_a": float(hour), "voc_b": 3.0}) for hour in range(12)]
    rows += [rows[0], ("s", first, at(2), {"voc_a": 1.0, "voc_b": 3.0}), ("s", at(2).date(), at(2), {"voc_a": 1.0}), ("t", first, at(1), {"voc_a": 1.0, "voc_b": 3.0})]
    found = {(r.station, r.time_stamp): (r.date, r.voc_a, r.voc_b) for r in audits.clean_readings(readings(spark, rows)).collect()}
    assert audits.clean_readings(readings(spark, rows)).count() == len(found) == 14
    assert found["s", at(1, 5)] == (first, 5.0, None)
    assert found["s", at(2)] == (at(2).date(), 1.0, None)
    assert found["t", at(1)] == (first, 1.0, 3.0)


def test_answered_days(spark):
    days = [at(k).date() for k in range(1, 6)]
    stored = spark.createDataFrame([("s", days[0])], "station string, date date")
    landings = [("s", days[1], None, 0), ("s", days[2], None, 0), ("s", days[2], None, 4), ("s", days[3], "bad_json", 0)]
    found = planning.attempted_inventory(stored, spark.createDataFrame(landings, "station string, date date, reason string, samples int"))
    assert sorted(tuple(r) for r in found.collect()) == [("s", days[0], True), ("s", days[1], False), ("s", days[2], True)]


def test_answered_days_with_a_file_are_the_inventory_after_the_run(spark, sf0001):
    found = jobs.attempted_inventory(spark, sf0001).filter("has_file").select("station", "date")
    after = jobs.advance_inventory(spark, sf0001).select("station", "date")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, after.collect()))
