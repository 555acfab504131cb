"""Decoding landed history responses, built here with odd payloads."""

import datetime as dt
import json

import pytest

from airvault.schema import API_MEASURE_FIELDS, MEASURES
from airvault.sources import history

DAY = dt.date(2024, 1, 1)
MIDNIGHT = 1704067200


def payloads(spark, items):
    rows = []
    for pid, status, text in items:
        rows.append((pid, "st", DAY, 7, status, dt.datetime(2024, 1, 2, 0, 0, pid), text))
    return spark.createDataFrame(rows, "payload_id long, station string, date date, sensor long, status int, fetched_at timestamp, payload string")


def doc(fields, data, **extra):
    return json.dumps({"api_version": "x", "time_stamp": 1, **extra, "fields": fields, "data": data})


@pytest.fixture()
def parsed(spark):
    full = ["time_stamp"] + API_MEASURE_FIELDS
    items = [
        (1, 200, doc(full, [[MIDNIGHT + 60] + list(range(32)), [MIDNIGHT] + [None] * 32])),
        (2, 200, doc(["pm2.5_atm_a", "time_stamp", "extra_field"], [[3.25, MIDNIGHT + 86400, "z"], [4.5]])),
        (3, 200, doc(["time_stamp", "humidity_a"], [])),
        (4, 500, json.dumps({"error": "ServerError"})),
        (5, 200, doc(["time_stamp", "voc_a"], [[1, 2]])[:-5]),
        (6, 200, doc(["time_stamp", "voc_a", "voc_a"], [[1, 2, 3]])),
        (7, 200, doc(["voc_a"], [[1]])),
        (8, 200, "[1, 2]"),
    ]
    return history.parse_payloads(payloads(spark, items))


def test_reasons(parsed):
    got = {r.payload_id: r.reason for r in history.payload_quarantine(parsed).collect()}
    assert got == {4: "http_status", 5: "bad_json", 6: "repeated_field", 7: "no_time_stamp", 8: "bad_json"}


def test_decode_by_position(parsed):
    rows = history.decode_history(parsed).collect()
    by = {}
    for r in rows:
        by.setdefault(r.payload_id, []).append(r)
    assert len(by[1]) == 2 and 3 not in by
    first = [r for r in by[1] if r.time_stamp == dt.datetime(2024, 1, 1, 0, 1)][0]
    assert [first[m] for m in MEASURES] == [float(i) for i in range(32)]
    second = sorted(by[2], key=lambda r: r.pm2_5_atm_a)
    assert second[0].time_stamp == dt.datetime(2024, 1, 2) and second[0].pm2_5_atm_a == 3.25
    assert second[1].time_stamp is None and second[1].pm2_5_atm_a == 4.5
    assert all(second[0][m] is None for m in MEASURES if m != "pm2_5_atm_a")


def test_annotate_keeps_requested_day(parsed):
    rows = history.annotate_readings(history.usable(parsed)).filter("time_stamp = timestamp'2024-01-02 00:00:00'").collect()
    assert len(rows) == 1 and rows[0].date == DAY and rows[0].station == "st" and rows[0].sensor == 7


def test_select_measures_and_epochs(parsed):
    got = {r.payload_id: r for r in history.select_measures(parsed).collect()}
    assert got[1].missing_measures == [] and got[1].extra_fields == [] and got[1].n_fields == 33
    assert got[2].extra_fields == ["extra_field"] and len(got[2].missing_measures) == 31
    assert got[2].missing_measures == sorted(got[2].missing_measures)
    epochs = sorted((r.payload_id, r.epoch_s) for r in history.epoch_to_utc(parsed).collect() if r.epoch_s is not None)
    assert (2, MIDNIGHT + 86400) in epochs


def test_first_landing(spark):
    full = ["time_stamp", "humidity_a"]
    items = [(1, 200, doc(full, [])), (2, 200, doc(full, [[MIDNIGHT, 1]])), (3, 200, doc(full, [[MIDNIGHT, 2]])),
             (4, 500, "{}")]
    parsed = history.parse_payloads(payloads(spark, items))
    first = history.first_landings(parsed, ["station", "date", "sensor"]).collect()
    assert [r.payload_id for r in first] == [2]
