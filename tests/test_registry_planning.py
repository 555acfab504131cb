"""Registry decoding and run planning on small registries built here."""

import datetime as dt
import json

from airvault.operators import planning, stations
from airvault.sources import registry


def pages(spark, bodies):
    rows = [(i, dt.datetime(2024, 4, 1, 1, 0, i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "page_no long, fetched_at timestamp, body string")


def record(rid, sensor=None, station_ids=None, date=None, dep=None, fields=True):
    if not fields:
        return {"id": rid}
    f = {}
    if dep is not None:
        f["Deployment ID"] = dep
    if sensor is not None:
        f["Registration ID"] = sensor
    if station_ids is not None:
        f["Station ID"] = station_ids
    if date is not None:
        f["Deployment Date"] = date
    return {"id": rid, "fields": f}


def test_every_page_is_read_in_order(spark):
    body0 = json.dumps({"records": [record("a", 1, ["s1"], "2024-01-01", "D1")], "offset": "x"})
    body1 = json.dumps({"records": [record("b", 2, ["s2"], "2024-01-02", "D2"), record("c", fields=False)]})
    error = json.dumps({"error": {"type": "INVALID_OFFSET_VALUE"}})
    out = registry.deployments_source(pages(spark, [body0, body1, error, "{not json"])).orderBy("page_no", "pos").collect()
    assert [(r.page_no, r.pos, r.deployment_id) for r in out] == [(0, 0, "D1"), (1, 0, "D2"), (1, 1, None)]
    assert out[2].registration_id is None and out[2].station_ids is None


def test_keys_and_rejects(spark):
    recs = [
        record("r0", 1, None, "2024-01-01", "D0"),
        record("r1", 2, [], "2024-01-01", "D1"),
        record("r2", 3, [""], "2024-01-01", "D2"),
        record("r3", 4, ["a", "b"], "2024-01-05T00:00:00.000Z", "D3"),
        record("r4", None, [" A "], "2024-01-01", "D4"),
        record("r5", 6, ["c"], "TBD", "D5"),
        record("r6", 7, ["c"], "2024-02-30", "D6"),
        record("r7", 8, ["d"], None, None),
    ]
    keys = registry.deployment_keys(registry.deployments_source(pages(spark, [json.dumps({"records": recs})])))
    got = {r.pos: (r.station, r.sensor, r.deployment_date) for r in keys.collect()}
    assert got[3] == ("a", 4, dt.date(2024, 1, 5))
    assert got[4] == (" A ", None, dt.date(2024, 1, 1))
    assert got[5][2] is None and got[6][2] is None
    reasons = {r.pos: r.reason for r in registry.registry_rejects(keys).collect()}
    assert reasons == {0: "no_station", 1: "no_station", 2: "no_station", 4: "no_sensor", 5: "bad_date", 6: "bad_date", 7: "bad_date"}
    valid = {r.pos for r in registry.valid_deployments(keys).collect()}
    assert valid == {3}
    assert valid.isdisjoint(reasons) and valid | set(reasons) == set(range(8))


def test_first_listed_deployment_claims_its_days(spark):
    # Sensor 1 from Jan 3 is listed before sensor 2 from Jan 1; the run is on Jan 5.
    recs = [record("x", 1, ["st"], "2024-01-03", "D1"), record("y", 2, ["st"], "2024-01-01", "D2"),
            record("z", 3, ["late"], "2024-01-05", "D3")]
    keys = registry.deployment_keys(registry.deployments_source(pages(spark, [json.dumps({"records": recs})])))
    valid = registry.valid_deployments(keys)
    spine = planning.deployment_day_spine(valid, "2024-01-05")
    assert spine.filter("station = 'late'").count() == 0
    inventory = spark.createDataFrame([], "station string, date date")
    plan = {r.date.day: r.sensor for r in planning.fetch_plan(planning.missing_partitions(spine, inventory)).collect()}
    assert plan == {1: 2, 2: 2, 3: 1, 4: 1}
    first = stations.first_deployment(keys).collect()
    assert {(r.station, r.deployment_date) for r in first} == {("st", dt.date(2024, 1, 3)), ("late", dt.date(2024, 1, 5))}
    assert planning.shadowed_deployments(valid, "2024-01-05").count() == 0


def test_stored_days_are_never_planned(spark):
    recs = [record("x", 1, ["st"], "2024-01-01", "D1"), record("y", 1, ["st"], "2024-01-01", "D1")]
    keys = registry.deployment_keys(registry.deployments_source(pages(spark, [json.dumps({"records": recs})])))
    valid = registry.valid_deployments(keys)
    inventory = spark.createDataFrame([("st", dt.date(2024, 1, 2))], "station string, date date")
    missing = planning.missing_partitions(planning.deployment_day_spine(valid, "2024-01-04"), inventory)
    assert sorted((r.pos, r.date.day) for r in missing.collect()) == [(0, 1), (0, 3), (1, 1), (1, 3)]
    shadowed = planning.shadowed_deployments(valid, "2024-01-04").collect()
    assert [(r.page_no, r.pos) for r in shadowed] == [(0, 1)]
    plan = planning.fetch_plan(missing)
    bounds = planning.day_request_bounds(plan).orderBy("date").first()
    assert bounds.start_timestamp == 1704067200 and bounds.end_timestamp == 1704067200 + 86400
    assert bounds.fields.split(",")[10] == "pm2.5_atm_a" and len(bounds.fields.split(",")) == 32


def test_repeated_records(spark):
    recs = [record("x", 1, ["st"], "2024-01-01", "D1"), record("y", 1, ["st"], "2024-01-01", "D1"),
            record("z", fields=False), record("w", fields=False)]
    recs_df = registry.deployments_source(pages(spark, [json.dumps({"records": recs})]))
    got = sorted((r.pos, r.deployment_id, r.copies) for r in registry.repeated_registry_records(recs_df).collect())
    assert got == [(0, "D1", 2), (2, None, 2)]
