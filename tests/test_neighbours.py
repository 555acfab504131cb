"""Neighbouring stations, against a comparison of all pairs."""

import datetime as dt

import duckdb
import pandas as pd
import pytest

from airvault import jobs
from airvault.operators.neighbours import NEIGHBOUR_CHECK_SQL, neighbour_check
from airvault.schema import MEASURES, READINGS_SCHEMA


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_all_pairs(spark, data_root, folder):
    con = duckdb.connect()
    for name in ("air_readings", "station_directory"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_root}/{folder}/{name}.parquet')")
    expected = con.execute(NEIGHBOUR_CHECK_SQL).df()
    found = jobs.neighbour_check(spark, f"{data_root}/{folder}").toPandas()
    order = lambda rows: rows.assign(date=rows["date"].astype(str).str[:10]).sort_values(["station", "date"], ignore_index=True)
    pd.testing.assert_frame_equal(order(found), order(expected), check_dtype=False, rtol=1e-9)


def test_ties_and_crowded_places(spark):
    """Made-up stations: five at one point, one a step away, one on the other side of the earth, one without a position."""
    day = dt.date(2024, 1, 1)
    places = [(name, 10.0, 20.0) for name in "abcde"] + [("f", 10.0001, 20.0), ("g", -10.0, -160.0), ("h", None, 20.0)]
    rows = [(name, day, 1, dt.datetime(2024, 1, 1), *(float(k) if m == "pm2_5_atm_a" else None for m in MEASURES)) for k, (name, *_) in enumerate(places)]
    metadata = spark.createDataFrame(places, "station string, lat double, lon double")
    found = {r.station: r for r in neighbour_check(spark.createDataFrame(rows, READINGS_SCHEMA), metadata, k=2).collect()}
    assert set(found) == set("abcdefg")
    assert found["a"].neighbour_median == 1.5 and found["a"].farthest_km == 0  # b and c
    assert found["f"].neighbour_median == 0.5 and 0.01 < found["f"].farthest_km < 0.012  # a and b
    assert found["g"].neighbours == 2 and found["g"].farthest_km > 20_000
    assert neighbour_check(spark.createDataFrame([], READINGS_SCHEMA), metadata).isEmpty()
