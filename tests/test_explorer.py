"""Explorer reads against plain pandas versions over whole tables."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from airvault import jobs
from airvault.schema import MEASURES
from tests.helpers import canon, spark_rows


def cell_text(v):
    if v is None or (isinstance(v, float) and v != v):
        return ""
    if float(v).is_integer():
        return str(int(v))
    return str(Decimal(v).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


@pytest.fixture(scope="module")
def tables(sf001):
    readings = pd.read_parquet(f"{sf001}/air_readings.parquet")
    readings["time_stamp"] = readings["time_stamp"].dt.tz_convert("UTC").dt.tz_localize(None)
    requests = pd.read_parquet(f"{sf001}/view_requests.parquet")
    return readings, requests


def expected_rows(readings, requests):
    stored = readings[["station", "date"]].drop_duplicates()
    out = []
    for req in requests.itertuples():
        days = sorted(stored[stored.station == req.station].date)
        if not days:
            continue
        start = req.start_date if not pd.isna(req.start_date) else days[max(0, len(days) - 7)]
        end = req.end_date if not pd.isna(req.end_date) else days[-1]
        chosen = [d for d in days if start <= d <= end]
        rows = readings[(readings.station == req.station) & (readings.date.isin(chosen))].copy()
        rows["request_id"] = req.request_id
        rows["page"] = 0 if pd.isna(req.page) else int(req.page)
        rows["search"] = req.search
        rows["variable"] = req.variable
        out.append(rows)
    rows = pd.concat(out)
    rows["ts_ms"] = (rows.time_stamp - pd.Timestamp("1970-01-01")) // pd.Timedelta(milliseconds=1)
    rows["time_text"] = rows.time_stamp.dt.strftime("%Y-%m-%d %H:%M:%S")
    return rows


def keyset(records, cols):
    return sorted((tuple(canon(r[c]) for c in cols) for r in records), key=repr)


def test_request_rows(spark, sf001, tables):
    readings, requests = tables
    exp = expected_rows(readings, requests)
    got = jobs.explorer_request_rows(spark, sf001)
    cols = ["request_id", "station", "date", "sensor", "ts_ms", "time_text"] + MEASURES
    assert keyset([r.asDict() for r in got.collect()], cols) == keyset(exp.to_dict("records"), cols)


def test_request_rows_without_broadcast(spark, sf001, tables, capsys):
    from airvault.operators import explorer
    from airvault.session import conf_scope

    readings, requests = tables
    exp = expected_rows(readings, requests)
    i = jobs.Inputs(spark, sf001)
    with conf_scope(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        rows = explorer.request_rows(i.request_dates, i.readings)
        capsys.readouterr()
        rows.explain()
        assert "SortMergeJoin" in capsys.readouterr().out
        got = explorer.explorer_request_rows(rows).collect()
    cols = ["request_id", "station", "date", "sensor", "ts_ms", "time_text"] + MEASURES
    assert keyset([r.asDict() for r in got], cols) == keyset(exp.to_dict("records"), cols)


def test_pages(spark, sf001, tables):
    readings, requests = tables
    exp = expected_rows(readings, requests)
    order = ["ts_ms", "date", "sensor"] + MEASURES
    pages = []
    for rid, grp in exp.groupby("request_id"):
        grp = grp.sort_values(order, na_position="first", kind="mergesort").reset_index(drop=True)
        grp["row_no"] = range(1, len(grp) + 1)
        p = int(grp.page.iloc[0])
        pages.append(grp[(grp.row_no > 50 * p) & (grp.row_no <= 50 * p + 50)])
    exp_pages = pd.concat(pages)
    got = jobs.page_rows(spark, sf001)
    cols = ["request_id", "row_no", "station", "date", "sensor", "time_text"] + MEASURES
    assert keyset([r.asDict() for r in got.collect()], cols) == keyset(exp_pages.to_dict("records"), cols)


def test_search(spark, sf001, tables):
    readings, requests = tables
    exp = expected_rows(readings, requests)
    exp = exp[exp.search.notna()]

    def keep(r):
        text = " ".join([r["station"], r["date"].isoformat(), str(r["sensor"])] + [cell_text(r[m]) for m in MEASURES] + [r["time_text"]]).lower()
        return all(w.lower() in text for w in r["search"].split())

    kept = [r for r in exp.to_dict("records") if keep(r)]
    got = jobs.row_search(spark, sf001)
    cols = ["request_id", "station", "date", "sensor", "ts_ms"]
    assert keyset([r.asDict() for r in got.collect()], cols) == keyset(kept, cols)


def test_summary_and_series(spark, sf001, tables):
    readings, requests = tables
    exp = expected_rows(readings, requests)
    got = {r.request_id: (r.files, r.rows) for r in jobs.load_summary(spark, sf001).collect()}
    want = {rid: (g.date.nunique(), len(g)) for rid, g in exp.groupby("request_id")}
    assert got == want
    series = jobs.variable_series(spark, sf001)
    assert series.count() == len(exp)
    known = {r.variable for r in series.collect()}
    for r in series.filter(~series.variable.isin(*MEASURES)).limit(5).collect():
        assert r.y is None
    assert "pm2_5_atm_a" in known


def test_cells(spark, sf001):
    got = jobs.format_cells(spark, sf001).collect()
    assert sum(1 for r in got if r.value is None) == 1
    for r in got:
        assert r.text == cell_text(r.value), r.value


def test_time_rank_and_positions(spark, sf001):
    ranked = jobs.time_order(spark, sf001).select("station", "time_stamp", "rank").toPandas()
    exp = ranked.groupby("station").time_stamp.rank(method="min").astype(int)
    assert (ranked["rank"] == exp).all()
    order = jobs.manifest_order(spark, sf001).toPandas().sort_values("position")
    assert list(order.id) == sorted(order.id, key=lambda s: s.encode("utf-8"))
    assert list(order.position) == list(range(1, len(order) + 1))


def test_estimates(spark, sf001, tables):
    readings, _ = tables
    cov = {r.station: r for r in jobs.approx_station_coverage(spark, sf001).collect()}
    for st, g in readings.groupby("station"):
        assert abs(cov[st].days_est - g.date.nunique()) <= 0.05 * g.date.nunique()
        assert abs(cov[st].rows_est - len(g)) <= 0.05 * len(g)
    tot = jobs.approx_station_day_count(spark, sf001).first()
    exact = len(readings[["station", "date"]].drop_duplicates())
    assert abs(tot.station_days_est - exact) <= 0.05 * exact
    assert abs(tot.stations_est - readings.station.nunique()) <= 0.05 * readings.station.nunique()


def test_recent_window_edges(spark):
    from airvault.operators import explorer

    days = [("a", dt.date(2024, 1, d)) for d in (1, 5, 9)] + [("b", dt.date(2024, 1, d)) for d in range(1, 30, 3)]
    df = spark.createDataFrame(days, "station string, date date")
    got = explorer.recent_days_window(df).collect()
    assert sum(1 for r in got if r.station == "a") == 3
    assert sorted(r.date.day for r in got if r.station == "b") == [10, 13, 16, 19, 22, 25, 28]


def test_daily_measure_summary(spark, sf001, tables):
    readings, _ = tables
    catalog = pd.read_parquet(f"{sf001}/measure_catalog.parquet")
    chartable = list(catalog[catalog.chartable].variable)
    got = {(r.station, r.date, r.variable): r for r in jobs.daily_measure_summary(spark, sf001).collect()}
    assert {k[2] for k in got} == set(chartable)
    for (st, d), g in readings.groupby(["station", "date"]):
        for m in chartable:
            r = got[(st, d, m)]
            vals = g[m].dropna()
            assert r.samples == len(vals)
            if len(vals):
                assert r.min_value == vals.min() and r.max_value == vals.max()
                assert abs(r.mean_value - vals.mean()) < 1e-9 * max(1.0, abs(vals.mean()))
            else:
                assert r.min_value is None and r.mean_value is None


def test_pages_across_day_boundaries(spark):
    # Made-up rows: four UTC days of 30, 45, 10 and 60 rows, with tied times
    # (told apart by sensor and a measure, nulls first) and null measures.
    from airvault.operators import explorer

    day_ms = 86_400_000
    rows = []
    for d, n in enumerate([30, 45, 10, 60]):
        for k in range(n):
            ts = d * day_ms + (k // 3) * 60_000
            value = None if k % 5 == 0 else float(k % 7)
            rows.append((ts, d, 100 + (k % 2), value))
    requests = [(1, 0), (1, 1), (1, 2), (1, 3), (1, 5), (2, None)]
    data = []
    for rid, page in requests:
        for ts, d, sensor, value in rows:
            rec = {"request_id": rid * 10 + (page or 0), "station": "s", "date": dt.date(1970, 1, 1) + dt.timedelta(days=d),
                   "sensor": sensor, "ts_ms": ts, "time_text": str(ts), "page": page}
            for m in MEASURES:
                rec[m] = value if m == "pm2_5_atm_a" else None
            data.append(rec)
    schema = ("request_id long, station string, date date, sensor long, ts_ms long, time_text string, page int, "
              + ", ".join(f"{m} double" for m in MEASURES))
    cols = ["request_id", "station", "date", "sensor", "ts_ms", "time_text", "page"] + MEASURES
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in data], schema)
    got = sorted((r.request_id, r.row_no, r.sensor, r.pm2_5_atm_a, r.time_text) for r in explorer.page_rows(df).collect())

    def key(r):
        v = r["pm2_5_atm_a"]
        return (r["ts_ms"], r["date"], r["sensor"], v is not None, v if v is not None else 0.0)

    expected = []
    for rid in sorted({r["request_id"] for r in data}):
        mine = sorted((r for r in data if r["request_id"] == rid), key=key)
        page = mine[0]["page"] or 0
        for i, r in enumerate(mine, start=1):
            if 50 * page < i <= 50 * page + 50:
                expected.append((rid, i, r["sensor"], r["pm2_5_atm_a"], r["time_text"]))
    assert got == sorted(expected)
    # 145 rows: page 1 spans three days, page 2 holds the last 45, pages 3 and 5 are past the end.
    assert {r[0] for r in got} == {10, 11, 12, 20}
    assert sum(1 for r in got if r[0] == 12) == 45


def busy_station(spark, requests):
    """Made-up samples of one station, 70 a day, some stored under the day before or after, and the dates of ``requests``."""
    from airvault.operators import explorer
    from airvault.schema import canonical_readings

    readings = canonical_readings(spark.range(280).selectExpr(
        "'s' station", "date_add(date'2024-01-01', cast(id div 70 as int)) date", "id % 2 sensor",
        "timestamp_seconds(1704067200 + 86400 * (id div 70) - 1200 + (id % 70) div 2 * 2600) time_stamp", "cast(id % 7 as double) pm2_5_atm_a"))
    table = spark.createDataFrame(requests, "request_id long, station string, start_date date, end_date date, variable string, page int, search string")
    return readings, explorer.request_dates(explorer.resolve_requests(table, explorer.stored_dates(readings)))


@pytest.mark.parametrize("of", ["explorer_request_rows", "variable_series"])
def test_busy_day_is_shared_out(spark, of):
    from airvault.operators import explorer
    from airvault.session import conf_scope

    day = dt.date(2024, 1, 2)
    readings, dates = busy_station(spark, [(k, "s", day, day, None, None, None) for k in range(20)])
    with conf_scope(spark, {"spark.sql.adaptive.enabled": "false"}):
        rows = getattr(explorer, of)(explorer.request_rows(dates, readings.coalesce(1)))
        sizes = [len(part) for part in rows.rdd.glom().collect() if part]
    assert sum(sizes) == 20 * 70 and max(sizes) < sum(sizes)


def test_text_is_made_once_for_all_requests(spark):
    from airvault.operators import explorer

    readings, dates = busy_station(spark, [(k, "s", None, None, None, None, "2024-01-03 S") for k in range(3)])
    rows = explorer.request_rows(dates, readings, searchable=True)
    assert rows.filter(rows.text != explorer.F.lower(explorer.row_text(rows))).isEmpty()
    assert explorer.row_search(rows).count() == rows.filter("text like '%2024-01-03%'").count() > 0


def test_shared_rows_give_the_same_pages(spark):
    from airvault.operators import explorer

    day = lambda d: dt.date(2024, 1, d)
    ranges = [(None, None), (day(2), day(3)), (day(2), None), (None, day(2)), (day(3), day(3))]
    readings, dates = busy_station(spark, [(10 * k + page, "s", *r, None, page, None) for k, r in enumerate(ranges) for page in range(6)])
    shown = explorer.shared_dates(dates)
    once = explorer.request_rows(explorer.dates_once(shown), readings)
    assert once.count() == readings.count()
    own = spark_rows(explorer.page_rows(explorer.request_rows(dates, readings)))
    assert len(own) == 280 + 140 + 210 + 140 + 70 and spark_rows(explorer.page_rows(once, shown=shown)) == own


def test_requests_alike_share_their_rows(spark):
    import datetime as dt

    from airvault.operators import explorer
    from airvault.schema import READINGS_SCHEMA

    day = dt.date(2024, 1, 1)
    readings = spark.createDataFrame([("a", day, 1, dt.datetime(2024, 1, 1, hour), float(hour), *[None] * 31) for hour in range(3)], READINGS_SCHEMA)
    dates = spark.createDataFrame(
        [(k, "a", day, variable, None, search) for k, (variable, search) in enumerate([("humidity_a", "01:00"), ("humidity_a", "01:00"), ("voc_a", "01:00"), (None, "A")])],
        "request_id long, station string, date date, variable string, page int, search string")
    found = explorer.row_search(explorer.asked_rows(dates, readings, "search", searchable=True))
    assert sorted((sorted(r.request_id), r.humidity_a) for r in found.collect()) == [([0, 1, 2], 1.0), ([3], 0.0), ([3], 1.0), ([3], 2.0)]
    assert sorted((r.request_id, r.humidity_a) for r in explorer.for_each_request(found).collect()) == [(0, 1.0), (1, 1.0), (2, 1.0), (3, 0.0), (3, 1.0), (3, 2.0)]
    series = explorer.variable_series(explorer.asked_rows(dates, readings, "variable"))
    assert series.count() == 9 and explorer.for_each_request(series).count() == 12
