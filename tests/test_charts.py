"""Thinned chart series, against a plain version that walks through each series."""

import datetime as dt
import math
import random

import pytest

from airvault import jobs
from airvault.operators import explorer
from airvault.operators.charts import thin_series
from tests.helpers import spark_rows
from tests.test_explorer import busy_station


def slow_thinned(series, points):
    """``series`` is a list of (x, y); what stays of it."""
    rows = sorted(((x, None if y is None or math.isnan(y) else y) for x, y in series), key=lambda r: (r[0], r[1] is not None, r[1] or 0))
    values = [k for k, (_, y) in enumerate(rows) if y is not None]
    n = len(values)
    kept = list(values)
    if n > points:
        groups = [[] for _ in range(points - 2)]
        for j, k in enumerate(values[1:-1]):
            groups[j * (points - 2) // (n - 2)].append(rows[k])
        first, last = rows[values[0]], rows[values[-1]]
        same = 1e-9 * (last[0] - first[0]) * max(abs(rows[k][1]) for k in values)
        chosen, done = [first], 1
        for g, group in enumerate(groups):
            after = groups[g + 1] if g + 1 < len(groups) else [last]
            cx, cy = (sum(r[i] - (first[0] if i == 0 else 0) for r in after) / len(after) for i in (0, 1))
            ax, ay = chosen[-1][0] - first[0], chosen[-1][1]
            areas = [abs((ax - cx) * (y - ay) - (ax - (x - first[0])) * (cy - ay)) / 2 for x, y in group]
            best = next(i for i, area in enumerate(areas) if area >= max(areas) - same)
            chosen.append(group[best])
            kept[len(chosen) - 1] = values[done + best]
            done += len(group)
        kept[points - 1] = values[-1]
        kept = kept[:points]
    out = [rows[k] for k in kept]
    for a, b in zip(kept, kept[1:]):
        out += [rows[k] for k in range(a + 1, b) if rows[k][1] is None][:1]
    return sorted(out, key=repr)


def by_request(rows):
    found = {}
    for r in rows:
        found.setdefault(r.request_id, []).append((r.x, r.y))
    return found


@pytest.mark.parametrize("folder,points", [("sf0.01", 100), ("sf0.01", 7), ("odd", 20)])
def test_equals_walking_through_each_series(spark, data_root, folder, points):
    series = by_request(jobs.variable_series(spark, f"{data_root}/{folder}").collect())
    found = by_request(jobs.chart_downsampling(spark, f"{data_root}/{folder}", points).collect())
    expected = {key: rows for key, values in series.items() if (rows := slow_thinned(values, points))}
    assert {key: sorted(rows, key=repr) for key, rows in found.items()} == expected


def test_odd_series(spark):
    """Made-up series over several days: flat, repeated, rising in a line, with gaps, silent, and with NaN."""
    rng, hour = random.Random(3), 3_600_000
    nothing = lambda k: None if k % 4 else float("nan")
    made = {
        1: [(k * hour, 5.0) for k in range(200)], 2: [(k // 9 * hour, float(k % 3)) for k in range(400)], 3: [(k * hour, 0.1 * k) for k in range(150)],
        4: [(k * hour, nothing(k) if rng.random() < 0.4 else rng.choice([1.0, 2.5, 40.0])) for k in range(500)], 5: [(k * hour, nothing(k)) for k in range(9)],
        6: [(0, 1.0)], 7: [(-3 * hour, 1.0), (hour, None), (hour, None), (hour, 2.0), (30 * hour, None)],
        8: [(k * hour // 50, math.sin(k / 40) + (k == 700)) for k in range(3000)],
    }
    rows = [(key, "voc_a", x, y) for key, values in made.items() for x, y in values]
    rng.shuffle(rows)
    series = spark.createDataFrame(rows, "request_id bigint, variable string, x bigint, y double")
    found = {key: sorted(values, key=repr) for key, values in by_request(thin_series(series, 12).collect()).items()}
    assert found == {key: rows for key, values in made.items() if (rows := slow_thinned(values, 12))}
    assert thin_series(series.limit(0)).isEmpty()
    assert max(sum(y is not None for _, y in values) for values in found.values()) == 12


def test_requests_share_their_points(spark):
    day = lambda d: dt.date(2024, 1, d)
    ranges = [(None, None), (day(2), day(3)), (day(2), None), (None, day(2)), (day(3), day(3))]
    readings, dates = busy_station(spark, [(10 * k + n, "s", *r, name, None, None) for k, r in enumerate(ranges) for n, name in enumerate([None, "pm2_5_atm_a", "voc_a"])])
    shown = explorer.shared_dates(dates, "variable")
    once = explorer.variable_series(explorer.request_rows(explorer.dates_once(shown, "variable"), readings), "date")
    assert once.count() == 3 * readings.count()
    own = thin_series(explorer.variable_series(explorer.request_rows(dates, readings)), 12)
    assert own.count() == 10 * 12 and spark_rows(thin_series(once, 12, shown)) == spark_rows(own)
