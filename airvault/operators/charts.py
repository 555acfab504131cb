"""Thinning chart series to a few points that keep their visible shape.

Of each group of neighbouring points the one stays that makes the largest
triangle with the point kept before it and the middle of the next group. The
choice depends on the one before, but it always falls on a corner of the
group's outline: a point inside, or between two corners, never makes a larger
triangle than a corner before it. So every day of a series is first reduced to
sums and corners on its own, and only these come together for the choice.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airvault.schema import DEFAULT_VARIABLE
from airvault.session import ship_library
from airvault.storage import written

DAY_MS = 86_400_000
_KEYS = ["request_id", "variable"]
#: Areas this close, relative to the chart's width and height, count as equal.
_SAME_AREA = 1e-9
_SUMMARY = pa.schema([
    ("request_id", pa.int64()), ("variable", pa.string()), ("day", pa.int64()), ("total", pa.int64()), ("part", pa.int64()), ("size", pa.int64()),
    ("sum_x", pa.int64()), ("sum_y", pa.float64()), ("x", pa.list_(pa.int64())), ("y", pa.list_(pa.float64())), ("gap", pa.list_(pa.int64())),
])


def outline(x: np.ndarray, y: np.ndarray, part: np.ndarray) -> np.ndarray:
    """The points of each part, given in order, that can be a corner of its convex outline."""
    new = np.ones(len(x), bool)
    new[1:] = (x[1:] != x[:-1]) | (y[1:] != y[:-1]) | (part[1:] != part[:-1])
    corner = np.zeros(len(x), bool)
    for side in (1, -1):
        at, inner = np.flatnonzero(new), np.ones(1, bool)
        while inner.any():
            a, b, c = at[:-2], at[1:-1], at[2:]
            above = (y[b] - y[a]) * (x[c] - x[a]) - (y[c] - y[a]) * (x[b] - x[a])
            inner = (part[a] == part[c]) & (side * above <= 0)
            at = np.delete(at, np.flatnonzero(inner) + 1)
        corner[at] = True
    return np.flatnonzero(corner)


def _summarised(points: int):
    """One day of each request's series as a row for each group: its number of points, their sums, and its corners.

    ``gap`` is the time of the day's first point without value after the
    corner. A row without group tells the day's first such point at all. The
    day's points are given once for all requests, and those that show the same
    of them in the same place share the work.
    """

    def groups(x: np.ndarray, y: np.ndarray, day: int, before: int, total: int) -> dict:
        empty = np.isnan(y)
        gap = np.append(x, -1)[np.minimum.accumulate(np.where(empty, np.arange(len(x)), len(x))[::-1])[::-1]]
        first_empty = x[empty][:1]
        x, y, gap = x[~empty], y[~empty], gap[~empty]

        place = before + np.arange(len(x))
        group = place if total <= points else np.where(place == total - 1, points - 2, (place - 1) * (points - 2) // (total - 2))
        group[place == 0] = -1
        begin = np.flatnonzero(np.diff(group, prepend=-2))
        corner = outline((x - x[:1]).astype(float), y, group)
        limits = np.searchsorted(corner, [*begin, len(x)])
        size = np.diff([*begin, len(x)])
        sums = [np.add.reduceat(v, begin) if len(begin) else v for v in (x - DAY_MS * day, y)]
        lists = [pa.ListArray.from_arrays(pa.array([*limits, *[limits[-1] + 1] * len(first_empty)], pa.int32()), pa.array(np.append(v[corner], e)))
                 for v, e in ((x, first_empty), (y, first_empty * np.nan), (gap, first_empty))]
        fill = lambda values, kind: pa.array([*values.tolist(), *[None] * len(first_empty)], kind)
        return dict(zip(("part", "size", "sum_x", "sum_y", "x", "y", "gap"), (
            fill(group[begin], pa.int64()), fill(size, pa.int64()), fill(sums[0], pa.int64()), fill(sums[1], pa.float64()), *lists)))

    def run(series: pa.Table, shown: pa.Table) -> pa.Table:
        x, y, date = (series.column(k).to_numpy() for k in ("x", "y", "date"))
        order = np.lexsort((y, ~np.isnan(y), x))
        x, y, date = x[order], y[order], date[order]
        done, found = {}, [_SUMMARY.empty_table()]
        for row in shown.to_pylist():
            key = tuple(row[k] for k in ("first", "last", "before", "total"))
            if key not in done:
                own = (date >= row["first"]) & (date <= row["last"])
                done[key] = groups(x[own], y[own], row["day"], row["before"], row["total"])
            n = len(done[key]["part"])
            keys = {k: pa.array([row[k]] * n, _SUMMARY.field(k).type) for k in (*_KEYS, "day", "total")}
            found.append(pa.table({**keys, **done[key]}, schema=_SUMMARY))
        return pa.concat_tables(found)

    return run


def _chosen(points: int):
    """The points that stay of one series, from the summaries of its days."""

    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        gaps = np.sort([row["x"][0] for row in rows if row["part"] is None])
        rows = [row for row in rows if row["part"] is not None]
        x, y, gap, part = (np.array([v for row in rows for v in (row[k] if k != "part" else [row[k]] * len(row["x"]))]) for k in ("x", "y", "gap", "part"))
        order = np.lexsort((part, y, x))
        x, y, gap, part = x[order], y[order], gap[order], part[order]
        if rows[0]["total"] <= points:
            kept = list(range(len(x)))
        else:
            # Middles of groups, from the first point's time on.
            number = np.array([row["part"] for row in rows]) + 1
            size, sum_y, sum_x = (np.bincount(number, v, points) for v in (
                [row["size"] for row in rows], [row["sum_y"] for row in rows], [row["sum_x"] + row["size"] * (DAY_MS * row["day"] - int(x[0])) for row in rows]))
            at, middle_x, middle_y = (x - x[0]).astype(float), sum_x / size, sum_y / size
            same = _SAME_AREA * at[-1] * np.abs(y).max()
            limits, kept = np.searchsorted(part, np.arange(points)), [0]
            for k in range(points - 2):
                a, group = kept[-1], slice(limits[k], limits[k + 1])
                area = np.abs((at[a] - middle_x[k + 2]) * (y[group] - y[a]) - (at[a] - at[group]) * (middle_y[k + 2] - y[a])) / 2
                kept.append(limits[k] + int(np.argmax(area >= area.max() - same)))
            kept.append(len(x) - 1)
        found = [(int(x[k]), float(y[k])) for k in kept]
        for a, b in zip(kept, kept[1:]):
            later = [gap[a]] if gap[a] >= 0 else gaps[np.searchsorted(gaps, x[a], "right"):][:1]
            found += [(int(g), None) for g in later if g <= x[b]]
        keys = [pa.array([rows[0][k]] * len(found), table.schema.field(k).type) for k in _KEYS]
        return pa.table([*keys, pa.array([p[0] for p in found], pa.int64()), pa.array([p[1] for p in found], pa.float64())], names=[*_KEYS, "x", "y"])

    return run


def thin_series(series: DataFrame, points: int = 100, shown: DataFrame | None = None) -> DataFrame:
    """At most ``points`` values of each series, and a gap wherever one lies between them.

    ``series`` has request_id, variable, x (epoch milliseconds) and y, as
    ``variable_series`` gives them. The first and the last value stay, and
    one of each of ``points - 2`` groups, of equal number, between. NaN counts
    as no value. Where points without value lie between two that stay, the
    first of them stays too. A series without values gives no rows.

    Requests can share their points: with ``shown``, from ``shared_dates``, ``series``
    are those of the shared requests, with the date each point is stored under.
    """
    if points < 3:
        raise ValueError("a thinned series needs three points at least")
    ship_library(series.sparkSession)
    shared, day = ["shared", "variable"], F.floor(F.col("x") / DAY_MS)
    date = F.lit(0) if shown is None else F.unix_date("date")
    rows = written(series.select(
        F.col("request_id").alias("shared"), "variable", date.alias("date"), "x", F.nanvl("y", F.lit(None).cast("double")).alias("y"), day.alias("day")), "series")
    days = rows.groupBy(*shared, "date", "day").agg(F.count("y").alias("n"))
    if shown is None:
        days = days.withColumn("request_id", F.col("shared"))
    else:
        dates = shown.select("request_id", "shared", F.coalesce("variable", F.lit(DEFAULT_VARIABLE)).alias("variable"), F.unix_date("date").alias("date"))
        days = dates.join(days, [*shared, "date"])
    days = days.groupBy("request_id", *shared, "day").agg(F.sum("n").alias("n"), F.min("date").alias("first"), F.max("date").alias("last"))
    series_days = Window.partitionBy(*_KEYS)
    earlier = series_days.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumns({"before": F.coalesce(F.sum("n").over(earlier), F.lit(0)), "total": F.sum("n").over(series_days)}).filter("total > 0")
    summary = "request_id bigint, variable string, day bigint, total bigint, part bigint, size bigint, sum_x bigint, sum_y double, x array<bigint>, y array<double>, gap array<bigint>"
    # Renamed to themselves, the keys are told apart from those of the rows they came from.
    days = days.select(*(F.col(k).alias(k) for k in days.columns))
    corners = rows.groupBy(*shared, "day").cogroup(days.groupBy(*shared, "day")).applyInArrow(_summarised(points), summary)
    return corners.groupBy(*_KEYS).applyInArrow(_chosen(points), "request_id bigint, variable string, x bigint, y double")
