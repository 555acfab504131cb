"""Regional smoke: smoky days of many stations that are close in space and time, joined into events.

Stations are points on the unit sphere, in cubic cells small enough that all
stations of a cell are close to each other. A cell's smoky stations on one date
are one node of the graph whose connected parts are the events, so pairs of
stations within a cell are never made, and two cells are compared only until
one close pair is found.
"""

from __future__ import annotations

from math import pi, sin

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airvault.operators.components import components
from airvault.operators.levels import fine_dust
from airvault.operators.neighbours import EARTH_KM
from airvault.schema import PARTITION_KEYS
from airvault.storage import written

#: Cell size over the closest distance: all of a cell is close (0.51 * sqrt(3) < 1), and nothing close is over two cells away.
CELL_SHARE = 0.51
NEAR_CELLS = 2


def _located(metadata: DataFrame, size: float) -> DataFrame:
    """Stations with both coordinates: x, y and z on the unit sphere, and their cell."""
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    known = metadata.filter("lat is not null and lon is not null").filter(~F.isnan("lat") & ~F.isnan("lon"))
    cell = F.struct(*(F.floor(F.col(axis) / size).alias(axis) for axis in axes))
    return known.select("station", *(at.alias(axis) for axis, at in axes.items())).withColumn("cell", cell)


def _near_cells(groups: DataFrame) -> DataFrame:
    """Pairs of occupied cells, each with itself too, that may hold close stations: cell, near."""
    cells = groups.select("cell").distinct()
    steps = F.sequence(F.lit(-NEAR_CELLS), F.lit(NEAR_CELLS))
    around = cells
    for axis in "xyz":
        around = around.withColumn(f"to_{axis}", F.explode(F.transform(steps, lambda step: F.col(f"cell.{axis}") + step)))
    near = F.struct(*(F.col(f"to_{axis}").alias(axis) for axis in "xyz"))
    return around.select("cell", near.alias("near")).join(cells.withColumnRenamed("cell", "near"), "near", "left_semi")


def smoke_fronts(readings: DataFrame, metadata: DataFrame, limit: float = 15.0, km: float = 250.0, least: int = 2) -> DataFrame:
    """Regional smoke events, each with its first and last date, origin, size and peak.

    A station-day is smoky when its mean pm2_5_atm_a is at least ``limit``. Two are
    close when at most one day and ``km`` apart. Those with close ones of at
    least ``least`` stations, their own included, are dense; chains of close dense
    station-days are one event, and the others belong to none. ``origin`` is the smallest
    station id on the first date and ``peak`` the largest daily mean. ``metadata``
    has one row per station with lat and lon; stations without a position, null
    and NaN values are left out.

    A task holds the stations of two neighbouring cells on one date, never their samples.
    """
    if km <= 0:
        raise ValueError("km must be above 0")
    # Straight through the sphere, close stations are at most this far apart.
    chord = 2 * sin(min(km / EARTH_KM, pi) / 2)
    close = lambda a, b: sum(F.pow(a[axis] - b[axis], 2) for axis in "xyz") <= chord**2
    days = fine_dust(readings).groupBy(*PARTITION_KEYS).agg(F.avg("value").alias("value")).filter(F.col("value") >= limit)
    point = F.struct("station", "x", "y", "z", "value")
    smoky = days.join(_located(metadata, CELL_SHARE * chord), "station").groupBy("cell", "date").agg(F.collect_list(point).alias("points"))
    smoky = written(smoky, "smoky-cells")
    near = written(_near_cells(smoky), "near-cells")

    def beside(groups: DataFrame, days: list[int]) -> DataFrame:
        """``groups`` with the smoky or dense points of each near cell and date: near, other_date, others."""
        dates = F.explode(F.array(*(F.date_add("date", step) for step in days)))
        return groups.join(near, "cell").withColumn("other_date", dates)

    # A cell with enough stations is dense as a whole. The few stations of the others are looked at
    # one by one, and from each cell and date near them ``least`` close stations are enough to tell.
    others = smoky.select(F.col("cell").alias("near"), F.col("date").alias("other_date"), F.col("points").alias("others"))
    crowded = F.size("points") >= least
    sparse = smoky.filter(~crowded).select("cell", "date", F.explode("points").alias("point"))
    found = F.slice(F.filter("others", lambda other: close(other, F.col("point"))), 1, least)
    seen = beside(sparse, [-1, 0, 1]).join(others, ["near", "other_date"]).select("cell", "date", "point", F.explode(found).alias("other"))
    lone = seen.groupBy("cell", "date", "point").agg(F.count_distinct("other.station").alias("stations")).filter(F.col("stations") >= least)
    dense = smoky.filter(crowded).unionByName(lone.groupBy("cell", "date").agg(F.collect_list("point").alias("points")))
    dense = written(dense, "dense-cells")

    node = F.struct("date", "cell")
    others = dense.select(F.col("cell").alias("near"), F.col("date").alias("other_date"), F.col("points").alias("others"))
    pairs = beside(dense, [0, 1]).filter("other_date > date or near > cell").join(others, ["near", "other_date"])
    linked = pairs.filter(F.exists("points", lambda a: F.exists("others", lambda b: close(a, b))))
    links = linked.select(node.alias("node"), F.struct(F.col("other_date").alias("date"), F.col("near").alias("cell")).alias("other"))
    members = dense.withColumn("node", node).join(components(links), "node", "left")
    stations = members.select(F.coalesce("component", "node").alias("event"), "date", F.explode("points").alias("point"))
    first = F.min(F.struct("date", "point.station"))
    return stations.groupBy("event").agg(
        first.alias("first"), F.max("date").alias("end_date"), F.count_distinct("point.station").alias("stations"),
        F.count(F.lit(1)).alias("station_days"), F.max("point.value").alias("peak"),
    ).select(F.col("first.date").alias("start_date"), F.col("first.station").alias("origin"), "end_date", "stations", "station_days", "peak")
