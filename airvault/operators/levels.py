"""Fine-dust levels over time: sudden spikes, the hourly average of public maps, and channels that drift apart."""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airvault.session import ship_library

_DAY = 86_400_000_000
_HOUR = 3_600_000_000
#: The standard deviation of normally distributed values over their median absolute difference.
NORMAL_SPREAD = 1.4826
NOWCAST_HOURS = 12


def fine_dust(readings: DataFrame) -> DataFrame:
    """Samples with a pm2_5_atm_a: station, date, sensor, time_stamp, value and at (epoch microseconds)."""
    value = F.col("pm2_5_atm_a")
    return readings.filter(value.isNotNull() & ~F.isnan(value)).select(
        "station", "date", "sensor", "time_stamp", value.alias("value"), F.unix_micros("time_stamp").alias("at"))


def _median_difference(near: list[float], median: float) -> float:
    """The median of the absolute differences of sorted values from ``median``.

    The k values closest to it are neighbours, so halving finds where they begin.
    """
    n, found = len(near), []
    for k in ((n + 1) // 2, n // 2 + 1):
        first, last = 0, n - k
        while first < last:
            at = (first + last) // 2
            if median - near[at] > near[at + k] - median:
                first = at + 1
            else:
                last = at
        found.append(max(median - near[first], near[first + k - 1] - median))
    return sum(found) / 2


def _spikes(reach: int, factor: float, floor: float, least: int):
    """The spikes of one station's day. The values around each sample stay sorted from one sample to the next."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("at")
        at, value, day = table.column("at").to_numpy(), table.column("value").to_numpy(), table.column("day")[0].as_py()
        begin, end = np.searchsorted(at, at - reach, "left").tolist(), np.searchsorted(at, at + reach, "right").tolist()
        values, near, first, last = value.tolist(), [], 0, 0
        found, medians, spreads = [], [], []
        for k in range(*np.searchsorted(at, [day * _DAY, (day + 1) * _DAY]).tolist()):
            for v in values[last:end[k]]:
                insort(near, v)
            for v in values[first:begin[k]]:
                del near[bisect_left(near, v)]
            first, last, n = begin[k], end[k], len(near)
            median = (near[(n - 1) // 2] + near[n // 2]) / 2
            apart = abs(values[k] - median)
            if n >= least and apart > floor:
                spread = _median_difference(near, median)
                if apart > factor * NORMAL_SPREAD * spread:
                    found.append(k)
                    medians.append(median)
                    spreads.append(spread)
        spikes = table.select(["station", "date", "sensor", "time_stamp", "value"]).take(pa.array(found, pa.int64()))
        return spikes.append_column("median", pa.array(medians, pa.float64())).append_column("spread", pa.array(spreads, pa.float64()))

    return run


def spike_filter(readings: DataFrame, hours: float = 3, factor: float = 3, floor: float = 5, least: int = 5) -> DataFrame:
    """Samples that jump out of the ``hours`` before and after them.

    A sample is a spike when its pm2_5_atm_a differs from the median of its
    station's values around it by more than ``floor`` and by more than ``factor``
    standard deviations, estimated by the median difference; fewer than ``least``
    values around it tell nothing. Null and NaN values are left out.

    A station is split by UTC day. Samples near midnight go to both days, so each
    day has all that its own samples need.
    """
    reach = int(hours * _HOUR)
    ship_library(readings.sparkSession)
    rows = fine_dust(readings)
    days = F.sequence(F.floor((F.col("at") - reach) / _DAY), F.floor((F.col("at") + reach) / _DAY))
    return rows.withColumn("day", F.explode(days)).groupBy("station", "day").applyInArrow(
        _spikes(reach, factor, floor, least),
        "station string, date date, sensor bigint, time_stamp timestamp, value double, median double, spread double")


def hourly_nowcast(readings: DataFrame) -> DataFrame:
    """Each station's pm2_5_atm_a per hour, averaged over twelve hours so that fast changes show.

    The value i hours back has weight w^i, where w is the smallest of the hours'
    means over the largest, but at least a half: the more the level moves, the
    less the past counts. Hours with fewer than two means in the last three have
    no row. Readings are averaged by hour before anything else moves.
    """
    hours = fine_dust(readings).groupBy("station", F.floor(F.col("at") / _HOUR).alias("measured")).agg(F.avg("value").alias("value"))
    ago = F.sequence(F.lit(0), F.lit(NOWCAST_HOURS - 1))
    reached = hours.withColumn("ago", F.explode(ago)).groupBy("station", (F.col("measured") + F.col("ago")).alias("hour")).agg(
        F.count_if(F.col("ago") < 3).alias("recent"), F.collect_list(F.struct("ago", "value")).alias("means"),
        F.min("value").alias("low"), F.max("value").alias("high"),
    )
    steady = F.when(F.col("high") <= 0, 1.0).otherwise(F.greatest(F.lit(0.5), F.least(F.lit(1.0), F.col("low") / F.nullif("high", F.lit(0.0)))))
    total = lambda of: F.aggregate("means", F.lit(0.0), lambda sum_, x: sum_ + F.pow(F.col("steady"), x["ago"]) * of(x))
    return reached.filter("recent >= 2").withColumn("steady", steady).select(
        "station", F.timestamp_micros(F.col("hour") * _HOUR).alias("hour"), (total(lambda x: x["value"]) / total(lambda x: F.lit(1.0))).alias("nowcast"), F.size("means").alias("hours"))


def best_segments(values: np.ndarray, penalty: float) -> list[int]:
    """Where to begin each segment so that squared differences from segment means, plus ``penalty`` for each segment, are least."""
    values = values - values.mean()
    sums, squares = (np.concatenate(([0.0], np.cumsum(v))) for v in (values, values**2))
    least, last = np.zeros(len(values) + 1), np.zeros(len(values) + 1, int)
    begins = np.zeros(1, int)
    for end in range(1, len(values) + 1):
        cost = least[begins] + squares[end] - squares[begins] - (sums[end] - sums[begins]) ** 2 / (end - begins)
        best = int(np.argmin(cost))
        least[end], last[end] = cost[best] + penalty, begins[best]
        # A beginning that is worse by the penalty already can't become the best.
        begins = np.append(begins[cost <= least[end] + 1e-9], end)
    found, end = [], len(values)
    while end:
        end = int(last[end])
        found.append(end)
    return found[::-1]


def channel_change_points(agreement: DataFrame, penalty: float = 0.5) -> DataFrame:
    """Stretches of days over which a sensor's two channels differ by a steady gap.

    ``agreement`` is the result of ``channel_agreement``; its days with a gap
    make up a series for each station and quantity. Each series is divided
    into the segments that fit it best, a further one being worth ``penalty`` of
    squared difference. Returns each segment's first and last date, days and
    mean gap, and the change from the segment before. A series has one value a
    day, so a station fits into a task however many samples it has.
    """

    def run(series: pa.Table) -> pa.Table:
        series = series.sort_by("date")
        gap, dates = series.column("gap").to_numpy(), series.column("date")
        begin = np.array(best_segments(gap, penalty))
        size = np.diff(np.append(begin, len(gap)))
        mean = np.add.reduceat(gap, begin) / size
        keys = [pa.array([series.column(k)[0].as_py()] * len(begin), pa.string()) for k in ("station", "quantity")]
        change = pa.array([None, *np.diff(mean)], pa.float64())
        return pa.table([*keys, dates.take(pa.array(begin)), dates.take(pa.array(begin + size - 1)), pa.array(size), pa.array(mean), change],
                        names=["station", "quantity", "start_date", "end_date", "days", "mean_gap", "change"])

    ship_library(agreement.sparkSession)
    series = agreement.filter("gap is not null").select("station", "quantity", "date", "gap")
    return series.groupBy("station", "quantity").applyInArrow(
        run, "station string, quantity string, start_date date, end_date date, days bigint, mean_gap double, change double")


# Spikes by the default limits, in SQL over the readings table.
SPIKE_FILTER_SQL = f"""
WITH near AS (
  SELECT station, date, sensor, time_stamp, pm2_5_atm_a AS value, count(*) OVER around AS n, median(pm2_5_atm_a) OVER around AS median, mad(pm2_5_atm_a) OVER around AS spread
  FROM air_readings WHERE pm2_5_atm_a IS NOT NULL AND NOT isnan(pm2_5_atm_a)
  WINDOW around AS (PARTITION BY station ORDER BY time_stamp RANGE BETWEEN INTERVAL 3 HOURS PRECEDING AND INTERVAL 3 HOURS FOLLOWING)
)
SELECT * EXCLUDE (n) FROM near WHERE n >= 5 AND abs(value - median) > 5 AND abs(value - median) > 3 * {NORMAL_SPREAD} * spread
"""

# The hourly average, in SQL over the readings table.
HOURLY_NOWCAST_SQL = """
WITH hours AS (
  SELECT station, time_bucket(INTERVAL 1 HOUR, time_stamp) AS hour, avg(pm2_5_atm_a) AS value
  FROM air_readings WHERE pm2_5_atm_a IS NOT NULL AND NOT isnan(pm2_5_atm_a) GROUP BY ALL
), wanted AS (SELECT DISTINCT station, hour + INTERVAL 1 HOUR * k AS hour FROM hours, range(2) r(k)),
reached AS (
  SELECT w.station, w.hour, date_diff('hour', h.hour, w.hour) AS ago, h.value
  FROM wanted w JOIN hours h ON w.station = h.station AND h.hour <= w.hour AND h.hour > w.hour - INTERVAL 12 HOURS
), steady AS (
  SELECT station, hour, CASE WHEN max(value) <= 0 THEN 1 ELSE greatest(0.5, least(1, min(value) / nullif(max(value), 0))) END AS w
  FROM reached GROUP BY ALL HAVING count(*) FILTER (ago < 3) >= 2
)
SELECT station, hour, sum(value * w ** ago) / sum(w ** ago) AS nowcast, CAST(count(*) AS INTEGER) AS hours
FROM reached JOIN steady USING (station, hour) GROUP BY station, hour
"""
