"""Quantiles of measures over any date range, from stored daily summaries.

A summary is a sketch of a day's values (KLL), a few kilobytes at most. Sketches
of different days merge, so a range of any length is answered from one row per
station-day, without its samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airvault.operators import explorer
from airvault.schema import DEFAULT_VARIABLE, MEASURES, PARTITION_KEYS, c

#: Values a sketch holds, roughly. At this size ranks are off by less than 0.01.
SKETCH_SIZE = 800
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def daily_summaries(readings: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """One row per station-day with a sketch of each measure's values; nulls and NaN are left out."""
    values = {m: F.nanvl(c(m), F.lit(None).cast("double")) for m in MEASURES}
    return readings.groupBy(*PARTITION_KEYS).agg(*(F.when(F.count(v) > 0, F.kll_sketch_agg_double(v, size)).alias(m) for m, v in values.items()))


def measure_quantiles(requests: DataFrame, summaries: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """Each request's number of values, and their 5 %, 50 % and 95 % quantiles, from the summaries of its dates.

    Stations, dates and variables are resolved as the explorer does. Requests
    without values, or for unknown stations or measures, give no row.
    """
    dates = explorer.request_dates(explorer.resolve_requests(requests, summaries.select(*PARTITION_KEYS)))
    wanted = dates.select("request_id", "station", "date", F.coalesce("variable", F.lit(DEFAULT_VARIABLE)).alias("variable"))
    sketches = wanted.join(summaries, PARTITION_KEYS).select("request_id", "variable", explorer.chosen_measure(F.col("variable")).alias("sketch"))
    merged = sketches.filter("sketch is not null").groupBy("request_id", "variable").agg(F.kll_merge_agg_double("sketch", size).alias("sketch"))
    return merged.select(
        "request_id", "variable", F.kll_sketch_get_n_double("sketch").alias("n"),
        *(F.kll_sketch_get_quantile_double("sketch", F.lit(share)).alias(name) for name, share in QUANTILES.items()))
