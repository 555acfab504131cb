"""Schemas, measure names and column helpers shared by every module."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 32 measures requested from the history service, spelled as the
# service spells them, in archive order (two channels, _a and _b).
API_MEASURE_FIELDS = [
    "humidity_a", "humidity_b", "temperature_a", "temperature_b",
    "pressure_a", "pressure_b", "voc_a", "voc_b",
    "pm1.0_atm_a", "pm1.0_atm_b", "pm2.5_atm_a", "pm2.5_atm_b",
    "pm10.0_atm_a", "pm10.0_atm_b", "scattering_coefficient_a", "scattering_coefficient_b",
    "deciviews_a", "deciviews_b", "visual_range_a", "visual_range_b",
    "0.3_um_count_a", "0.3_um_count_b", "0.5_um_count_a", "0.5_um_count_b",
    "1.0_um_count_a", "1.0_um_count_b", "2.5_um_count_a", "2.5_um_count_b",
    "5.0_um_count_a", "5.0_um_count_b", "10.0_um_count_a", "10.0_um_count_b",
]

TIME_FIELD = "time_stamp"

_COUNT_FIELD = re.compile(r"^(\d+)\.(\d+)_um_count_([ab])$")


def column_for_field(field: str) -> str:
    """Archive column name of a service field.

    Dots become underscores, and particle counts are led by ``count_`` so
    that no column name starts with a digit: ``pm2.5_atm_a`` is stored as
    ``pm2_5_atm_a`` and ``0.3_um_count_a`` as ``count_0_3_um_a``.
    """
    m = _COUNT_FIELD.match(field)
    if m:
        return f"count_{m.group(1)}_{m.group(2)}_um_{m.group(3)}"
    return field.replace(".", "_")


MEASURES = [column_for_field(f) for f in API_MEASURE_FIELDS]
FIELD_OF_MEASURE = dict(zip(MEASURES, API_MEASURE_FIELDS))

PARTITION_KEYS = ["station", "date"]
READING_KEYS = ["station", "date", "sensor", "time_stamp"]
READING_COLUMNS = READING_KEYS + MEASURES

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("sensor", T.LongType()),
        T.StructField("time_stamp", T.TimestampType()),
    ]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
)

# Default values of a run: the day the run starts, and where data files live.
DEFAULT_TODAY = "2024-04-01"
DEFAULT_ARCHIVE_PREFIX = "air-quality"
DEFAULT_VARIABLE = "pm2_5_atm_a"
PAGE_SIZE = 50
RECENT_DAYS = 7


def c(name: str) -> Column:
    """A column reference that is safe for any name, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


def measure_hashes() -> list[Column]:
    """Two 64-bit hashes, named first and second, of a row's measures and of which of them are null; NaN equals NaN."""
    absent = F.concat(*(F.when(c(m).isNull(), "1").otherwise("0") for m in MEASURES))
    return [F.xxhash64(F.lit(seed), absent, *(c(m) for m in MEASURES)).alias(seed) for seed in ("first", "second")]


def canonical_readings(df, keep_extra: bool = False):
    """Project readings to the 36 archive columns with their archive types.

    Absent measures become typed nulls, so files that dropped a silent
    channel line up with complete ones.
    """
    cols = []
    present = set(df.columns)
    for field in READINGS_SCHEMA.fields:
        if field.name in present:
            cols.append(c(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    if keep_extra:
        cols += [c(n) for n in df.columns if n not in READINGS_SCHEMA.fieldNames()]
    return df.select(*cols)
