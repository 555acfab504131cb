"""Built-in column expressions used across the archive.

All of them stay inside Spark's code generation. Time helpers work on epoch
arithmetic, so no value depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "epoch_seconds_to_utc",
    "day_start_epoch",
    "epoch_millis",
    "utc_text",
    "utc_iso_z",
    "iso_date_text",
    "parse_deployment_date",
    "partition_path",
    "strip_trailing_slashes",
    "parse_partition_path",
    "display_name",
    "station_label",
    "format_cell",
    "to_double",
    "utc_instant",
    "utc_date",
    "date_literal",
]

SECONDS_PER_DAY = 86400


def epoch_seconds_to_utc(epoch_s: Column) -> Column:
    """Epoch seconds to a timestamp instant; null stays null."""
    return F.timestamp_seconds(epoch_s)


def day_start_epoch(date_col: Column) -> Column:
    """Epoch seconds of a date's 00:00:00 UTC."""
    return F.unix_date(date_col).cast("long") * F.lit(SECONDS_PER_DAY)


def epoch_millis(ts: Column) -> Column:
    """Whole milliseconds since the epoch; sub-millisecond parts are cut off."""
    return F.unix_millis(ts)


def _utc_parts(ts: Column):
    secs = F.unix_seconds(ts)
    days = F.floor(secs / SECONDS_PER_DAY)
    sod = secs - days * SECONDS_PER_DAY
    day = F.date_from_unix_date(days.cast("int")).cast("string")
    h = F.floor(sod / 3600).cast("int")
    m = F.floor((sod % 3600) / 60).cast("int")
    s = (sod % 60).cast("int")
    return day, h, m, s


def utc_text(ts: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' in UTC, seconds cut off, whatever the session zone."""
    day, h, m, s = _utc_parts(ts)
    return F.when(ts.isNotNull(), F.format_string("%s %02d:%02d:%02d", day, h, m, s))


def utc_iso_z(ts: Column) -> Column:
    """'YYYY-MM-DDTHH:MM:SSZ' in UTC at second precision."""
    day, h, m, s = _utc_parts(ts)
    return F.when(ts.isNotNull(), F.format_string("%sT%02d:%02d:%02dZ", day, h, m, s))


def iso_date_text(date_col: Column) -> Column:
    """A date as 'YYYY-MM-DD' text."""
    return date_col.cast("string")


# A registry date: 'YYYY-MM-DD', optionally followed by 'T' and a time of day.
_DEPLOYMENT_DATE = r"^(\d{4}-\d{2}-\d{2})(T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$"


def parse_deployment_date(text: Column) -> Column:
    """Read a registry date; anything but a real calendar date gives null."""
    day = F.regexp_extract(text, _DEPLOYMENT_DATE, 1)
    return F.when(text.rlike(_DEPLOYMENT_DATE), F.try_to_date(day, "yyyy-MM-dd"))


def strip_trailing_slashes(base: str) -> str:
    return base.rstrip("/")


def partition_path(base: str, station: Column, date_col: Column) -> Column:
    """Object key of a station-day: base/station=S/date=D/S_D.parquet."""
    d = iso_date_text(date_col)
    return F.concat(
        F.lit(strip_trailing_slashes(base) + "/station="), station,
        F.lit("/date="), d, F.lit("/"), station, F.lit("_"), d, F.lit(".parquet"),
    )


_KEY_PATTERN = r"station=([^/]+)/date=(\d{4}-\d{2}-\d{2})/"


def parse_partition_path(path: Column, size: Column, prefix: str) -> Column:
    """struct(station, date) of a data-file key, or nulls for any other object.

    A data file lies under ``prefix/``, ends with '.parquet', is not empty
    and holds 'station=S/date=D/' with a real calendar date D; the first such
    match gives the keys.
    """
    first_date = F.try_to_date(F.regexp_extract(path, _KEY_PATTERN, 2), "yyyy-MM-dd")
    first = F.struct(F.regexp_extract(path, _KEY_PATTERN, 1).alias("station"), first_date.alias("date"))
    stations = F.regexp_extract_all(path, F.lit(_KEY_PATTERN), 1)
    dates = F.regexp_extract_all(path, F.lit(_KEY_PATTERN), 2)
    pairs = F.arrays_zip(stations.alias("s"), dates.alias("d"))
    parsed = F.transform(pairs, lambda p: F.struct(p["s"].alias("station"), F.try_to_date(p["d"], "yyyy-MM-dd").alias("date")))
    later_valid = F.get(F.filter(parsed, lambda p: p["date"].isNotNull()), 0)
    is_data = (
        path.startswith(strip_trailing_slashes(prefix) + "/")
        & path.endswith(".parquet")
        & (size > 0)
    )
    empty = F.struct(F.lit(None).cast("string").alias("station"), F.lit(None).cast("date").alias("date"))
    keys = F.when(first_date.isNotNull(), first).when(F.size(stations) > 1, later_valid)
    return F.when(is_data, F.coalesce(keys, empty)).otherwise(empty)


def display_name(name: Column, station_id: Column) -> Column:
    """Name to show: the id when the name is null or empty."""
    return F.coalesce(F.nullif(name, F.lit("")), station_id)


def station_label(name: Column, station_id: Column, dates: Column) -> Column:
    """'name (id)', marked ' — no data' when the station has no stored day."""
    base = F.concat(name, F.lit(" ("), station_id, F.lit(")"))
    return F.when(F.size(dates) == 0, F.concat(base, F.lit(" — no data"))).otherwise(base)


def format_cell(v: Column) -> Column:
    """A measure as the explorer's table prints it.

    Null prints as '', whole numbers as plain digits, anything else with two
    decimals, rounding the exact binary value half away from zero. Exact ties
    are odd multiples of 1/8; ``format_string`` rounds those away from zero,
    while ``format_number`` rounds every other value from its exact binary
    expansion.
    """
    whole = (v % 1) == 0
    tie = F.abs(v * 8) % 2 == 1
    return (
        F.when(v.isNull(), F.lit(""))
        .when(whole & (F.abs(v) < 1e18), v.cast("long").cast("string"))
        .when(whole, F.call_function("format_number", v, F.lit("0")))
        .when(tie, F.format_string("%.2f", v))
        .otherwise(F.call_function("format_number", v, F.lit("0.00")))
    )


def to_double(col: Column) -> Column:
    """A number as double for display; null stays null and text that is not a number becomes null."""
    return col.try_cast("double")


def utc_instant(value) -> Column:
    """A literal instant from a datetime or 'YYYY-MM-DD[ HH:MM:SS]' text read as UTC."""
    import datetime as _dt

    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, _dt.date) and not isinstance(value, _dt.datetime):
        value = _dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    micros = (value - epoch) // _dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def date_literal(value) -> Column:
    """A date literal from a date or 'YYYY-MM-DD' text."""
    import datetime as _dt

    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value)
