"""Landed history responses: validation, decoding and the choice of response.

A response is ``{"fields": [...], "data": [[...], ...]}``: a header of field
names and a positional matrix of values, with its own field order. The JSON
is parsed once per response; values are read as text and cast, so integers,
floats and nulls of any response decode alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airvault.functions import epoch_seconds_to_utc
from airvault.schema import API_MEASURE_FIELDS, MEASURES, READING_COLUMNS, TIME_FIELD

_DOC_SCHEMA = T.StructType([
    T.StructField("fields", T.ArrayType(T.StringType())),
    T.StructField("data", T.ArrayType(T.ArrayType(T.StringType()))),
])

PAYLOAD_KEYS = ["payload_id", "station", "date", "sensor", "status", "fetched_at"]


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Payload rows with the parsed document and its problem, if any.

    Adds ``fields``, ``data``, ``reason`` (null when usable) and ``samples``
    (the number of data rows). Reasons, first that applies: 'http_status',
    'bad_json', 'repeated_field', 'no_time_stamp'.
    """
    # Behind explode, filters on the reason can't pull the parser into themselves and run it again.
    doc = F.explode(F.array(F.from_json(F.col("payload"), _DOC_SCHEMA)))
    parsed = payloads.select(*[c for c in payloads.columns if c != "payload"], doc.alias("_doc"))
    fields = F.col("_doc.fields")
    data = F.col("_doc.data")
    names = F.filter(fields, lambda f: f.isNotNull())
    reason = (
        F.when(~F.col("status").eqNullSafe(200), F.lit("http_status"))
        .when(fields.isNull() | data.isNull(), F.lit("bad_json"))
        .when(F.size(F.array_distinct(names)) < F.size(names), F.lit("repeated_field"))
        .when(~F.array_contains(fields, TIME_FIELD), F.lit("no_time_stamp"))
    )
    return parsed.select(
        *[c for c in parsed.columns if c != "_doc"],
        fields.alias("fields"), data.alias("data"), reason.alias("reason"),
        F.when(reason.isNull(), F.size(data)).otherwise(F.lit(0)).alias("samples"),
    )


def usable(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull())


def payload_quarantine(parsed: DataFrame) -> DataFrame:
    """Responses that cannot be decoded, with the reason."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        "payload_id", "station", "date", "sensor", "status", "reason"
    )


def decode_rows(parsed_usable: DataFrame, carry=("payload_id",), place: str | None = None) -> DataFrame:
    """One row per sample of each usable response.

    Field positions are looked up once per response, then each data row is
    read by position. A measure the response did not send, or a short row,
    gives null; unknown fields are ignored. No sample is dropped or reordered.
    ``place`` names an extra column for the sample's position in its response.
    """
    idx = {m: F.array_position(F.col("fields"), f).cast("int") for m, f in zip(MEASURES, API_MEASURE_FIELDS)}
    ts_idx = F.array_position(F.col("fields"), TIME_FIELD).cast("int")
    with_idx = parsed_usable.select(
        *carry, "data", ts_idx.alias("_i_ts"), *[v.alias("_i_" + m) for m, v in idx.items()]
    )
    rows = with_idx.select(
        *carry, *[F.col("_i_" + m) for m in ["ts"] + MEASURES],
        F.posexplode("data").alias(place, "_row") if place else F.explode("data").alias("_row"),
    )

    def cell(i):
        return F.get(F.col("_row"), F.col(i) - 1)

    epoch_s = cell("_i_ts")
    epoch = F.coalesce(epoch_s.try_cast("long"), epoch_s.try_cast("double").try_cast("long"))
    return rows.select(
        *carry, *([place] if place else []),
        epoch.alias("epoch_s"),
        *[cell("_i_" + m).try_cast("double").alias(m) for m in MEASURES],
    )


def decode_history(parsed: DataFrame) -> DataFrame:
    """payload_id, time_stamp and the 32 measures of every usable response's samples."""
    rows = decode_rows(usable(parsed))
    return rows.select("payload_id", epoch_seconds_to_utc(F.col("epoch_s")).alias("time_stamp"), *MEASURES)


def epoch_to_utc(parsed: DataFrame) -> DataFrame:
    """The sent epoch seconds of each sample next to the UTC instant."""
    rows = decode_rows(usable(parsed))
    return rows.select("payload_id", "epoch_s", epoch_seconds_to_utc(F.col("epoch_s")).alias("time_stamp"))


def annotate_readings(parsed_usable: DataFrame) -> DataFrame:
    """Decoded samples labelled with the requested station, day and sensor.

    The day is the requested one, never derived from the sample time, so a
    sample at the next midnight stays under the day it was asked for.
    """
    rows = decode_rows(parsed_usable, carry=("station", "date", "sensor"))
    rows = rows.withColumn("time_stamp", epoch_seconds_to_utc(F.col("epoch_s")))
    return rows.select(*READING_COLUMNS)


def select_measures(parsed: DataFrame) -> DataFrame:
    """Measures missing from each usable response, and the fields it sent beyond them."""
    wanted = F.array(*[F.lit(f) for f in API_MEASURE_FIELDS])
    known = F.array_union(wanted, F.array(F.lit(TIME_FIELD)))
    return usable(parsed).select(
        "payload_id",
        F.size("fields").alias("n_fields"),
        F.array_sort(F.array_except(wanted, F.col("fields"))).alias("missing_measures"),
        F.array_sort(F.array_distinct(F.filter("fields", lambda f: ~F.array_contains(known, f)))).alias("extra_fields"),
    )


def first_landings(parsed: DataFrame, keys) -> DataFrame:
    """The first usable response with samples for each key, and how many landed.

    The first is the earliest ``fetched_at``, ties to the smaller
    ``payload_id``. The rank is a window over each key's few landings;
    give it rows without ``fields`` and ``data``, since it shuffles them.
    """
    keys = list(keys)
    eligible = parsed.filter(F.col("reason").isNull() & (F.col("samples") > 0))
    order = Window.partitionBy(*keys).orderBy(F.col("fetched_at").asc(), F.col("payload_id").asc())
    return eligible.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") == 1).drop("_rank")


def parse_first_landings(payloads: DataFrame, keys) -> DataFrame:
    """The parsed first usable response with samples for each key.

    Ids and times are ranked, and only the chosen responses are decoded.
    """
    landings = parse_payloads(payloads).select(*PAYLOAD_KEYS, "reason", "samples")
    taken = first_landings(landings, keys).select("payload_id")
    return parse_payloads(payloads.join(taken, on="payload_id", how="left_semi"))


# Every landed response with its field list, data rows and decode problem
# (null when usable), in SQL over the payload table. A null entry is not a
# name, so it never makes a field repeated.
PARSED_PAYLOADS_SQL = r"""
WITH docs AS (
  SELECT *, CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS doc FROM history_payloads
), shaped AS (
  SELECT *,
         CASE WHEN json_type(doc) = 'OBJECT' AND json_type(doc, '$.fields') = 'ARRAY'
              THEN TRY_CAST(json_extract(doc, '$.fields') AS VARCHAR[]) END AS fields,
         coalesce(json_type(doc) = 'OBJECT' AND json_type(doc, '$.data') = 'ARRAY', false) AS has_data
  FROM docs
)
SELECT * EXCLUDE (doc, has_data, payload),
       CASE WHEN status <> 200 THEN 'http_status'
            WHEN fields IS NULL OR NOT has_data THEN 'bad_json'
            WHEN len(list_distinct(fields)) < len(list_filter(fields, lambda f: f IS NOT NULL)) THEN 'repeated_field'
            WHEN NOT list_contains(fields, 'time_stamp') THEN 'no_time_stamp' END AS reason,
       CASE WHEN has_data THEN CAST(json_extract(doc, '$.data') AS JSON[]) END AS data
FROM shaped
"""

# Responses that cannot be decoded, with the first reason, in SQL over the payload table.
PAYLOAD_QUARANTINE_SQL = f"""
SELECT payload_id, station, date, sensor, status, reason
FROM ({PARSED_PAYLOADS_SQL}) WHERE reason IS NOT NULL
"""


def _cell_sql(field: str) -> str:
    return f"json_extract_string(r, '$[' || CAST(list_position(fields, '{field}') - 1 AS VARCHAR) || ']')"


_EPOCH_SQL = "coalesce(TRY_CAST(ts_text AS BIGINT), CAST(trunc(TRY_CAST(ts_text AS DOUBLE)) AS BIGINT))"

# Every sample of every usable response, cells read by the response's own
# field positions, before any conversion; in SQL over the payload table.
_SAMPLE_CELLS_SQL = f"""
WITH usable AS (SELECT * FROM ({PARSED_PAYLOADS_SQL}) WHERE reason IS NULL),
samples AS (SELECT *, unnest(data) AS r FROM usable)
SELECT payload_id, station, date, sensor, fields,
       {_cell_sql(TIME_FIELD)} AS ts_text,
       {", ".join(f'{_cell_sql(f)} AS "{m}"' for m, f in zip(MEASURES, API_MEASURE_FIELDS))}
FROM samples
"""

# The decoded samples of usable responses, in SQL over the payload table.
DECODE_HISTORY_SQL = f"""
SELECT payload_id, to_timestamp({_EPOCH_SQL}) AS time_stamp,
       {", ".join(f'TRY_CAST("{m}" AS DOUBLE) AS "{m}"' for m in MEASURES)}
FROM ({_SAMPLE_CELLS_SQL})
"""

# The sent epoch seconds of each sample next to its UTC instant, in SQL over the payload table.
EPOCH_TO_UTC_SQL = f"""
SELECT payload_id, {_EPOCH_SQL} AS epoch_s, to_timestamp({_EPOCH_SQL}) AS time_stamp
FROM ({_SAMPLE_CELLS_SQL})
"""

# Missing measures and extra fields of each usable response, in SQL over the payload table.
SELECT_MEASURES_SQL = f"""
WITH usable AS (SELECT * FROM ({PARSED_PAYLOADS_SQL}) WHERE reason IS NULL)
SELECT payload_id, CAST(len(fields) AS INTEGER) AS n_fields,
       list_sort(list_filter([{", ".join(f"'{f}'" for f in API_MEASURE_FIELDS)}], lambda w: NOT list_contains(fields, w))) AS missing_measures,
       list_sort(list_distinct(list_filter(fields, lambda f: NOT list_contains([{", ".join(f"'{f}'" for f in [TIME_FIELD] + API_MEASURE_FIELDS)}], f)))) AS extra_fields
FROM usable
"""

# Decoded samples of usable responses with their payload id and the requested
# station, day and sensor, in SQL over the payload table.
LABELLED_SAMPLES_SQL = f"""
SELECT payload_id, station, date, sensor, to_timestamp({_EPOCH_SQL}) AS time_stamp,
       {", ".join(f'TRY_CAST("{m}" AS DOUBLE) AS "{m}"' for m in MEASURES)}
FROM ({_SAMPLE_CELLS_SQL})
"""

# Decoded samples labelled with the requested station, day and sensor, in
# archive column order, in SQL over the payload table.
ANNOTATE_READINGS_SQL = f"""
SELECT * EXCLUDE (payload_id) FROM ({LABELLED_SAMPLES_SQL})
"""
