"""The deployment registry: paged JSON read from the registry service.

Each page body is ``{"records": [{"id", "createdTime", "fields": {...}}]}``.
Records are decoded field by field, so one odd value never blanks a page.
Registry order is page number, then position in the page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airvault.functions import parse_deployment_date

# Record fields of the registry, as the registry names them.
FIELD_DEPLOYMENT_ID = "Deployment ID"
FIELD_REGISTRATION_ID = "Registration ID"
FIELD_STATION_ID = "Station ID"
FIELD_DEPLOYMENT_DATE = "Deployment Date"

_PAGE_SCHEMA = T.StructType([T.StructField("records", T.ArrayType(T.StringType()))])
_RECORD_SCHEMA = T.StructType([T.StructField("fields", T.StringType())])
_FIELDS_SCHEMA = T.StructType([
    T.StructField(FIELD_DEPLOYMENT_ID, T.StringType()),
    T.StructField(FIELD_REGISTRATION_ID, T.StringType()),
    T.StructField(FIELD_STATION_ID, T.StringType()),
    T.StructField(FIELD_DEPLOYMENT_DATE, T.StringType()),
])


def deployments_source(pages: DataFrame) -> DataFrame:
    """One row per registry record of every page, in registry order.

    A page without a ``records`` array, or one that does not parse, gives no
    rows; a record without ``fields`` gives a row of nulls. Text is kept as
    sent. Parsed fields pass through ``explode``, which filters don't cross, so
    they are parsed once however often they are used.
    """
    records = pages.select(
        "page_no",
        F.posexplode(F.from_json("body", _PAGE_SCHEMA)["records"]).alias("pos", "record"),
    )
    fields = records.select(
        "page_no", "pos",
        F.explode(F.array(F.from_json(F.from_json("record", _RECORD_SCHEMA)["fields"], _FIELDS_SCHEMA))).alias("f"),
    )
    f = F.col("f")
    ids = F.from_json(f[FIELD_STATION_ID], T.ArrayType(T.StringType()))
    return fields.withColumn("ids", F.explode(F.array(ids))).select(
        F.col("page_no").cast("long").alias("page_no"),
        F.col("pos").cast("int").alias("pos"),
        f[FIELD_DEPLOYMENT_ID].alias("deployment_id"),
        f[FIELD_REGISTRATION_ID].try_cast("long").alias("registration_id"),
        F.col("ids").alias("station_ids"),
        f[FIELD_DEPLOYMENT_DATE].alias("deployment_date_text"),
    )


def deployment_keys(records: DataFrame) -> DataFrame:
    """Station, sensor and deployment date of each record.

    The station is the first listed id, kept exactly as written; later ids
    are ignored. The date is read only when it is a real calendar date.
    """
    return records.select(
        "page_no", "pos", "deployment_id",
        F.get(F.col("station_ids"), 0).alias("station"),
        F.col("registration_id").alias("sensor"),
        parse_deployment_date(F.col("deployment_date_text")).alias("deployment_date"),
    )


def has_station(col="station"):
    s = F.col(col)
    return s.isNotNull() & (s != "")


def valid_deployments(keys: DataFrame) -> DataFrame:
    """Records that can be archived: a station, a sensor and a readable date."""
    return keys.filter(has_station() & F.col("sensor").isNotNull() & F.col("deployment_date").isNotNull())


def registry_rejects(keys: DataFrame) -> DataFrame:
    """Records left out of archiving, with the first reason that applies."""
    reason = (
        F.when(~has_station(), F.lit("no_station"))
        .when(F.col("sensor").isNull(), F.lit("no_sensor"))
        .when(F.col("deployment_date").isNull(), F.lit("bad_date"))
    )
    return (
        keys.select("page_no", "pos", "deployment_id", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def repeated_registry_records(records: DataFrame) -> DataFrame:
    """Groups of two or more records equal in all four fields, nulls included."""
    content = ["deployment_id", "registration_id", "station_ids", "deployment_date_text"]
    return (
        records.groupBy(*content)
        .agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("page_no", "pos")).alias("first"))
        .filter(F.col("copies") >= 2)
        .select(*content, "copies", F.col("first.page_no").alias("page_no"), F.col("first.pos").alias("pos"))
    )


# Registry records with their keys, in SQL over the page table: one row per
# record in registry order, station as the first listed id.
DEPLOYMENT_KEYS_SQL = r"""
WITH pages AS (
  SELECT page_no, CAST(json_extract(body, '$.records') AS JSON[]) AS recs
  FROM registry_pages
  WHERE json_valid(body) AND json_type(json_extract(body, '$.records')) = 'ARRAY'
), records AS (
  SELECT page_no, generate_subscripts(recs, 1) - 1 AS pos, unnest(recs) AS rec FROM pages
), fields AS (
  SELECT page_no, pos,
         json_extract_string(rec, '$.fields."Deployment ID"') AS deployment_id,
         json_extract_string(rec, '$.fields."Station ID"[0]') AS station,
         TRY_CAST(json_extract_string(rec, '$.fields."Registration ID"') AS BIGINT) AS sensor,
         json_extract_string(rec, '$.fields."Deployment Date"') AS date_text
  FROM records
)
SELECT page_no, CAST(pos AS INTEGER) AS pos, deployment_id, station, sensor,
       CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}.*)?')
            THEN TRY_CAST(substr(date_text, 1, 10) AS DATE) END AS deployment_date
FROM fields
"""

# Records that can be archived, in SQL over the page table.
VALID_DEPLOYMENTS_SQL = f"""
WITH keys AS ({DEPLOYMENT_KEYS_SQL})
SELECT * FROM keys
WHERE station IS NOT NULL AND station <> '' AND sensor IS NOT NULL AND deployment_date IS NOT NULL
"""

# Records left out of archiving with the first reason that applies, in SQL over the page table.
REGISTRY_REJECTS_SQL = f"""
WITH keys AS ({DEPLOYMENT_KEYS_SQL}),
reasons AS (
  SELECT page_no, pos, deployment_id,
         CASE WHEN station IS NULL OR station = '' THEN 'no_station'
              WHEN sensor IS NULL THEN 'no_sensor'
              WHEN deployment_date IS NULL THEN 'bad_date' END AS reason
  FROM keys
)
SELECT * FROM reasons WHERE reason IS NOT NULL
"""

# One row per registry record of every page, fields as sent, in SQL over the page table.
DEPLOYMENTS_SOURCE_SQL = r"""
WITH pages AS (
  SELECT page_no, CAST(json_extract(body, '$.records') AS JSON[]) AS recs
  FROM registry_pages
  WHERE json_valid(body) AND json_type(json_extract(body, '$.records')) = 'ARRAY'
), records AS (
  SELECT page_no, generate_subscripts(recs, 1) - 1 AS pos, unnest(recs) AS rec FROM pages
)
SELECT page_no, CAST(pos AS INTEGER) AS pos,
       json_extract_string(rec, '$.fields."Deployment ID"') AS deployment_id,
       TRY_CAST(json_extract_string(rec, '$.fields."Registration ID"') AS BIGINT) AS registration_id,
       TRY_CAST(json_extract(rec, '$.fields."Station ID"') AS VARCHAR[]) AS station_ids,
       json_extract_string(rec, '$.fields."Deployment Date"') AS deployment_date_text
FROM records
"""

# Groups of two or more records equal in all four fields, nulls included, in SQL over the page table.
REPEATED_REGISTRY_RECORDS_SQL = f"""
WITH src AS ({DEPLOYMENTS_SOURCE_SQL})
SELECT deployment_id, registration_id, station_ids, deployment_date_text, count(*) AS copies,
       first(page_no ORDER BY page_no, pos) AS page_no, first(pos ORDER BY page_no, pos) AS pos
FROM src GROUP BY deployment_id, registration_id, station_ids, deployment_date_text
HAVING count(*) >= 2
"""
