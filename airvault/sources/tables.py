"""The input tables of a run, read by name from one folder of Parquet files.

Every table is read with an explicit schema, so no type is inferred from
file contents or folder names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from airvault.schema import READINGS_SCHEMA

TABLE_SCHEMAS = {
    "registry_pages": T.StructType([
        T.StructField("page_no", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]),
    "station_directory": T.StructType([
        T.StructField("pos", T.LongType()),
        T.StructField("station", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation", T.DoubleType()),
        T.StructField("network", T.StringType()),
    ]),
    "history_payloads": T.StructType([
        T.StructField("payload_id", T.LongType()),
        T.StructField("station", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("sensor", T.LongType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]),
    "air_readings": READINGS_SCHEMA,
    "archive_listing": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("last_modified", T.TimestampType()),
    ]),
    "view_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("station", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("variable", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("search", T.StringType()),
    ]),
    "measure_catalog": T.StructType([
        T.StructField("variable", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("chartable", T.BooleanType()),
    ]),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))
