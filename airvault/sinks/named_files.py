"""The named-file layout: one file per station-day at a path a reader can compute.

``<base>/station=<id>/date=<YYYY-MM-DD>/<id>_<YYYY-MM-DD>.parquet`` holds the
36 archive columns, keys included, sorted by time. Each is written to a hidden
temporary name and then moved into place, so a file appears whole or not at
all and a retried task simply replaces it.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airvault.schema import DEFAULT_ARCHIVE_PREFIX, PARTITION_KEYS, canonical_readings
from airvault.session import ship_library
from airvault.sinks.day_files import in_batches, sorted_by_key, tables_by_key, write_small_file
from airvault.storage import local_path

RECEIPT_SCHEMA = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("path", T.StringType()),
    T.StructField("rows", T.LongType()),
])
RECEIPT_ARROW = pa.schema([("station", pa.string()), ("date", pa.date32()), ("path", pa.string()), ("rows", pa.int64())])


def named_file_key(prefix: str, station: str, day) -> str:
    d = day.isoformat()
    return f"{prefix.rstrip('/')}/station={station}/date={d}/{station}_{d}.parquet"


def _writer(store_root: str, prefix: str):
    root = local_path(store_root).rstrip("/")

    def write(batches):
        fs, base = pafs.FileSystem.from_uri(root) if "://" in root else (pafs.LocalFileSystem(), root)

        def receipts():
            for table in tables_by_key(batches, PARTITION_KEYS):
                station, day = (table.column(name)[0].as_py() for name in PARTITION_KEYS)
                key = named_file_key(prefix, station, day)
                final = f"{base}/{key}"
                folder = final.rsplit("/", 1)[0]
                tmp = f"{folder}/.{uuid.uuid4().hex}.tmp"
                fs.create_dir(folder, recursive=True)
                write_small_file(table, tmp, fs)
                fs.move(tmp, final)
                yield station, day, key, table.num_rows

        yield from in_batches(receipts(), RECEIPT_ARROW)

    return write


def write_named_files(rows: DataFrame, store_root: str, receipts_path: str, prefix: str = DEFAULT_ARCHIVE_PREFIX) -> DataFrame:
    """Write each station-day as one named file and return the receipts.

    The receipts are saved at ``receipts_path`` as the job runs, so the files
    are written exactly once, and the returned frame reads them back.
    """
    spark: SparkSession = rows.sparkSession
    ship_library(spark)
    data = canonical_readings(rows).filter(F.col("station").isNotNull() & F.col("date").isNotNull())
    receipts = sorted_by_key(data, PARTITION_KEYS, "time_stamp").mapInArrow(_writer(store_root, prefix), RECEIPT_SCHEMA)
    receipts.write.mode("overwrite").parquet(receipts_path)
    return spark.read.schema(RECEIPT_SCHEMA).parquet(receipts_path)
