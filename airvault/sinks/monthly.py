"""A compact copy of the archive: one file per station and month, sorted by time.

``<root>/station=<id>/month=<YYYY-MM>.parquet`` holds the 36 archive columns.
New station-days are folded into the files of their months; the task that has
a month's new rows reads the file it replaces, so nothing is listed and no other
file is opened. Files appear whole or not at all, and folding the same rows in
again gives the same file, so lost tasks are simply run again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airvault.schema import READING_COLUMNS, canonical_readings
from airvault.session import ship_library
from airvault.storage import local_path

RECEIPT_SCHEMA = "station string, month date, days bigint, rows bigint, first_time timestamp, last_time timestamp"


def month_path(root: str, station: str, month) -> str:
    """Where a station's month is stored. Characters that file names can't hold are percent-encoded."""
    return f"{root.rstrip('/')}/station={quote(station, safe=' ')}/month={month:%Y-%m}.parquet"


def _month_writer(root: str, fold: bool) -> Callable[[pa.Table], pa.Table]:
    def write(rows: pa.Table) -> pa.Table:
        station, month = (rows.column(name)[0].as_py() for name in ("station", "month"))
        rows = rows.select(READING_COLUMNS)
        path = month_path(local_path(root), station, month)
        files, path = pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), path)
        if fold and files.get_file_info(path).type == pafs.FileType.File:
            with files.open_input_file(path) as stored:
                old = pq.read_table(stored).cast(rows.schema)
            replaced = pc.is_in(old.column("date"), value_set=pc.unique(rows.column("date")))
            rows = pa.concat_tables([old.filter(pc.invert(replaced)), rows])
        rows = rows.sort_by("time_stamp")
        folder, name = path.rsplit("/", 1)
        files.create_dir(folder, recursive=True)
        staged = f"{folder}/.{name}.{uuid.uuid4().hex}"
        pq.write_table(rows, staged, filesystem=files)
        files.move(staged, path)
        times = pc.min_max(rows.column("time_stamp")).as_py()
        found = [station, month, pc.count_distinct(rows.column("date")).as_py(), len(rows), times["min"], times["max"]]
        types = [pa.string(), pa.date32(), pa.int64(), pa.int64(), *[rows.schema.field("time_stamp").type] * 2]
        return pa.table([pa.array([x], kind) for x, kind in zip(found, types)], ["station", "month", "days", "rows", "first_time", "last_time"])

    return write


def write_months(readings: DataFrame, root: str, receipts_path: str, fold: bool = False) -> DataFrame:
    """Write readings into the monthly copy at ``root`` and return a receipt for each file written.

    With ``fold`` the station-days among the readings replace those of the copy,
    and the rest of their months stays; otherwise each file is written anew.
    Months are those of ``date``, whatever a sample's time. Rows without a station or date
    are left out. A task holds one station's month. Receipts (days, rows, first and last time of
    the whole file) are saved at ``receipts_path`` as the job runs, so the files are written once.
    """
    spark = readings.sparkSession
    ship_library(spark)
    rows = canonical_readings(readings).filter("station is not null and date is not null").withColumn("month", F.trunc("date", "month"))
    receipts = rows.groupBy("station", "month").applyInArrow(_month_writer(root, fold), RECEIPT_SCHEMA)
    receipts.write.parquet(receipts_path)
    return spark.read.schema(RECEIPT_SCHEMA).parquet(receipts_path)
