"""Writers: partition overwrite, named files and the manifest document."""

import datetime as dt
import io
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from airvault.schema import MEASURES, READINGS_SCHEMA
from airvault.sinks.day_files import tables_by_key, write_small_file
from airvault.sinks.named_files import write_named_files
from airvault.sources.archive import archive_rows, archive_scan


def readings(spark, rows):
    full = [(s, d, 1, t) + (v,) + (None,) * 31 for s, d, t, v in rows]
    return spark.createDataFrame(full, READINGS_SCHEMA)


D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def test_named_files(spark, scratch):
    rows = readings(spark, [("a b", D1, dt.datetime(2024, 1, 1, 3), 3.0), ("a b", D1, dt.datetime(2024, 1, 1, 1), 1.0),
                            ("c", D2, dt.datetime(2024, 1, 3, 0), 2.0)])
    receipts = write_named_files(rows, f"{scratch}/store", f"{scratch}/receipts")
    got = sorted((r.station, r.path, r.rows) for r in receipts.collect())
    assert got == [("a b", "air-quality/station=a b/date=2024-01-01/a b_2024-01-01.parquet", 2),
                   ("c", "air-quality/station=c/date=2024-01-02/c_2024-01-02.parquet", 1)]
    import pyarrow.parquet as pq

    table = pq.ParquetFile(f"{scratch}/store/air-quality/station=a b/date=2024-01-01/a b_2024-01-01.parquet").read()
    assert table.column_names[:4] == ["station", "date", "sensor", "time_stamp"] and len(table.column_names) == 36
    assert table.column("humidity_a").to_pylist() == [1.0, 3.0]
    leftovers = [n for _, _, files in os.walk(f"{scratch}/store") for n in files if n.endswith(".tmp")]
    assert leftovers == []


def test_channels_are_compared(spark):
    import datetime as dt

    from airvault.operators.audits import channel_agreement
    from airvault.schema import MEASURES

    day = dt.date(2024, 1, 1)
    pairs = {"humidity": (1.0, 1.1), "temperature": (None, 2.0), "pressure": (None, None), "voc": (1.0, 9.0), "pm1_0_atm": (5.0, None)}
    rows = [("s", day, *((pairs.get(name[:-2], (0.0, 0.0))[name.endswith("_b")] if name[:-2] != "deciviews" else (7.0, float(k))[name.endswith("_b")]) for name in MEASURES)) for k in range(12)]
    readings = spark.createDataFrame(rows, "station string, date date, " + ", ".join(f"{name} double" for name in MEASURES))
    found = {row.quantity: (row.n_a, row.n_b, row.verdict) for row in channel_agreement(readings).collect()}
    assert len(found) == 16
    assert found["humidity"] == (12, 12, "agree") and found["temperature"] == (0, 12, "dead_a") and found["pressure"] == (0, 0, "no_data")
    assert found["voc"] == (12, 12, "diverging") and found["pm1_0_atm"] == (12, 0, "dead_b") and found["deciviews"] == (12, 12, "stuck_a")
    assert found["visual_range"] == (12, 12, "agree")


def test_rows_of_a_key_may_span_batches():
    rows = [("a", 1), ("a", 1), ("a", 2), ("b", 2), ("b", 2), ("b", 2), ("c", 1)]
    for size in (1, 2, 3, 7):
        batches = pa.table([list(column) for column in zip(*rows)], ["station", "date"]).to_batches(size)
        found = [(t.column("station")[0].as_py(), t.column("date")[0].as_py(), len(t)) for t in tables_by_key(batches, ["station", "date"])]
        assert found == [("a", 1, 2), ("a", 2, 1), ("b", 2, 3), ("c", 1, 1)]


def test_small_files_are_written_in_one_piece():
    pieces = []

    class Out(io.BytesIO):
        def write(self, data):
            pieces.append(bytes(data))
            return len(data)

    class Files:
        def open_output_stream(self, path):
            return Out()

    table = pa.table({name: [1.5, None] for name in MEASURES})
    write_small_file(table, "any.parquet", Files())
    assert len(pieces) == 1 and pq.read_table(io.BytesIO(pieces[0])).equals(table)
