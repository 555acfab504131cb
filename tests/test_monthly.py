"""The monthly copy of the archive."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from airvault import jobs
from airvault.plans.catch_up import INCREMENTAL_ARCHIVE_SQL
from airvault.schema import MEASURES, READING_COLUMNS, READINGS_SCHEMA
from airvault.sinks.monthly import month_path, write_months
from tests.helpers import date_columns, pandas_rows, spark_rows
from tests.test_oracles import duck

# The files of the copy after the catch-up, in SQL over the input tables.
EXPECTED = f"""
WITH fresh AS ({INCREMENTAL_ARCHIVE_SQL}), rows AS (
  SELECT station, date, time_stamp, true AS fresh FROM fresh
  UNION ALL
  SELECT station, date, time_stamp, false FROM air_readings a ANTI JOIN fresh f ON a.station = f.station AND a.date = f.date
)
SELECT station, CAST(date_trunc('month', date) AS DATE) AS month, count(DISTINCT date) AS days, count(*) AS rows,
       min(time_stamp) AS first_time, max(time_stamp) AS last_time, bool_or(fresh) AS rewritten
FROM rows GROUP BY ALL
"""


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_files_equal_sql(spark, data_root, folder):
    found = jobs.monthly_archive(spark, f"{data_root}/{folder}")
    expected = duck(f"{data_root}/{folder}").execute(EXPECTED).df()
    assert spark_rows(found) == pandas_rows(expected, found.columns, date_columns(found))


def rows(spark, days):
    """Made-up samples: (station, date, hours of the day, value)."""
    at = lambda day, hour: dt.datetime.combine(day, dt.time()) + dt.timedelta(hours=hour)
    return spark.createDataFrame([(s, day, 1, at(day, h), *(value if m == "voc_a" else None for m in MEASURES)) for s, day, hours, value in days for h in hours], READINGS_SCHEMA)


def test_only_months_with_new_days_change(spark, scratch):
    day = lambda month, k: dt.date(2024, month, k)
    root = os.path.join(scratch, "copy")
    stored = [("a/b c", day(1, 2), [5, 1, 1, 30 * 24], 1.0), ("a/b c", day(1, 3), [0], 1.0), ("a/b c", day(2, 1), [0], 1.0), ("B", day(1, 2), [0], 1.0), ("b", day(1, 2), [0], 1.0)]
    assert write_months(rows(spark, stored), root, f"{scratch}/first").count() == 4
    paths = {(s, m): month_path(root, s, day(m, 1)) for s, m in [("a/b c", 1), ("a/b c", 2), ("B", 1), ("b", 1), ("new", 3)]}
    before = {key: os.stat(path).st_ino for key, path in paths.items() if os.path.exists(path)}
    assert len(before) == 4 and sum(len(files) for *_, files in os.walk(root)) == 4

    late = rows(spark, [("a/b c", day(1, 3), [7, 6], 2.0), ("new", day(3, 1), [0], 2.0)])
    folded = write_months(late, root, f"{scratch}/second", fold=True)
    assert sorted((r.station, r.month, r.days, r.rows) for r in folded.collect()) == [("a/b c", day(1, 1), 2, 6), ("new", day(3, 1), 1, 1)]
    after = {key: os.stat(path).st_ino for key, path in paths.items()}
    assert {key for key in after if after[key] != before.get(key)} == {("a/b c", 1), ("new", 3)}
    table = pq.ParquetFile(paths["a/b c", 1]).read()
    assert table.column_names == READING_COLUMNS
    times = table.column("time_stamp").to_pylist()
    assert times == sorted(times) and table.column("voc_a").to_pylist() == [1.0, 1.0, 1.0, 2.0, 2.0, 1.0]

    write_months(late, root, f"{scratch}/third", fold=True)
    assert pq.ParquetFile(paths["a/b c", 1]).read().equals(table)
    assert write_months(late.limit(0), root, f"{scratch}/fourth", fold=True).isEmpty()
