"""Reading files whose column types drifted, written here with pyarrow."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq

from airvault.sources import drift

UTC = dt.timezone.utc


def write(root, station, day, columns):
    folder = f"{root}/air-quality/station={station}/date={day}"
    import os

    os.makedirs(folder, exist_ok=True)
    pq.write_table(pa.table(columns), f"{folder}/{station}_{day}.parquet")


def base(station, day, n, unit):
    t0 = dt.datetime.fromisoformat(day).replace(tzinfo=UTC)
    return {
        "station": pa.array([station] * n),
        "date": pa.array([day] * n),
        "sensor": pa.array([5] * n, pa.int64()),
        "time_stamp": pa.array([t0 + dt.timedelta(hours=h) for h in range(n)], pa.timestamp(unit, tz="UTC")),
    }


def test_drifted_files_read_as_one_table(spark, scratch):
    write(scratch, "alpha", "2024-01-01", {**base("alpha", "2024-01-01", 2, "us"), "pm2_5_atm_a": pa.nulls(2), "voc_a": pa.nulls(2)})
    write(scratch, "alpha", "2024-01-02", {**base("alpha", "2024-01-02", 2, "us"), "pm2_5_atm_a": pa.array([1.5, 2.0]), "voc_a": pa.nulls(2)})
    write(scratch, "alpha", "2024-01-03", {**base("alpha", "2024-01-03", 2, "us"), "pm2_5_atm_a": pa.array([3, 4], pa.int64()), "voc_a": pa.array([0.5, None])})
    write(scratch, "alpha", "2024-01-04", {**base("alpha", "2024-01-04", 1, "ms"), "voc_a": pa.array([7.0])})
    write(scratch, "007", "2024-01-01", {**base("007", "2024-01-01", 1, "ns"), "pm2_5_atm_a": pa.array([9.25])})
    root = f"{scratch}/air-quality"
    footers = drift.file_footers(spark, root)
    nulls = sorted((r.path.rsplit("/", 1)[-1], r.column) for r in drift.null_column_audit(footers).collect())
    assert nulls == [("alpha_2024-01-01.parquet", "pm2_5_atm_a"), ("alpha_2024-01-01.parquet", "voc_a"), ("alpha_2024-01-02.parquet", "voc_a")]
    table = drift.read_drifted(spark, root, footers)
    types = dict((f.name, f.dataType.simpleString()) for f in table.schema.fields)
    assert types["station"] == "string" and types["pm2_5_atm_a"] == "double" and types["time_stamp"] == "timestamp"
    rows = sorted((r.station, r.date.isoformat(), r.time_stamp, r.pm2_5_atm_a, r.voc_a) for r in table.collect())
    assert len(rows) == 8
    assert rows[0] == ("007", "2024-01-01", dt.datetime(2024, 1, 1), 9.25, None)
    assert ("alpha", "2024-01-03", dt.datetime(2024, 1, 3, 1), 4.0, None) in rows
    assert ("alpha", "2024-01-04", dt.datetime(2024, 1, 4), None, 7.0) in rows
    schema = [(r.position, r.column, r.type) for r in drift.schema_repair(footers).orderBy("position").collect()]
    assert schema[:4] == [(1, "station", "string"), (2, "date", "date"), (3, "sensor", "bigint"), (4, "time_stamp", "timestamp")]
    assert len(schema) == 36 and all(t == "double" for _, _, t in schema[4:])
    lo = int(dt.datetime(2024, 1, 3, tzinfo=UTC).timestamp() * 1e6)
    picked = drift.files_overlapping(footers, "alpha", lo, lo + 3_600_000_000)
    assert {r.path.rsplit("/", 1)[-1] for r in picked.select("path").distinct().collect()} == {"alpha_2024-01-03.parquet"}


def test_types_are_read_alike_however_many_files_share_them(spark, scratch):
    # Made-up files: text, whole and absent measures, times in each unit, and a station name with a space.
    write(scratch, "alpha", "2024-01-01", {**base("alpha", "2024-01-01", 2, "us"), "humidity_a": pa.array(["41.5", None])})
    for day in range(2, 8):
        write(scratch, "alpha", f"2024-01-0{day}", {**base("alpha", f"2024-01-0{day}", 1, "ms"), "humidity_a": pa.array([day], pa.int64())})
    write(scratch, "beta gamma", "2024-01-01", {**base("beta gamma", "2024-01-01", 1, "ns"), "humidity_a": pa.array([0.5])})
    write(scratch, "007", "2024-01-02", base("007", "2024-01-02", 1, "s"))
    root = f"{scratch}/air-quality"
    whole = drift.read_drifted(spark, root)
    rows = {(r.station, r.time_stamp): r.humidity_a for r in whole.collect()}
    first = dt.datetime(2024, 1, 1)
    assert len(rows) == 10 and rows["alpha", first] == 41.5 and rows["alpha", first + dt.timedelta(hours=1)] is None
    assert rows["alpha", dt.datetime(2024, 1, 7)] == 7.0 and rows["beta gamma", first] == 0.5 and rows["007", dt.datetime(2024, 1, 2)] is None
    assert drift.read_drifted(spark, root, drift.file_footers(spark, root)).exceptAll(whole).isEmpty()


def test_small_files_are_handed_on_together(tmp_path):
    paths = [f"{tmp_path}/station=a/date=2024-01-01/{k}.parquet" for k in range(drift.FOOTERS_HELD + 1)]
    (tmp_path / "station=a/date=2024-01-01").mkdir(parents=True)
    for k, path in enumerate(paths):
        pq.write_table(pa.table({"sensor": [k], "humidity_a": [k]}), path)
    batches = [pa.RecordBatch.from_pydict({"path": paths})]
    assert [batch.column("sensor").to_pylist() for batch in drift._canonical_file_reader(batches)] == [list(range(len(paths)))]
    assert [batch.num_rows for batch in drift._footer_reader(batches)] == [2 * drift.FOOTERS_HELD, 2]


def test_choosing_files_reads_each_footer_once(spark, scratch):
    for day in ("2024-01-01", "2024-01-02", "2024-01-03"):
        write(scratch, "alpha", day, base("alpha", day, 2, "us"))
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    footers = drift.file_footers(spark, f"{scratch}/air-quality").mapInArrow(counted, drift.FOOTER_SCHEMA)
    lo = int(dt.datetime(2024, 1, 2, tzinfo=UTC).timestamp()) * 1_000_000
    picked = drift.files_overlapping(footers, "alpha", lo, lo + 1)
    assert [r.column for r in picked.orderBy("position").collect()] == ["station", "date", "sensor", "time_stamp"]
    assert seen.value == 3 * 4
