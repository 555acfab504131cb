"""Reading an archive whose files disagree on column types.

Files written one station-day at a time carry types inferred from that
day's values: a silent channel is stored with the null type, a day of whole
numbers as 64-bit integers, and times in any unit. Tasks read whole files and
cast them to the canonical schema, by the same rules for every file; the list
of files stays distributed too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airvault.schema import MEASURES, READING_COLUMNS, READINGS_SCHEMA
from airvault.session import ship_library
from airvault.sources.files import list_files, opened

FOOTER_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("column", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("min_us", T.LongType()),
    T.StructField("max_us", T.LongType()),
    T.StructField("rows", T.LongType()),
])

_UNIT_MICROS = {"s": 1_000_000, "ms": 1_000, "us": 1, "ns": None}

#: Files whose footers, and rows whose values, a task holds before it hands them on.
FOOTERS_HELD = 200
ROWS_HELD = 5000

CANONICAL_TYPES = {f.name: f.dataType for f in READINGS_SCHEMA.fields}


def _footer_reader(batches):
    import pyarrow as pa
    import pyarrow.parquet as pq

    schema = pa.schema([
        ("path", pa.string()), ("position", pa.int32()), ("column", pa.string()), ("type", pa.string()),
        ("min_us", pa.int64()), ("max_us", pa.int64()), ("rows", pa.int64()),
    ])
    for path_batch in batches:
        paths = path_batch.column("path").to_pylist()
        # A file gives dozens of rows, so few files are held at a time.
        for start in range(0, len(paths), FOOTERS_HELD):
            out = {name: [] for name in schema.names}
            for path in paths[start:start + FOOTERS_HELD]:
                fs, inner = opened(path)
                with fs.open_input_file(inner) as f:
                    meta = pq.read_metadata(f)
                for i, field in enumerate(meta.schema.to_arrow_schema()):
                    lo, hi = _time_range(meta, i, field.type) if pa.types.is_timestamp(field.type) else (None, None)
                    out["path"].append(path)
                    out["position"].append(i + 1)
                    out["column"].append(field.name)
                    out["type"].append(str(field.type))
                    out["min_us"].append(lo)
                    out["max_us"].append(hi)
                    out["rows"].append(meta.num_rows)
            yield pa.RecordBatch.from_pydict(out, schema=schema)


def _time_range(meta, column_index, arrow_type):
    """Smallest and largest value of a timestamp column in epoch microseconds, from row-group statistics."""
    import datetime as dt

    lo = hi = None
    for g in range(meta.num_row_groups):
        stats = meta.row_group(g).column(column_index).statistics
        if stats is None or not stats.has_min_max:
            return None, None
        a, b = stats.min, stats.max
        if isinstance(a, dt.datetime):
            epoch = dt.datetime(1970, 1, 1, tzinfo=a.tzinfo)
            a = (a - epoch) // dt.timedelta(microseconds=1)
            b = (b - epoch) // dt.timedelta(microseconds=1)
        else:
            unit = getattr(arrow_type, "unit", "us")
            if unit == "ns":
                a, b = a // 1000, -((-b) // 1000)
            else:
                a, b = a * _UNIT_MICROS[unit], b * _UNIT_MICROS[unit]
        lo = a if lo is None else min(lo, a)
        hi = b if hi is None else max(hi, b)
    return lo, hi


def file_footers(spark: SparkSession, root: str) -> DataFrame:
    """One row per data file and stored column: its position and Arrow type name.

    Only footers are read, by the executors.
    """
    return footers_of(list_files(spark, root))


def footers_of(paths: DataFrame) -> DataFrame:
    """``file_footers`` of the files that ``path`` names; a missing file raises."""
    ship_library(paths.sparkSession)
    return paths.select("path").mapInArrow(_footer_reader, FOOTER_SCHEMA)


def null_column_audit(footers: DataFrame) -> DataFrame:
    """Columns stored with the null type, file by file."""
    return footers.filter(F.col("type") == "null").select("path", "column")


def _canonical_type_name(dt: T.DataType) -> str:
    return dt.simpleString()


def schema_repair(footers: DataFrame) -> DataFrame:
    """The repaired schema: every stored column with its canonical type, archive order first.

    Known columns take their archive type whatever the files store; an
    unknown column that is null everywhere becomes text, and other unknown
    columns keep their widest stored type name.
    """
    spark = footers.sparkSession
    known = spark.createDataFrame(
        [(i + 1, name, _canonical_type_name(CANONICAL_TYPES[name])) for i, name in enumerate(READING_COLUMNS)],
        "position int, column string, type string",
    )
    others = (
        footers.join(known.select("column"), on="column", how="left_anti")
        .groupBy("column")
        .agg(F.min("position").alias("_first"),
             F.collect_set("type").alias("_types"))
        .select(
            "column", "_first",
            F.when(F.forall("_types", lambda t: t == "null"), F.lit("string"))
            .otherwise(F.array_max(F.filter("_types", lambda t: t != "null"))).alias("type"),
        )
    )
    n = len(READING_COLUMNS)
    ranked = others.select(
        (F.lit(n) + F.dense_rank().over(_by_first())).cast("int").alias("position"), "column", "type"
    )
    return known.unionByName(ranked)


def _by_first():
    return Window.orderBy("_first", "column")


def _folder_value(path: str, key: str):
    """A partition value from a path, unescaped as Spark writes folder names."""
    import re
    from urllib.parse import unquote

    m = re.search(r"/" + key + r"=([^/]*)/", path)
    if m is None or m.group(1) == "__HIVE_DEFAULT_PARTITION__":
        return None
    return unquote(m.group(1))


def _canonical_file_reader(batches):
    """Read whole files with pyarrow and cast them to the archive schema.

    The date comes from the folder name, as Spark's reader takes it, and so
    does the station unless the file names it; times in any unit become microseconds (nanoseconds rounded down);
    measures of any stored type become doubles, absent ones nulls. Paths
    without a file give no rows.
    """
    import datetime as dt

    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc
    import pyarrow.parquet as pq
    from pyarrow.fs import FileType

    out_schema = pa.schema(
        [("station", pa.string()), ("date", pa.date32()), ("sensor", pa.int64()),
         ("time_stamp", pa.timestamp("us", tz="UTC"))]
        + [(m, pa.float64()) for m in MEASURES]
    )
    held = []
    for batch in batches:
        for path in batch.column("path").to_pylist():
            fs, inner = opened(path)
            if fs.get_file_info(inner).type == FileType.NotFound:
                continue
            # The file is read in one piece: its columns are small, and each would be a read of its own.
            with fs.open_input_file(inner) as f:
                table = pq.ParquetFile(pa.BufferReader(f.read_buffer())).read(use_threads=False)
            n = table.num_rows
            names = dict(zip(table.column_names, table.columns))
            station = _folder_value(path, "station")
            day = _folder_value(path, "date")
            try:
                day = dt.date.fromisoformat(day) if day is not None else None
            except ValueError:
                day = None
            inside = table.column("station") if "station" in names else None
            named = inside is not None and not pa.types.is_null(inside.type)
            cols = [inside.cast(pa.string()) if named else pa.array([station] * n, pa.string()), pa.array([day] * n, pa.date32())]
            cols.append(table.column("sensor").cast(pa.int64()) if "sensor" in names else pa.nulls(n, pa.int64()))
            if "time_stamp" in names:
                ts = table.column("time_stamp")
                if pa.types.is_timestamp(ts.type) and ts.type.unit == "ns":
                    raw = ts.cast(pa.int64())
                    micros = np.floor_divide(raw.fill_null(0).to_numpy(), 1000)
                    ts = pa.array(micros, pa.int64(), mask=raw.is_null().to_numpy(zero_copy_only=False))
                    cols.append(ts.cast(pa.timestamp("us", tz="UTC")))
                else:
                    cols.append(pc.cast(ts, pa.timestamp("us", tz="UTC")))
            else:
                cols.append(pa.nulls(n, pa.timestamp("us", tz="UTC")))
            absent = pa.nulls(n, pa.float64())
            for m in MEASURES:
                values = names.get(m, absent)
                cols.append(values if values.type == absent.type else values.cast(absent.type))
            held.append(pa.table(cols, schema=out_schema))
            if sum(map(len, held)) >= ROWS_HELD:
                yield from pa.concat_tables(held).combine_chunks().to_batches(ROWS_HELD)
                held = []
    if held:
        yield from pa.concat_tables(held).combine_chunks().to_batches(ROWS_HELD)


def read_files(paths: DataFrame) -> DataFrame:
    """The files that ``path`` names, as one table with the canonical schema."""
    spark = paths.sparkSession
    ship_library(spark)
    # A stated number of partitions: the paths are few bytes, and would else be coalesced into one task.
    dealt = paths.select("path").repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    return dealt.mapInArrow(_canonical_file_reader, READINGS_SCHEMA)


def read_drifted(spark: SparkSession, root: str, footers: DataFrame | None = None) -> DataFrame:
    """The drifted archive at ``root`` as one table with the canonical schema.

    Partition values come from folder names and are typed by the canonical
    schema, so a station such as '007' stays text. ``footers`` limits the read
    to the files that it holds.
    """
    return read_files(list_files(spark, root) if footers is None else footers.select("path").distinct())


def read_silent_as_text(spark: SparkSession, root: str, footers: DataFrame) -> DataFrame:
    """The drifted archive with measures that no file has a value of as text, other columns as ever.

    The names of such measures, 32 at most, are the only thing the driver learns of the files.
    """
    kinds = footers.filter(F.col("column").isin(MEASURES)).groupBy("column").agg(F.every(F.col("type") == "null").alias("silent"))
    silent = [r["column"] for r in kinds.filter("silent").collect()]
    return read_drifted(spark, root).withColumns({name: F.col(name).cast("string") for name in silent})


def column_fill(table: DataFrame) -> DataFrame:
    """One row per column of a table: position, column, type and filled, its number of non-null values."""
    counts = table.agg(*(F.count(F.col(f"`{name}`")).alias(f"c{k}") for k, name in enumerate(table.columns)))
    rows = [F.struct(F.lit(k + 1).alias("position"), F.lit(name).alias("column"), F.lit(kind).alias("type"), F.col(f"c{k}").alias("filled"))
            for k, (name, kind) in enumerate(table.dtypes)]
    return counts.select(F.inline(F.array(*rows)))


def relative_paths(footers: DataFrame, store_root: str) -> DataFrame:
    """Footers with ``path`` made relative to the store root."""
    from urllib.parse import urlparse

    root = store_root.rstrip("/")
    root_path = urlparse(root).path or root
    return footers.withColumn("path", F.regexp_replace("path", r"^.*?\Q" + root_path + r"\E/", ""))


def files_overlapping(footers: DataFrame, station: str, lo_us: int, hi_us: int) -> DataFrame:
    """Footers of one station's files whose stored times can fall in [lo, hi).

    Files without time statistics are always kept.
    """
    key = F.regexp_extract("path", r"station=([^/]+)/date=\d{4}-\d{2}-\d{2}/", 1)
    overlaps = (F.col("column") == "time_stamp") & (
        F.col("min_us").isNull() | ((F.col("min_us") < F.lit(hi_us)) & (F.col("max_us") >= F.lit(lo_us)))
    )
    # A window, not a join of the footers with themselves, which would open every file twice.
    kept = F.max(overlaps).over(Window.partitionBy("path"))
    return footers.filter(key == F.lit(station)).withColumn("_kept", kept).filter("_kept").drop("_kept")
