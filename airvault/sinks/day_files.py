"""Writing a file for each key from tasks that hold the rows of many keys.

Spark deals the rows out by key and sorts them, so a task meets the rows of a key
one after another: it holds one station-day at a time, however many it writes.
Files are written by pyarrow, which needs no process of its own for each file, as
Hadoop's local file system does to set permissions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airvault.schema import READING_KEYS

#: How files of one station-day are written: in so few rows, dictionaries and statistics of measures cost more than they save.
SMALL_FILE = {"use_dictionary": ["station", "date"], "write_statistics": READING_KEYS}


def sorted_by_key(rows: DataFrame, keys: list[str], *order: str) -> DataFrame:
    """Rows dealt out by ``keys``, those of a key together and sorted by ``order``, nulls last.

    The number of tasks is stated: it would else follow the rows' bytes, though the files take the time.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks, *keys).sortWithinPartitions(*keys, *(F.col(name).asc_nulls_last() for name in order))


def tables_by_key(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each key as one table. Keys aren't null, and rows of a key follow each other."""
    held, current = [], None
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        changed = np.zeros(n - 1, dtype=bool)
        for name in keys:
            column = batch.column(name)
            changed |= pc.not_equal(column.slice(1), column.slice(0, n - 1)).to_numpy(zero_copy_only=False)
        for start, end in pairwise([0, *(np.flatnonzero(changed) + 1).tolist(), n]):
            key = [batch.column(name)[start].as_py() for name in keys]
            if held and key != current:
                yield pa.Table.from_batches(held)
                held = []
            current = key
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def write_small_file(table: pa.Table, path: str, files) -> None:
    """Write a station-day's file in one piece; column by column it would take dozens of small writes."""
    whole = pa.BufferOutputStream()
    pq.write_table(table, whole, **SMALL_FILE)
    with files.open_output_stream(path) as out:
        out.write(whole.getvalue())


def in_batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    """Rows made one by one, as record batches of ``size`` rows."""
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield _batch(held, schema)
            held = []
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)
