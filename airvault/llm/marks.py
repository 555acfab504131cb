"""Marked words of documents, packed for a shuffle.

Looking up every run of words of a corpus moves an entry for each word. As
rows of a DataFrame these take several times the size of the text. Here the
entries that one slice of documents sends to one bucket are a single row of
packed arrays, about five bytes an entry once Spark has compressed them.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airvault.llm.words import mix
from airvault.storage import written

#: Groups of documents, and buckets of hashes, for each partition of the input.
GROUPS_PER_PARTITION = 4
LEAST_GROUPS = 64
#: Stands for a null doc_id.
NO_ID = 2**63 - 1
FIELDS = "docs binary, rows binary, counts binary, places binary, hashes binary"
_NAMES = ["docs", "rows", "counts", "places", "hashes"]


def pack(values: np.ndarray) -> bytes:
    """Integers as differences, each byte position by itself and only as many as needed."""
    steps = np.diff(values.astype(np.int64), prepend=0)
    steps = ((steps << 1) ^ (steps >> 63)).astype("<u8")
    width = max(1, (int(steps.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + steps.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    width = data[0]
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(width, -1)
    steps = np.zeros((planes.shape[1], 8), np.uint8)
    steps[:, :width] = planes.T
    steps = steps.view("<u8").ravel()
    return np.cumsum((steps >> np.uint64(1)).astype(np.int64) ^ -(steps & np.uint64(1)).astype(np.int64))


@dataclass
class Marks:
    """Word ``place`` of the document with id ``doc`` and text checksum ``row``, and a hash of what stands there.

    The checksum tells apart rows that share an id.
    """

    doc: np.ndarray
    row: np.ndarray
    place: np.ndarray
    hash: np.ndarray

    def __getitem__(self, which) -> Marks:
        return Marks(self.doc[which], self.row[which], self.place[which], self.hash[which])

    def packed(self, bucket: np.ndarray, name: str) -> pa.RecordBatch:
        """A row for each bucket that occurs, with the number as column ``name``."""
        order = np.argsort(bucket.astype(np.uint16) if len(bucket) and bucket.max() < 2**16 else bucket, kind="stable")
        marks, bucket = self[order], bucket[order]
        cuts = np.flatnonzero(np.diff(bucket)) + 1
        limits = [0, *cuts.tolist(), len(bucket)] if len(bucket) else [0]
        columns: list[list] = [[] for _ in _NAMES]
        for a, b in zip(limits, limits[1:]):
            doc, row = marks.doc[a:b], marks.row[a:b]
            begin = np.flatnonzero(np.concatenate(([True], (doc[1:] != doc[:-1]) | (row[1:] != row[:-1]))))
            counts = np.diff(np.append(begin, b - a))
            for column, value in zip(columns, (pack(doc[begin]), pack(row[begin]), pack(counts), pack(marks.place[a:b]), marks.hash[a:b].tobytes())):
                column.append(value)
        return pa.RecordBatch.from_arrays([pa.array(bucket[limits[:-1]], pa.int32()), *(pa.array(x, pa.binary()) for x in columns)], [name, *_NAMES])

    def by_group(self, groups: int) -> pa.RecordBatch:
        """Packed for the groups of documents that ``grouped`` makes."""
        return self.packed((self.doc ^ self.row) % groups, "_group")

    @staticmethod
    def unpacked(table: pa.Table, hash_type: type) -> Marks:
        """The marks of all rows of a table of packed ones."""
        parts: list[list[np.ndarray]] = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, hash_type)]]
        for docs, rows, counts, places, hashes in zip(*(table.column(name).to_pylist() for name in _NAMES)):
            size = unpack(counts)
            for part, values in zip(parts, (np.repeat(unpack(docs), size), np.repeat(unpack(rows), size), unpack(places), np.frombuffer(hashes, hash_type))):
                part.append(values)
        return Marks(*map(np.concatenate, parts))


    def at(self, doc: np.ndarray, row: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The hashes by place: of documents with these ids and checksums, whose places begin at ``first`` in a row; 0 where no mark is."""
        key = lambda d, r: mix(d.astype(np.uint64)) + r.astype(np.uint64)
        keys, marked = key(doc, row), key(self.doc, self.row)
        values = np.zeros(first[-1], self.hash.dtype)
        order = np.argsort(marked, kind="stable")
        begin, end = np.searchsorted(marked[order], keys), np.searchsorted(marked[order], keys, "right")
        size = end - begin
        chosen = order[np.repeat(begin - np.concatenate(([0], np.cumsum(size)[:-1])), size) + np.arange(size.sum())]
        values[np.repeat(first[:-1], size) + self.place[chosen]] = self.hash[chosen]
        return values


def identity(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The id of each document, null ones last, and the checksum in column _row that tells apart rows of one id."""
    return pc.fill_null(part.column("doc_id"), NO_ID).to_numpy(zero_copy_only=False), part.column("_row").to_numpy(zero_copy_only=False)


def checksum() -> Column:
    """Of a document's text; tells apart rows that share an id."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def grouped(documents: DataFrame, names: list[str], row: Column | None = None) -> tuple[DataFrame, int]:
    """The named columns with _row and _group; and the number of groups.

    ``row``, by default a checksum of the text, becomes _row, and _group follows from id
    and _row: rows that share an id, or have none, spread over the groups by their texts.
    Groups stay small at any size of the input, as their number follows its partitions.
    """
    groups = max(LEAST_GROUPS, GROUPS_PER_PARTITION * documents.rdd.getNumPartitions()) | 1
    keyed = documents.select(*names, (checksum() if row is None else row).alias("_row"))
    group = F.pmod(F.coalesce("doc_id", F.lit(NO_ID)).bitwiseXOR(F.col("_row")), F.lit(groups)).cast("int")
    return keyed.withColumn("_group", group), groups


def with_repeated_ids(documents: DataFrame) -> tuple[DataFrame, Column]:
    """The documents with a column _again, and a ``row`` for ``grouped``: a checksum where the id is null or repeats, else 0.

    Marks of many buckets carry it, and a column of zeros takes no room. Ids alone are shuffled to find repeated ones.
    """
    again = written(documents.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id", F.lit(True).alias("_again")), "repeated-ids")
    return documents.join(again, "doc_id", "left"), F.when(F.col("_again") | F.col("doc_id").isNull(), checksum()).otherwise(F.lit(0))


def by_hash(marks: Marks) -> tuple[Marks, np.ndarray]:
    """The marks sorted by hash, and where each hash begins."""
    marks = marks[np.argsort(marks.hash)]
    return marks, np.flatnonzero(np.concatenate(([True], marks.hash[1:] != marks.hash[:-1]))) if len(marks.hash) else np.zeros(0, np.int64)


def table_of(batches: Iterable[pa.RecordBatch], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_batches(list(batches), schema)


def packed_schema(name: str) -> pa.Schema:
    return pa.schema([(name, pa.int32()), *((x, pa.binary()) for x in _NAMES)])
