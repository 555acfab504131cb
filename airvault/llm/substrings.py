"""Removal of passages that stand in an earlier document, found by fixed-block anchors.

Every document is cut into blocks of seven words, and these are the index. Any
passage of thirteen words contains a whole block of each document it stands
in, wherever the blocks begin there. So each document looks up its runs of
seven words from every position, and a hit in another document's block is an
anchor. Around anchors, runs of thirteen words are compared as a whole; hits in
a row make up the maximal repeat, and its words go from all documents but the
one with the smallest id.

Three shuffles do this: runs of seven words by hash, runs of thirteen around
anchors by hash, and the documents themselves by id and text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from airvault.llm import tables
from airvault.llm.marks import FIELDS, NO_ID, Marks, by_hash, grouped, identity, packed_schema, table_of, with_repeated_ids
from airvault.llm.words import Words, mix, split_words, text_slices

#: Words of the shortest passage that is removed.
WINDOW = 13
#: A passage of 2 * BLOCK - 1 words contains a whole block.
BLOCK = (WINDOW + 1) // 2

def _marked(words: Words, part: pa.RecordBatch, at: np.ndarray, hashes: np.ndarray) -> Marks:
    doc, row = identity(part)
    text = words.text[at]
    return Marks(doc[text], row[text], at - words.first[text], hashes)


def _reach(found: np.ndarray, back: int, on: int) -> np.ndarray:
    """Which words have a found one at most ``back`` words before them or ``on`` words after."""
    sums = np.concatenate(([0], np.cumsum(found)))
    at = np.arange(len(found))
    return sums[np.minimum(at + on + 1, len(found))] > sums[np.maximum(at - back, 0)]


def _covered(documents: DataFrame, buckets: int) -> DataFrame:
    """Packed marks, by group of documents, of the windows that also start in a document with a smaller id."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words = split_words(part.column("text"))
                at, hashes = words.windows(BLOCK)
                marks = _marked(words, part, at, hashes.astype("<u4"))
                yield marks.packed(((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64), "bucket")

    def anchors(table: pa.Table) -> pa.Table:
        marks, begin = by_hash(Marks.unpacked(table, "<u4"))
        if not len(begin):
            return table_of([], packed_schema("_group"))
        size = np.diff(np.append(begin, len(marks.hash)))
        block = marks.place % BLOCK == 0
        indexed = np.repeat(np.minimum.reduceat(np.where(block, marks.doc, NO_ID), begin), size)
        latest = np.repeat(np.maximum.reduceat(marks.doc, begin), size)
        marks = marks[(marks.doc > indexed) | block & (latest > marks.doc)]
        marks = marks[np.lexsort((marks.place, marks.row, marks.doc))]
        marks.hash = np.ones(len(marks.doc), np.uint8)
        return table_of([marks.by_group(buckets)], packed_schema("_group"))

    def around(rows: pa.Table, table: pa.Table) -> pa.Table:
        marks, found = Marks.unpacked(table, np.uint8), []
        for batch in rows.combine_chunks().to_batches() if len(marks.doc) else []:
            for part in text_slices(batch):
                words = split_words(part.column("text"))
                at, hashes = words.windows(WINDOW)
                near = _reach(marks.at(*identity(part), words.first) > 0, 0, WINDOW - BLOCK)[at]
                hashes = hashes[near]
                found.append(_marked(words, part, at[near], hashes).packed((mix(hashes) % np.uint64(buckets)).astype(np.int64), "bucket"))
        return table_of(found, packed_schema("bucket"))

    def repeats(table: pa.Table) -> pa.Table:
        marks, begin = by_hash(Marks.unpacked(table, "<u8"))
        if not len(begin):
            return table_of([], packed_schema("_group"))
        marks = marks[marks.doc > np.repeat(np.minimum.reduceat(marks.doc, begin), np.diff(np.append(begin, len(marks.hash))))]
        marks = marks[np.lexsort((marks.place, marks.row, marks.doc))]
        marks.hash = np.ones(len(marks.doc), np.uint8)
        return table_of([marks.by_group(buckets)], packed_schema("_group"))

    runs = tables.map_batches(documents.select("doc_id", "text", "_row"), look_up, f"bucket int, {FIELDS}")
    anchored = runs.groupBy("bucket").applyInArrow(anchors, f"_group int, {FIELDS}")
    windows = documents.groupBy("_group").cogroup(anchored.groupBy("_group")).applyInArrow(around, f"bucket int, {FIELDS}")
    return windows.groupBy("bucket").applyInArrow(repeats, f"_group int, {FIELDS}")


def remove_repeats(documents: DataFrame, digests: bool = False) -> DataFrame:
    """Remove each word inside a run of thirteen that also starts in a document with a smaller id.

    Words are judged on the texts as given. Returns the documents with what is
    left of their texts, white space and other columns unchanged; or, with
    ``digests``, doc_id, n_words, n_removed and kept_sha256 (of the kept words
    joined by single spaces). Null texts have no words and stay null. Rows with one
    id never remove each other's words, and a null id counts as the largest.
    """
    # Columns besides these two are carried under names that can't clash with this module's own.
    names = ["doc_id", "text"] if digests else [name if name in ("doc_id", "text") else f"given{k}" for k, name in enumerate(documents.columns)]
    schema = "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string" if digests else documents.schema
    arrow = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_sha256", pa.string())]) if digests else to_arrow_schema(documents.schema)
    marked, row = with_repeated_ids(documents.select("doc_id", "text") if digests else documents.toDF(*names))
    keyed, buckets = grouped(marked, names, row)

    def cut(rows: pa.Table, table: pa.Table) -> pa.Table:
        marks, results = Marks.unpacked(table, np.uint8), []
        for batch in rows.combine_chunks().to_batches():
            for part in text_slices(batch):
                words = split_words(part.column("text"))
                gone = _reach(marks.at(*identity(part), words.first) > 0, WINDOW - 1, 0)
                steps = np.zeros(len(words.data) + 1, np.int64)
                following = np.minimum(np.append(words.start, len(words.data))[1:], words.offsets[words.text + 1])
                np.add.at(steps, words.start[gone], 1)
                np.add.at(steps, following[gone], -1)
                left = np.cumsum(steps)[:-1] == 0
                limits = np.concatenate(([0], np.cumsum(left)))[words.offsets].tolist()
                data = words.data[left].tobytes()
                texts = [data[a:b] for a, b in zip(limits, limits[1:])]
                if digests:
                    removed = np.bincount(words.text[gone], minlength=len(part))
                    sums = [hashlib.sha256(b" ".join(text.split())).hexdigest() for text in texts]
                    results.append(pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(words.counts), pa.array(removed), pa.array(sums, pa.string())], schema=arrow))
                else:
                    new = pc.if_else(pc.is_valid(part.column("text")), pa.array(texts, pa.binary()).cast(pa.string()), None)
                    results.append(pa.RecordBatch.from_arrays([(new if name == "text" else part.column(name)).cast(field.type) for name, field in zip(names, arrow)], schema=arrow))
        return table_of(results, arrow)

    covered = _covered(keyed, buckets)
    return keyed.groupBy("_group").cogroup(covered.groupBy("_group")).applyInArrow(cut, schema)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document loses to earlier documents, and a digest of what it keeps."""
    return remove_repeats(tables.read(spark, tables_dir, "documents"), digests=True)
