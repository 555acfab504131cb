"""Token ids stored as ORC files that are read stripe by stripe.

Documents are dealt out by ranges of doc_id, so the files, and the rows in
them, ascend. ORC packs the ids of a stripe by integer run-length encoding,
keeps the least and greatest doc_id of each stripe and row group, and a Bloom
filter on doc_id: a reader of few documents skips most stripes by this
metadata, and a full read takes the stripes in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airvault import storage
from airvault.llm import tables
from airvault.llm.bpe import tokenizer_file
from airvault.llm.pieces import encoder
from airvault.llm.words import text_slices
from airvault.session import conf_scope

ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(32 * 2**20),
}

def write_token_files(documents: DataFrame, path: str, definition: str, end_id: int = 0) -> None:
    """Encode each document's whole text, append ``end_id``, and write the ids as ORC under ``path``.

    Rows: doc_id, part (the file's number in doc_id order), start (ids in that
    part before the document), n_tokens and ids. Null texts count as empty;
    a repeated doc_id gives a row for each, and null ones come first.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part, start = encoder(definition), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in text_slices(batch):
                ids, begins = coder.encode(rows.column("text"))
                limits = begins + np.arange(len(begins))
                ids = pa.ListArray.from_arrays(pa.array(limits, pa.int32()), pa.array(np.insert(ids, begins[1:], end_id).view("<i4")))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(np.full(len(rows), part, np.int32)), pa.array(start + limits[:-1]), pa.array(np.diff(limits)), ids],
                                                 ["doc_id", "part", "start", "n_tokens", "ids"])
                start += int(limits[-1])

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    coded = tables.map_batches(ordered, run, "doc_id bigint, part int, start bigint, n_tokens bigint, ids array<int>")
    with conf_scope(documents.sparkSession, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}):
        coded.write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents: doc_id, start (ids of all documents before it), n_tokens and ids."""
    stored = spark.read.schema("doc_id bigint, part int, start bigint, n_tokens bigint, ids array<int>").orc(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("size"))  # one row for each file
    begins = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("begin"))
    return stored.join(F.broadcast(begins), "part").select("doc_id", (F.col("begin") + F.col("start")).alias("start"), "n_tokens", "ids")


def token_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ids by ids_crc32, their CRC-32 as little-endian unsigned 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            values, limits = ids.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False), ids.offsets.to_pylist()
            sums = pa.array([zlib.crc32(values[a:b]) for a, b in zip(limits, limits[1:])], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"), sums], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tables.map_batches(tokens, run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def stored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's ids to ORC files and describe each document as the files hold it."""
    path = storage.shared_work_dir(spark, "tokens")
    write_token_files(tables.read(spark, tables_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return token_checksums(read_token_files(spark, path))
