"""Token counts of documents, without moving their text or their words.

The text of a document is split into pre-tokens where it lies. The token
counts of frequent ones, found in a small sample, are broadcast as one compact
hash table. What the table lacks, the tokenizer encodes once in each Python
worker, which remembers it. The sample only decides which tier answers, never
what is answered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from airvault.llm import tables
from airvault.llm.bpe import tokenizer_file
from airvault.llm.pieces import HashTable, encoder
from airvault.llm.words import text_slices

#: Documents, on average, whose frequent pre-tokens are broadcast.
SAMPLED_DOCUMENTS = 2000
#: The most pre-tokens broadcast, about 24 bytes each.
FREQUENT_PIECES = 50_000


def frequent_counts(documents: DataFrame, definition: str, sampled: int = SAMPLED_DOCUMENTS, most: int = FREQUENT_PIECES) -> HashTable:
    """Token counts of the pre-tokens most frequent in a random sample of the documents, by hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, hashes, counts = encoder(definition), [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for batch in batches:
            for part in text_slices(batch):
                pieces = coder.split(part.column("text"))
                hashes.append(pieces.hashes())
                number = coder.numbers(pieces, hashes[-1])
                counts.append(coder.limits[number + 1] - coder.limits[number])
        distinct, first, times = np.unique(np.concatenate(hashes), return_index=True, return_counts=True)
        chosen = np.argsort(-times, kind="stable")[:most]
        yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in (distinct[chosen], np.concatenate(counts)[first][chosen])], ["hashes", "counts"])

    table = HashTable(most)
    share = sampled / max(documents.count(), sampled)
    for row in tables.map_batches(documents.select("text").sample(share, 1).repartition(1), run, "hashes binary, counts binary").collect():
        table.add(np.frombuffer(row.hashes, np.uint64), np.frombuffer(row.counts, np.int64))
    return table


def count_tokens(documents: DataFrame, definition: str, limit: int = 1024) -> DataFrame:
    """Each document's size in a byte-level tokenizer's tokens: doc_id, n_bytes, n_tokens and over_limit.

    ``definition`` is the text of a file of the tokenizers library. Strings of
    its added tokens count as one token, as the library does by default. Null
    texts count as empty and have no tokens. Rows are handled one by one:
    repeated rows and ids give repeated results, other columns are ignored, and
    an empty table gives an empty result.
    """
    shared = documents.sparkSession.sparkContext.broadcast(frequent_counts(documents, definition))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, frequent = encoder(definition), shared.value
        for batch in batches:
            for part in text_slices(batch):
                pieces = coder.split(part.column("text"))
                hashes = pieces.hashes()
                counts = frequent.find(hashes)
                missed = np.flatnonzero(counts < 0)
                number = coder.numbers(pieces, hashes, missed)
                counts[missed] = coder.limits[number + 1] - coder.limits[number]
                total = pa.array(np.diff(np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))[pieces.first]))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(pieces.offsets)), total, pc.greater(total, limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return tables.map_batches(documents.select("doc_id", "text"), run, "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean")


def counted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token count, and whether it exceeds a context of 1024 tokens."""
    return count_tokens(tables.read(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
