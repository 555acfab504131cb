"""Near-duplicate documents: a Jaccard join on word shingles by T-occurrence search.

A document's partner at similarity t shares at least T of its shingles, so T
of its inverted lists hold the partner. DivideSkip leaves the T - 1 longest
lists out of the merge: a partner must occur in a remaining short one, and the
long lists are only probed for documents found there.

Across the cluster, a shuffle of shingle hashes gives the length of every list.
Most documents have too many shingles of their own to reach T with any other.
The short lists bring the rest together: those that share a rare shingle meet under the smallest document of its list, and the search
runs in each such neighbourhood. Copies with equal shingle sets are one set from
the start, and neighbourhoods give spanning links instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airvault.llm import tables
from airvault.llm.marks import FIELDS, NO_ID, Marks, by_hash, checksum, grouped, identity, pack, packed_schema, table_of, unpack
from airvault.llm.words import mix, split_words, text_slices
from airvault.operators.components import components

#: Percentage of the union that two documents must share.
SIMILARITY = 90
SHINGLE_WORDS = 3
#: Sets of a neighbourhood that one task takes; a larger one is searched block against block.
BLOCK_SETS = 2000


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text, ascending: hashes, where each text's begin, and a hash of each set.

    A text of fewer than ``width`` words has them together as its only shingle;
    one without words has none, and 0 for its set.
    """
    words = split_words(texts, lower=True)
    hashes = words.hashes()
    at, values = words.windows(width, hashes)
    text = words.text[at]
    short = np.flatnonzero((words.counts > 0) & (words.counts < width))
    whole = np.zeros(len(short), np.uint64)
    for k in range(width - 1):
        more = words.counts[short] > k
        whole[more] = mix(whole[more] + hashes[words.first[short[more]] + k])
    text, values = np.concatenate((text, short)), np.concatenate((values, whole))
    order = np.lexsort((values, text))
    text, values = text[order], values[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (values[1:] != values[:-1])
    text, values = text[new], values[new]
    first = np.searchsorted(text, np.arange(len(texts) + 1))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(values ^ np.uint64(0x5851F42D4C957F2D)))))
    sets = (mix(sums[first[1:]] - sums[first[:-1]]) >> np.uint64(1)).astype(np.int64)
    return values, first, np.where(np.diff(first) > 0, sets, 0)


def _described(documents: DataFrame, width: int) -> DataFrame:
    """Each document's id, checksum of its text, number of shingles and hash of their set."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                _, first, sets = shingle_sets(part.column("text"), width)
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("row"), pa.array(np.diff(first)), pa.array(sets)], ["id", "row", "n_shingles", "set"])

    texts = documents.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), checksum().alias("row"), "text")
    return tables.map_batches(texts, describe, "id bigint, row bigint, n_shingles bigint, set bigint")


def _candidates(documents: DataFrame, similarity: int, width: int) -> DataFrame:
    """Sets that may have a similar one: set, shingles (packed) and short (the shingles whose lists are merged).

    The lists' lengths come from all documents. A set with too many shingles of
    its own can't reach the overlap with any other and is left out here.
    """
    keyed, buckets = grouped(documents, ["doc_id", "text"])

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                values, first, _ = shingle_sets(part.column("text"), width)
                doc, row = identity(part)
                text = np.repeat(np.arange(len(part)), np.diff(first))
                marks = Marks(doc[text], row[text], np.arange(len(text)) - first[text], values.astype("<u4"))
                yield marks.packed(((values >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64), "bucket")

    def measure(table: pa.Table) -> pa.Table:
        marks, begin = by_hash(Marks.unpacked(table, "<u4"))
        if not len(begin):
            return table_of([], packed_schema("_group"))
        order = np.lexsort((marks.row, marks.hash))
        marks = marks[order]
        other = np.concatenate(([True], (marks.hash[1:] != marks.hash[:-1]) | (marks.row[1:] != marks.row[:-1])))  # copies of a text are one
        length = np.repeat(np.add.reduceat(other.astype(np.int64), begin), np.diff(np.append(begin, len(other))))
        marks.hash = np.minimum(255, np.ceil(8 * np.log2(length))).astype(np.uint8)
        marks = marks[length > 1]
        marks = marks[np.lexsort((marks.place, marks.row, marks.doc))]
        return table_of([marks.by_group(buckets)], packed_schema("_group"))

    schema = pa.schema([("set", pa.int64()), ("shingles", pa.binary()), ("short", pa.list_(pa.int64()))])

    def choose(rows: pa.Table, table: pa.Table) -> pa.Table:
        marks, found = Marks.unpacked(table, np.uint8), []
        for batch in rows.combine_chunks().to_batches() if len(marks.doc) else []:
            for part in text_slices(batch):
                values, first, sets = shingle_sets(part.column("text"), width)
                length = marks.at(*identity(part), first)  # 0: in no other text
                size = np.diff(first)
                shared = np.diff(np.concatenate(([0], np.cumsum(length > 0)))[first])
                needed = (similarity * size + 99) // 100
                once = np.zeros(len(size), bool)
                once[np.unique(sets, return_index=True)[1]] = True
                text = np.repeat(np.arange(len(size)), size)
                order = np.lexsort((values, length, text))
                chosen = np.flatnonzero(once & (size > 0) & (shared >= needed))
                short = [order[first[k]:first[k] + size[k] - needed[k] + 1] for k in chosen]
                found.append(pa.RecordBatch.from_arrays([
                    pa.array(sets[chosen]),
                    # 48 bits tell apart the shingles of one neighbourhood
                    pa.array([pack((values[first[k]:first[k + 1]] >> np.uint64(16)).astype(np.int64)) for k in chosen], pa.binary()),
                    pa.array([values[x[length[x] > 0]].view(np.int64) for x in short], pa.list_(pa.int64()))], schema=schema))
        return table_of(found, schema)

    posted = tables.map_batches(keyed.select("doc_id", "text", "_row"), post, f"bucket int, {FIELDS}")
    lengths = posted.groupBy("bucket").applyInArrow(measure, f"_group int, {FIELDS}")
    return keyed.groupBy("_group").cogroup(lengths.groupBy("_group")).applyInArrow(choose, "set bigint, shingles binary, short array<bigint>")


def search(sizes: np.ndarray, shingles: np.ndarray, similarity: int = SIMILARITY) -> np.ndarray:
    """Link similar sets: for each, the number of the first set it is connected with.

    ``shingles`` has the sets' shingles in a row. Each set is looked up once among
    those that no earlier search has reached, which suffices for the components.
    """
    n = len(sizes)
    owner = np.repeat(np.arange(n), sizes)
    _, shingle = np.unique(shingles, return_inverse=True)
    order = np.lexsort((owner, shingle))
    posted = shingle[order].astype(np.int64) * n + owner[order]
    begin = np.concatenate(([0], np.cumsum(np.bincount(shingle)))) if len(shingle) else np.zeros(1, np.int64)
    length = np.diff(begin)
    first = np.concatenate(([0], np.cumsum(sizes)))
    root, waiting = np.full(n, -1), []
    for start in range(n):
        if root[start] >= 0:
            continue
        root[start] = start
        waiting.append(start)
        while waiting:
            one = waiting.pop()
            lists = shingle[first[one]:first[one + 1]]
            lists = lists[np.argsort(length[lists], kind="stable")]
            merged = len(lists) - (similarity * len(lists) + 99) // 100 + 1
            short, long = lists[:merged], lists[merged:]
            short = short[length[short] > 1]
            if not len(short):
                continue
            size = length[short]
            entries = np.repeat(begin[short] - np.concatenate(([0], np.cumsum(size)[:-1])), size) + np.arange(size.sum())
            common = np.bincount(owner[order[entries]], minlength=n)
            partners = np.flatnonzero((common > 0) & (root < 0))
            partners = partners[(100 * np.minimum(sizes[partners], sizes[one]) >= similarity * np.maximum(sizes[partners], sizes[one]))]
            if not len(partners):
                continue
            for some in np.array_split(partners, len(partners) * len(long) // 2_000_000 + 1):
                keys = long.astype(np.int64)[:, None] * n + some
                at = np.minimum(np.searchsorted(posted, keys), len(posted) - 1)
                common[some] += (posted[at] == keys).sum(0)
            union = sizes[partners] + sizes[one] - common[partners]
            linked = partners[100 * common[partners] >= similarity * union]
            root[linked] = start
            waiting.extend(linked.tolist())
    return root


def _links(documents: DataFrame, similarity: int, width: int) -> DataFrame:
    """Links between similar sets that connect all that are similar: set, other."""
    candidates = _candidates(documents, similarity, width).checkpoint()
    lists = candidates.select("set", F.explode("short").alias("shingle"))
    heads = lists.groupBy("shingle").agg(F.min("set").alias("head"), F.max("set").alias("last")).where("head < last").select("shingle", "head")
    met = lists.join(heads, "shingle").select("head", "set").distinct().checkpoint()
    sizes = met.groupBy("head").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    meetings = (met.join(sizes, "head").withColumn("block", block)
                .withColumn("against", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                .select("head", "set", F.least("block", "against").alias("low"), F.greatest("block", "against").alias("high")))

    def link(table: pa.Table) -> pa.Table:
        sets = table.column("set").to_numpy()
        shingles = [unpack(x.as_py()) for x in table.column("shingles")]
        root = search(np.fromiter(map(len, shingles), np.int64, len(shingles)), np.concatenate(shingles), similarity)
        linked = root != np.arange(len(root))
        return pa.table({"set": sets[linked], "other": sets[root[linked]]})

    filled = candidates.select("set", "shingles").dropDuplicates(["set"])
    return meetings.join(filled, "set").select("head", "low", "high", "set", "shingles").groupBy("head", "low", "high").applyInArrow(link, "set bigint, other bigint")


def _with_first(documents: DataFrame, similarity: int, width: int) -> DataFrame:
    """The described documents with ``first``, the smallest id and checksum of each one's group."""
    described = _described(documents, width).checkpoint()
    found = components(_links(documents, similarity, width)).withColumnRenamed("node", "set")
    copies = described.where("n_shingles > 0").groupBy("set").agg(F.min(F.struct("id", "row")).alias("least"))
    grouped = copies.join(found, "set", "left").select("set", "least", F.coalesce("component", "set").alias("component"))
    least = grouped.groupBy("component").agg(F.min("least").alias("first"))
    named = grouped.join(least, "component").select("set", "first")
    return described.join(named, "set", "left").withColumn("first", F.coalesce("first", F.struct("id", "row")))


def group_near_duplicates(documents: DataFrame, similarity: int = SIMILARITY, width: int = SHINGLE_WORDS) -> DataFrame:
    """Put documents into groups that similar shingle sets connect.

    Sets are similar that share ``similarity`` percent of their union. Returns
    doc_id, n_shingles (distinct runs of ``width`` lower-cased words) and
    component_id, the smallest doc_id of the group. Documents without words are
    alone. Repeated ids are judged row by row; null ids count as the largest.
    Other columns are ignored.
    """
    given = lambda name: F.nullif(F.col(name), F.lit(NO_ID))
    return _with_first(documents, similarity, width).select(given("id").alias("doc_id"), "n_shingles", given("first.id").alias("component_id"))


def keep_one_of_each_group(documents: DataFrame, similarity: int = SIMILARITY, width: int = SHINGLE_WORDS) -> DataFrame:
    """One document of each group, the one with the smallest id, with all its columns.

    Rows that share an id are judged by their own texts. Of rows with the same id
    and text one stays, also if they have no words.
    """
    others = _with_first(documents, similarity, width).where("id <> first.id or row <> first.row")
    others = others.select(F.col("id").alias("_id"), F.col("row").alias("_row")).distinct()
    rows = documents.select(F.struct("*").alias("given"), F.coalesce("doc_id", F.lit(NO_ID)).alias("_id"), checksum().alias("_row"))
    return rows.dropDuplicates(["_id", "_row"]).join(others, ["_id", "_row"], "left_anti").select("given.*")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of shingles and near-duplicate group."""
    return group_near_duplicates(tables.read(spark, tables_dir, "documents"))
