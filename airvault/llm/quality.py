"""Quality rules on repetition inside a document, found with a suffix array.

The words of a document are sorted by what follows them. Neighbours in that
order share the longest common prefixes, and the intervals of equal prefixes
are the text's maximal repeats. A document is rejected when repeats cover too
much of it or when one repeat is too long.

All documents of a slice share one array: suffixes of different documents
never compare equal. Only words where a run of five repeats are sorted, since
shorter repeats don't count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from airvault.llm import tables
from airvault.llm.words import Words, span_hashes, split_words, text_slices

#: The shortest repeat that counts, in words.
LEAST_REPEAT = 5
LEAST_WORDS = 10
#: Percentage of the words' characters that repeats may cover: few words can be much of a text when they are long.
MOST_COVERED = 25
#: Words that the longest repeat may have.
LONGEST_REPEAT = 60

_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(x) for x in "#*$%&|<>"]] = True
_SCHEMA = ("doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
           "n_repeat_chars bigint, longest_repeat bigint, base_failed boolean, kept boolean")


def _groups(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts by the keys, and for each place in it where its run of equal keys begins."""
    order = np.lexsort(keys[::-1])
    new = np.ones(len(order), bool)
    if len(order):
        new[1:] = np.any([key[order][1:] != key[order][:-1] for key in keys], axis=0)
    return order, np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))


def repeat_lengths(words: Words, least: int = LEAST_REPEAT) -> np.ndarray:
    """For each word, how many words from it on also stand elsewhere in its text; 0 if fewer than ``least``."""
    hashes = words.hashes()
    n = len(hashes)
    longest = np.zeros(n, np.int64)
    at, window = words.windows(least, hashes)
    order, begin = _groups(words.text[at], window)
    size = np.bincount(begin, minlength=len(begin))[begin]
    at, begin = at[order][size > 1], begin[size > 1]
    if not len(at):
        return longest
    # ranks[k][i] is equal for two words whose next least * 2**k words are equal: the place
    # where their group begins in the sorted order, or a number of its own.
    ranks: list[np.ndarray] = []
    while len(np.unique(begin)) < len(begin):
        rank = np.arange(n, 2 * n + 1)
        rank[at] = begin
        ranks.append(rank)
        order, begin = _groups(begin, rank[np.minimum(at + (least << len(ranks) - 1), n)])
        at = at[order]
    left, right = at[:-1].copy(), at[1:].copy()
    common = np.zeros(len(left), np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        same = ranks[k][np.minimum(left + common, n)] == ranks[k][np.minimum(right + common, n)]
        common[same] += least << k
    going = common > 0
    for _ in range(least - 1):
        i, j = np.minimum(left + common, n - 1), np.minimum(right + common, n - 1)
        going &= (np.maximum(left, right) + common < n) & (hashes[i] == hashes[j]) & (words.text[i] == words.text[left]) & (words.text[j] == words.text[right])
        common[going] += 1
    np.maximum.at(longest, left, common)
    np.maximum.at(longest, right, common)
    return np.where(longest >= least, longest, 0)


def _per_text(marks: np.ndarray, limits: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(marks)))[limits])


def _repeated_lines(words: Words) -> np.ndarray:
    """For each text, its lines that have a word and equal an earlier line."""
    feeds = np.flatnonzero(words.data == 10)
    start = np.unique(np.concatenate((words.offsets[:-1], feeds + 1)))
    start = start[start < len(words.data)]
    end = np.append(start[1:], len(words.data))
    text = np.searchsorted(words.offsets, start, "right") - 1
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end, text = start[filled], end[filled], text[filled]
    end = end - (words.data[end - 1] == 10)
    order, begin = _groups(text, span_hashes(words.data, start, end))
    return np.bincount(text[order][begin != np.arange(len(begin))], minlength=len(words.offsets) - 1)


def assess(texts: pa.Array) -> dict[str, np.ndarray]:
    """The measures of each text, and the verdict; see ``assess_documents``."""
    words = split_words(texts)
    n_words = words.counts
    longest = repeat_lengths(words)
    at = np.flatnonzero(longest)
    steps = np.zeros(len(longest) + 1, np.int64)
    np.add.at(steps, at, 1)
    np.add.at(steps, at + longest[at], -1)
    inside = np.zeros(len(words.data) + 1, np.int64)
    inside[words.start] += 1
    inside[words.end] -= 1
    letters = (np.cumsum(inside)[:-1] > 0) & ((words.data & 0xC0) != 0x80)
    letters_before = np.concatenate(([0], np.cumsum(letters)))
    word_chars = np.diff(letters_before[words.offsets])
    covered = np.cumsum(steps)[:-1] > 0
    repeated = _per_text(covered, words.first)
    repeated_chars = _per_text(np.where(covered, letters_before[words.end] - letters_before[words.start], 0), words.first)
    longest_repeat = np.zeros(len(n_words), np.int64)
    np.maximum.at(longest_repeat, words.text, longest)
    base_failed = (n_words < LEAST_WORDS) | (100 * repeated > 20 * n_words)
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": _per_text(_SYMBOL[words.data], words.offsets),
        "n_dup_lines": _repeated_lines(words),
        "n_repeat_words": repeated,
        "n_repeat_chars": repeated_chars,
        "longest_repeat": longest_repeat,
        "base_failed": base_failed,
        "kept": ~base_failed & (100 * repeated_chars <= MOST_COVERED * word_chars) & (longest_repeat <= LONGEST_REPEAT),
    }


def assess_documents(documents: DataFrame) -> DataFrame:
    """Measure each document and judge it.

    Returns doc_id, n_words, word_chars (code points in words), n_symbols,
    n_dup_lines (lines with a word that equal an earlier one), n_repeat_words
    (words inside repeats of five words or more, first occurrences too),
    n_repeat_chars (their code points), longest_repeat (words), base_failed (fewer
    than ten words, or over a fifth of them repeated) and kept: neither that, nor
    over a quarter of the characters repeated, nor a repeat of over 60 words. Null and empty texts have no words and fail.
    Rows are judged one by one; columns besides doc_id and text are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                found = assess(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, found.values())], ["doc_id", *found])

    return tables.map_batches(documents.select("doc_id", "text"), run, _SCHEMA)


def keep_good_documents(documents: DataFrame) -> DataFrame:
    """The rows, with all their columns, that ``assess_documents`` keeps."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                yield part.filter(pa.array(assess(part.column("text"))["kept"]))

    return tables.map_batches(documents, run, documents.schema)


def assessed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's repetition measures and verdict."""
    return assess_documents(tables.read(spark, tables_dir, "documents"))
