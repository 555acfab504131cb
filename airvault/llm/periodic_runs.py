"""Runs of words that repeat with a fixed period, as in "on and on and on and on".

A run has its period three times or more, so each of its words occurs at least
three times in it. Words that occur less often in a text stand in no run and
split it. In the parts left other words have become rare and split them again,
until nothing changes; hardly anything of ordinary prose remains. Remaining
parts are scanned lag by lag: they are cut into blocks as long as the lag, and
two equal blocks in a row lie in a run of that period, since each run holds
such a pair. Finally the run is followed to both ends.

Ranges of words are compared by 64-bit hashes, for all texts of a slice together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airvault.llm import tables
from airvault.llm.words import Words, mix, split_words, text_slices

#: Times that a run has its period at least.
LEAST_TIMES = 3
#: Words of the shortest run.
LEAST_WORDS = 24
_BLOCKS_AT_ONCE = 1_000_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def dense_parts(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and length of each part of a text in which every word occurs often enough to be in a run."""
    at, owner = np.arange(len(hashes)), words.text
    found = [(at[:0], at[:0])]
    while len(at):
        begin = np.flatnonzero(np.concatenate(([True], (np.diff(at) != 1) | (np.diff(owner) != 0))))
        first, size = at[begin], np.diff(np.append(begin, len(at)))
        long = size >= LEAST_WORDS
        inside = np.repeat(long, size)
        at, part = at[inside], np.repeat(np.arange(len(begin)), size)[inside]
        _, word, times = np.unique(mix(hashes[at] + part.astype(np.uint64) * _BASE), return_inverse=True, return_counts=True)
        rare = times[word] < LEAST_TIMES
        split = np.bincount(part, rare, len(begin)) > 0
        found.append((first[long & ~split], size[long & ~split]))
        again = split[part] & ~rare
        at, owner = at[again], part[again]
    return tuple(map(np.concatenate, zip(*found)))


def _equal_blocks(length: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Part, lag and number of each block that another block follows, for all lags a run in the part can have."""
    lags = length // LEAST_TIMES
    part = np.repeat(np.arange(len(length)), lags)
    lag = np.arange(len(part)) - np.repeat(np.cumsum(lags) - lags, lags) + 1
    blocks = length[part] // lag - 1
    turns = np.flatnonzero(np.diff(np.cumsum(blocks) // _BLOCKS_AT_ONCE)) + 1
    for a, b in zip([0, *turns], [*turns, len(part)]):
        n = blocks[a:b]
        yield np.repeat(part[a:b], n), np.repeat(lag[a:b], n), np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)


def periodic_runs(words: Words) -> np.ndarray:
    """All runs, a column each: start (number of the word among all), length and period; by start, then period.

    A run is a stretch inside one text whose words equal those one period on, with
    the smallest such period, as long as it can be.
    """
    hashes = words.hashes()
    start, length = dense_parts(words, hashes)
    powers = np.full(len(hashes) + 1, _BASE)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * powers[:-1])))

    def repeated(at: np.ndarray, size: np.ndarray, lag: np.ndarray) -> np.ndarray:
        """Whether ``size`` words equal those ``lag`` words on."""
        return (sums[at + size] - sums[at]) * powers[lag] == sums[at + lag + size] - sums[at + lag]

    def reach(at: np.ndarray, lag: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
        """How many words in a row, on or back from a place, equal those ``lag`` words on."""
        size = np.zeros(len(at), np.int64)
        for bit in reversed(range(int(most.max(initial=0)).bit_length())):
            more = np.minimum(size + (1 << bit), most)
            size = np.where(repeated(at - more if back else at, more, lag), more, size)
        return size

    runs = [np.zeros((3, 0), np.int64)]
    for part, lag, block in _equal_blocks(length):
        at = start[part] + block * lag
        same = repeated(at, lag, lag)
        new = same & ~((block > 0) & np.concatenate(([False], same[:-1])))
        part, lag, at = part[new], lag[new], at[new]
        back = reach(at, lag, at - start[part], True)
        size = back + lag + reach(at, lag, start[part] + length[part] - lag - at, False)
        enough = size >= np.maximum(LEAST_WORDS, LEAST_TIMES * lag)
        runs.append(np.stack((at - back, size, lag))[:, enough])
    found = np.concatenate(runs, axis=1)
    # Multiples of a run's period give the same stretch.
    found = found[:, np.lexsort((found[2], found[1], found[0]))]
    found = found[:, np.concatenate((np.ones(min(1, found.shape[1]), bool), np.any(np.diff(found[:2]), axis=0)))]
    return found[:, np.lexsort((found[2], found[0]))]


def collapse_runs(documents: DataFrame) -> DataFrame:
    """Find each text's periodic runs, and keep one period of each.

    Returns doc_id, text and runs. ``runs`` is an array of start (number of the
    word from 0), length and period, by start, then period. ``text`` has the words
    that stay, joined by single spaces; a word goes if any run contains it after
    that run's first period. Null texts have no words and become empty. Rows are
    handled one by one: repeated rows and ids give repeated results, and other
    columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words = split_words(part.column("text"))
                start, length, period = periodic_runs(words)
                steps = np.zeros(len(words.start) + 1, np.int64)
                np.add.at(steps, start + period, 1)
                np.add.at(steps, start + length, -1)
                kept = np.cumsum(steps)[:-1] == 0
                text = words.text[start]
                cut = set(text.tolist())
                first, limits = words.first.tolist(), words.offsets.tolist()
                texts = []
                for k, (a, b) in enumerate(zip(limits, limits[1:])):
                    left = words.data[a:b].tobytes().split()
                    texts.append(b" ".join(compress(left, kept[first[k]:first[k + 1]].tolist()) if k in cut else left))
                runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start - words.first[text], length, period)], fields=list(_RUN))
                owned = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(part) + 1)), pa.int32()), runs)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()), owned], ["doc_id", "text", "runs"])

    return tables.map_batches(documents.select("doc_id", "text"), run, "doc_id bigint, text string, runs array<struct<start: bigint, length: bigint, period: bigint>>")


def run_digests(collapsed: DataFrame) -> DataFrame:
    """Per row of ``collapse_runs``: the run with the most periods, and digests of all runs and of the text left.

    Of equally good runs the first counts, then that of the smaller period. Without runs its columns are null.
    """
    ranked = F.transform("runs", lambda run: F.struct((run.length / run.period).alias("times"), (-run.start).alias("before"), (-run.period).alias("below"), run.length.alias("length")))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run.start.cast("string"), run.length.cast("string"), run.period.cast("string")))
    best = collapsed.withColumn("best", F.array_max(ranked))
    return best.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.before")).alias("start"), F.col("best.length").alias("length"),
        (-F.col("best.below")).alias("period"), F.expr("1000 * best.length div -best.below").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
