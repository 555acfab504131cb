import hashlib
import random

import pyarrow as pa

from airvault.llm.periodic_runs import collapse_runs, periodic_runs, run_digests
from airvault.llm.words import split_words


def slow_runs(words):
    """Every stretch with every period, one by one."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j + period - i >= max(24, 3 * period):
                found.setdefault((i, j + period - i), period)
            i = j + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def texts(seed):
    rng = random.Random(seed)
    made = [None, "", " \n ", "a " * 23, "a " * 24, "a\n" * 25, "x " + "a b " * 11 + "a b\ty", "a b " * 12 + "b a " * 12, "é ü " * 40 + "é é", "a " * 3000]
    for _ in range(250):
        words = []
        while len(words) < rng.randrange(200):
            unit = [rng.choice("abcde") if rng.random() < 0.8 else str(rng.random()) for _ in range(rng.randrange(1, 15))]
            words += unit * rng.randrange(1, 9)
            words = words[:len(words) - rng.randrange(3)]
        made.append(" ".join(words))
    return made


def test_runs_equal_scanning_every_period():
    given = texts(1)
    words = split_words(pa.array(given))
    start, length, period = periodic_runs(words)
    for k, text in enumerate(given):
        own = words.text[start] == k
        assert list(zip(start[own] - words.first[k], length[own], period[own])) == slow_runs((text or "").split()), text
    assert len(start) > 300


def test_texts_keep_one_period(spark):
    given = texts(2)[:80]
    rows = [(k, text, "x") for k, text in enumerate(given)] + [(7, given[7], "x"), (None, given[7], "y")]
    documents = spark.createDataFrame(rows, "doc_id int, text string, runs string").selectExpr("cast(doc_id as bigint) doc_id", "text", "runs")
    found = sorted(run_digests(collapse_runs(documents)).collect(), key=lambda row: (row.doc_id is None, row.doc_id))
    assert len(found) == len(rows)
    for row, (_, text, _) in zip(found, sorted(rows, key=lambda row: (row[0] is None, row[0]))):
        words = (text or "").split()
        runs = slow_runs(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        assert row.collapsed_sha256 == digest(" ".join(word for i, word in enumerate(words) if i not in gone))
        assert row.runs_sha256 == digest("".join(f"{a},{b},{c}\n" for a, b, c in runs))
        best = max(runs, key=lambda run: (run[1] / run[2], -run[0], -run[2]), default=(None, None, None))
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
    assert collapse_runs(documents.limit(0)).count() == 0
