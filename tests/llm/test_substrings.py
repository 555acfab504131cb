import hashlib
import random
import re

import pytest

from airvault.llm.shingle_join import keep_one_of_each_group
from airvault.llm.substrings import remove_repeats


def slow_digests(rows):
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    order = lambda k: float("inf") if rows[k][0] is None else rows[k][0]
    starts = {}
    for k, found in enumerate(words):
        for i in range(len(found) - 12):
            run = tuple(found[i:i + 13])
            starts[run] = min(starts.get(run, float("inf")), order(k))
    results = []
    for k, found in enumerate(words):
        gone = {j for i in range(len(found) - 12) if starts[tuple(found[i:i + 13])] < order(k) for j in range(i, i + 13)}
        kept = " ".join(word for j, word in enumerate(found) if j not in gone)
        results.append((rows[k][0], len(found), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(results, key=repr)


def test_equals_plain_search(spark):
    rng = random.Random(3)
    passages = [[rng.choice("abcdé") for _ in range(rng.choice([12, 13, 14, 30, 60]))] for _ in range(12)]
    rows = []
    for k in range(120):
        words = [w for _ in range(rng.randrange(5)) for w in [*rng.choice(passages), *(f"u{rng.randrange(10**6)}" for _ in range(rng.randrange(9)))]]
        rows.append((rng.choice([k, k, k, 7, None]), "".join(w + rng.choice([" ", "\n", "\t ", "  "]) for w in words)))
    rows += [(500, None), (501, ""), (502, " \n "), (503, "a " * 40), (504, "a " * 3000), rows[3], rows[3]]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3), digests=True)
    assert sorted((tuple(row) for row in found.collect()), key=repr) == slow_digests(rows)


def test_rest_keeps_white_space_and_columns(spark):
    passage = " ".join(f"w{k}" for k in range(20))
    rows = [(2, f"one\n\n{passage}  two\tthree\n", "x", 1), (1, f"before {passage}", "y", None), (3, None, None, 2)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, bucket string, n_words int")
    left = remove_repeats(documents)
    assert left.schema == documents.schema
    assert sorted(map(tuple, left.collect())) == [(1, f"before {passage}", "y", None), (2, "one\n\ntwo\tthree\n", "x", 1), (3, None, None, 2)]


def test_columns_may_have_any_name(spark):
    documents = spark.createDataFrame([(1, "a b", 1, 2, 3, 4), (1, "c d", 5, 6, 7, 8)], "doc_id bigint, text string, _row int, _id int, _group int, _again int")
    for kept in (remove_repeats(documents), keep_one_of_each_group(documents)):
        assert kept.columns == documents.columns and sorted(map(tuple, kept.collect())) == sorted(map(tuple, documents.collect()))


@pytest.mark.parametrize("digests", [True, False])
def test_no_documents(spark, digests):
    assert remove_repeats(spark.createDataFrame([], "doc_id bigint, text string"), digests).count() == 0
