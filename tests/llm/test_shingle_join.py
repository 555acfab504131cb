import random
import re

import pytest

import corpus_pipeline
from airvault.llm.shingle_join import group_near_duplicates, keep_one_of_each_group


def slow_groups(rows, similarity=90, width=3):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    root = list(range(len(rows)))
    find = lambda k: k if root[k] == k else find(root[k])
    for i, one in enumerate(sets):
        for j in range(i):
            if one and 100 * len(one & sets[j]) >= similarity * len(one | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for k, (doc_id, _) in enumerate(rows):
        least[find(k)] = min(least.get(find(k), doc_id), doc_id)
    return sorted((doc_id, len(sets[k]), least[find(k)]) for k, (doc_id, _) in enumerate(rows))


@pytest.mark.parametrize(("similarity", "width"), [(90, 3), (80, 5)])
def test_groups_equal_plain_comparison(spark, similarity, width):
    rng = random.Random(8)
    rows = []
    for _ in range(15):
        base = [rng.choice(["of", "The", "a"]) if rng.random() < 0.3 else f"w{rng.randrange(4000)}" for _ in range(rng.choice([4, 30, 60, 200]))]
        for _ in range(rng.randrange(1, 14)):
            copy = list(base)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(4000)}"
            rows.append(" ".join(copy))
    rows += [None, "", " \n", "One", "one", "one two", "ONE TWO", "É", "é", *rows[:5]]
    rng.shuffle(rows)
    rows = [(k * 3 + 1, text) for k, text in enumerate(rows)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    expected = slow_groups(rows, similarity, width)
    assert sorted(map(tuple, group_near_duplicates(documents, similarity, width).collect())) == expected
    kept = keep_one_of_each_group(documents, similarity, width)
    assert sorted(row.doc_id for row in kept.collect()) == [a for a, _, b in expected if a == b]


def test_large_neighbourhoods_are_searched_in_blocks(spark, monkeypatch):
    from airvault.llm import shingle_join

    monkeypatch.setattr(shingle_join, "BLOCK_SETS", 7)
    rng = random.Random(2)
    base = [f"w{k}" for k in range(80)]
    rows = []
    for k in range(60):
        copy = list(base)
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(80)] = f"x{rng.randrange(10**6)}"
        rows.append((k, " ".join(copy)))
    found = group_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted(map(tuple, found.collect())) == slow_groups(rows)


def test_no_documents_and_clashing_columns(spark):
    schema = "doc_id bigint, text string, component_id string, set int"
    assert group_near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(2, "a b c d", "x", 1), (1, "A b c d", None, None), (3, None, "z", 3)]
    kept = keep_one_of_each_group(spark.createDataFrame(rows, schema))
    assert sorted(map(tuple, kept.collect())) == [rows[1], rows[2]]


def test_corpus_has_no_copy_with_two_words_changed(spark):
    words = [f"w{k}" for k in range(100)]
    copy = [*words[:30], "x", *words[31:70], "y", *words[71:]]
    documents = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(copy))], "doc_id bigint, text string")
    assert [row.doc_id for row in corpus_pipeline.drop_near_duplicates(spark, documents, "").collect()] == [1]
    assert keep_one_of_each_group(documents).count() == 2


def test_one_row_of_each_group_stays(spark):
    a, b, c, d = ("one two three four", "five six seven eight", "nine ten eleven twelve", "red green blue white")
    rows = [(1, a), (5, a), (5, b), (7, c), (7, c), (None, d), (None, d), (None, a), (8, None), (9, "")]
    kept = keep_one_of_each_group(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3))
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted([(1, a), (5, b), (7, c), (None, d), (8, None), (9, "")], key=repr)
