import random
import re

import pyarrow as pa
import pytest

from airvault.llm import quality


def slow_assess(text):
    """The measures by comparing every run of words with every other."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    covered, longest = set(), 0
    for i in range(len(words)):
        for j in range(len(words)):
            if i != j:
                k = 0
                while max(i, j) + k < len(words) and words[i + k] == words[j + k]:
                    k += 1
                if k >= 5:
                    covered.update(range(i, i + k))
                    longest = max(longest, k)
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    chars, repeated_chars = sum(map(len, words)), sum(len(words[i]) for i in covered)
    kept = not failed and longest <= quality.LONGEST_REPEAT and 100 * repeated_chars <= quality.MOST_COVERED * chars
    return {"n_words": len(words), "word_chars": chars, "n_symbols": len(re.findall(r"[#*$%&|<>]", text)), "n_dup_lines": repeated,
            "n_repeat_words": len(covered), "n_repeat_chars": repeated_chars,
            "longest_repeat": longest, "base_failed": failed, "kept": kept}


ODD = [None, "", " \n\t\n ", "a", "é é é é é é é é é é é", "a\n a\na\na \n\na", "\x0b\x0cx\ry # <b>", "one two three four five six one two three four five six seven"]


def test_measures_equal_plain_comparison():
    rng = random.Random(5)
    texts = ODD + ["".join(rng.choice("abcé|") + rng.choice(["", " ", " ", "\n", "\t"]) for _ in range(rng.randrange(160))) for _ in range(150)] + ODD
    found = quality.assess(pa.array(texts))
    for k, text in enumerate(texts):
        assert {name: values[k] for name, values in found.items()} == slow_assess(text), text


def test_long_repeat_is_rejected_though_little_is_covered():
    passage = " ".join(f"p{k}" for k in range(70))
    others = [" ".join(f"{x}{k}" for k in range(400)) for x in "abc"]
    once, twice = f"{others[0]} {passage} {others[1]}", f"{others[0]} {passage} {others[1]} {passage} {others[2]}"
    found = quality.assess(pa.array([once, twice]))
    assert found["kept"].tolist() == [True, False] and found["base_failed"].tolist() == [False, False]
    assert found["longest_repeat"].tolist() == [0, 70]


def test_coverage_alone_rejects():
    """Ten of a hundred words repeat, but they are so long that they are half of the text."""
    others, long = [f"w{k}" for k in range(90)], [x * 30 for x in "vwxyz"]
    texts = [" ".join(others[:45] + passage + others[45:] + passage) for passage in (long, ["v", "w", "x", "y", "z"])]
    found = quality.assess(pa.array(texts))
    assert found["base_failed"].tolist() == [False, False] and found["longest_repeat"].tolist() == [5, 5]
    assert found["kept"].tolist() == [False, True]


@pytest.mark.parametrize("rows", [[], [(1, "a b", "x"), (1, None, None), (None, " ".join(map(str, range(20))), "x")]])
def test_filter_keeps_rows_and_columns(spark, rows):
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, kept string")
    assert quality.assess_documents(documents).count() == len(rows)
    kept = quality.keep_good_documents(documents)
    assert kept.columns == documents.columns
    assert [tuple(row) for row in kept.collect()] == rows[2:]
