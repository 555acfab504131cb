import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from airvault.llm import pieces, token_counts
from airvault.llm.bpe import tokenizer_file
from tests.llm.test_bpe import texts

DEFINITION = tokenizer_file("byte_bpe_50k.json")
# Signs added to Unicode lately, which Python's tables may lack, and endings where they begin a run or don't.
HARD = ["a\u1c89b \U000105c0", "'s't'll!'re ''d 'save'ver", "\u0085'm\u00a0x\u3000 \t9", "<|endoftext|", "<|endoftext|>" * 3]


@pytest.mark.parametrize("plain", [False, True])
def test_pieces_have_the_ids_of_the_library(plain):
    library = Tokenizer.from_str(DEFINITION)
    library.encode_special_tokens = plain
    given = [None, *HARD, *texts(1), *texts(3)]
    coder = pieces.PieceEncoder(DEFINITION, plain)
    for _ in range(2):  # the second time from the cache
        ids, begins = coder.encode(pa.array(given))
        found = [ids[a:b].tolist() for a, b in zip(begins, begins[1:])]
        assert found == [x.ids for x in library.encode_batch([text or "" for text in given], add_special_tokens=False)]


def test_hash_table_grows_and_finds():
    rng = np.random.default_rng(0)
    keys = np.unique(np.concatenate((rng.integers(1, 2**63, 5000, np.uint64), np.arange(1, 5000, dtype=np.uint64) << np.uint64(40))))
    table = pieces.HashTable(10)
    for part in np.array_split(np.arange(len(keys), dtype=np.int32), 7):
        table.add(keys[part], part)
    assert (table.find(keys) == np.arange(len(keys))).all()
    assert (table.find(keys + np.uint64(1))[~np.isin(keys + np.uint64(1), keys)] == -1).all()


@pytest.mark.parametrize("most", [0, 50])
def test_counts_equal_the_library(spark, monkeypatch, most):
    monkeypatch.setattr(token_counts.frequent_counts, "__defaults__", (100, most))
    library = Tokenizer.from_str(DEFINITION)
    given = [None, *HARD, "word " * 1023, "word " * 1024, "x y" * 200_000, *texts(4)]
    rows = [(k if k % 5 else None, text, "a", 1) for k, text in enumerate(given)] + [(1, "again", "b", 2), (1, "again", "b", 2)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens string, _row int")
    found = sorted(token_counts.count_tokens(documents.repartition(3), DEFINITION).collect(), key=repr)
    expected = [(i, len((text or "").encode()), n := len(library.encode(text or "", add_special_tokens=False).ids), n > 1024) for i, text, *_ in rows]
    assert [tuple(row) for row in found] == [tuple(x) for x in sorted(map(list, expected), key=lambda x: f"Row(doc_id={x[0]}, n_bytes={x[1]}, n_tokens={x[2]}, over_limit={x[3]})")]
    assert token_counts.count_tokens(documents.limit(0), DEFINITION).count() == 0
