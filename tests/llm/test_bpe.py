import hashlib
import os
import random

import numpy as np
from tokenizers import Tokenizer

from airvault.llm import bpe, token_files

ODD = ["", " ", "\n", "ÉCOLE’s don't I'M it'll ΣΑΣ \x1c x\x1fy áb ́ İstanbul x　漢字 🙂🙂 <|endoftext|>Hi<|startoftext|> <|endoftext|",
       "12 12a3b\t\tq\n\n", "a" * 3000, "zzz" * 99 + "é", "ﬁ ǅ ŉ ß ẞ", "\x00\x01 \x7f\x85z", " a  b   c \n d\n \ne \n", "x \n y", "end ", "end  ", "   x", "x\n  y", "Ġ ĠĠ a"]


def texts(seed):
    rng = random.Random(seed)
    return ODD + ["".join(rng.choice(["th", "e", "ing", "É", "x", "9", "'s", ".", "|"]) + rng.choice(["", "", "", " ", "  ", "\n", " \n"]) for _ in range(rng.randrange(200))) for _ in range(200)]


def test_codec_equals_library():
    definition = bpe.tokenizer_file("word_bpe_49k.json")
    library, coder = Tokenizer.from_str(definition), bpe.Codec(definition)
    expected = [x.ids for x in library.encode_batch(texts(1), add_special_tokens=False)]
    for _ in range(2):  # the second time from the cache
        found = coder.encode(texts(1))
        assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == expected
    assert [coder.decode(ids) for ids in found] == [library.decode(ids, skip_special_tokens=False) for ids in expected]
    assert coder.speculated and coder.merged


def test_encoded_rows(spark):
    rows = [(1, None, 5), (2, "a b", 6), (2, "a b", None), (None, "", 7)]
    definition = bpe.tokenizer_file("word_bpe_49k.json")
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, ids int")
    plain = bpe.encode_documents(documents, definition).collect()
    digests = bpe.encode_documents(documents, definition, digests=True).collect()
    assert [row.n_tokens for row in plain] == [0, 2, 2, 0] and plain[1].decoded == "a</w> b</w>"
    assert digests[0].ids_sha256 == digests[0].decoded_sha256 == hashlib.sha256(b"").hexdigest()
    assert bpe.encode_documents(documents.limit(0), definition).count() == 0


def test_stored_ids_are_read_back_in_order(spark, tmp_path):
    rows = [(k * 7 % 101, text) for k, text in enumerate([None, *texts(2)[:90]])]
    definition = bpe.tokenizer_file("byte_bpe_50k.json")
    path = os.path.join(tmp_path, "ids")
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4), path, definition)
    library, start = Tokenizer.from_str(definition), 0
    found = sorted(token_files.read_token_files(spark, path).collect())
    for row, (doc_id, text) in zip(found, sorted(rows, key=lambda row: row[0]), strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row.doc_id, row.start, row.n_tokens, row.ids) == (doc_id, start, len(ids), ids)
        start += len(ids)
