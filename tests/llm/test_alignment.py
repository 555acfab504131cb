import hashlib
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from airvault.llm.alignment import aligner, align_documents, count_links, tokenizer_model
from airvault.llm.bpe import tokenizer_file
from tests.llm.test_bpe import texts

DEFINITION, MODEL = tokenizer_file("byte_bpe_50k.json"), tokenizer_model("piece_bpe_32k.model")
HARD = [None, "", " ", "  ", "x ", "x  ", " \n  x", "a\u2581b", "\u2581", "<s>a</s> <unk> <0x41>", "a\u1c89b c", "a\0b", "naïve 漢字 🙂 <|endoftext|> x", "ab  cd   \t ef\u00a0 g"]


def slow_alignment(given):
    """Each text's tokens, groups and links by the libraries on whole texts and sets of ends."""
    first, second = Tokenizer.from_str(DEFINITION), sentencepiece.SentencePieceProcessor(model_proto=MODEL)
    first.encode_special_tokens = True
    spelling = aligner(DEFINITION, MODEL)
    found = []
    for text in given:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        spelled = [b"".join(coder.spelling[k] for k in ids) for coder, ids in ((spelling.first, a), (spelling.second, b))]
        if not text or set(spelled) != {(" " + text).encode()}:
            found.append(([], [], [], []))
            continue
        ends, at = [], 0
        for coder, ids in ((spelling.first, a), (spelling.second, b)):
            sums, at = [], 0
            for k in ids:
                at += len(coder.spelling[k])
                sums.append(at)
            ends.append(sums)
        groups, links, i, j = [], [], 0, 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            x, y = ends[0].index(end) + 1, ends[1].index(end) + 1
            groups.append(f"{','.join(map(str, a[i:x]))}|{','.join(map(str, b[j:y]))}")
            links.append((a[x - 1], b[y - 1]))
            i, j = x, y
        found.append((a, b, groups, links))
    return found


@pytest.mark.parametrize("parts", [1, 3])
def test_alignment_equals_comparing_all_ends(spark, parts):
    given = HARD + texts(5) + ["word and  more\n" * 3000]
    expected = slow_alignment(given)
    counts = Counter(link for *_, links in expected for link in links)
    highest = {}
    for (a, b), n in counts.items():
        highest[b] = max(highest.get(b, 0), n)
    rows = [(k, text, "x", 1) for k, text in enumerate(given)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, links string, n_a int").repartition(parts)
    plain = {row.doc_id: row.groups for row in align_documents(documents, DEFINITION, MODEL).collect()}
    linked = {row.doc_id: row for row in count_links(align_documents(documents, DEFINITION, MODEL, digests=True), DEFINITION, MODEL).collect()}
    for k, (a, b, groups, links) in enumerate(expected):
        text = ";".join(groups)
        assert plain[k] == text, given[k]
        assert linked[k].groups_sha256 == (hashlib.sha256(text.encode()).hexdigest() if text else "")
        assert (linked[k].n_a, linked[k].n_b, linked[k].n_groups, linked[k].n_links) == (len(a), len(b), len(groups), len(links))
        assert linked[k].count_sum == sum(counts[link] for link in links)
        assert linked[k].n_best == sum(counts[link] == highest[link[1]] for link in links)


def test_no_rows_and_repeated_ones(spark):
    documents = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, None)], "doc_id bigint, text string")
    found = count_links(align_documents(documents, DEFINITION, MODEL), DEFINITION, MODEL)
    assert sorted((row.n_links, row.count_sum) for row in found.collect()) == [(0, 0), (2, 4), (2, 4)]
    assert count_links(align_documents(documents.limit(0), DEFINITION, MODEL), DEFINITION, MODEL).count() == 0
