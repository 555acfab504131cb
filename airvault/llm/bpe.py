"""Byte-pair encoding by speculation: guess tokens greedily, keep the guess where it is provably right.

The greedy guess takes the longest vocabulary entry at each place. Merging
gives the same tokens exactly when no merge rule could have fired across a
boundary between two guessed neighbours, and that is tested for all pairs of
all words together. Only words with a boundary that fails are merged rule by
rule. Words are cached, since most of a text repeats words seen before.

Vocabulary files are those of the tokenizers library. Its normaliser and
word splitter prepare the words, so that ids equal the library's own, and
strings of added tokens in a text become their ids.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from airvault.llm import tables
from airvault.llm.words import text_slices

CACHED_WORDS = 1_000_000
_NEVER = np.int64(2**62)
_SEPARATOR_CONTROLS = re.compile("[\x1c-\x1f]")
_WHITE_SPACE = regex.compile(r"\p{White_Space}+")


class Merges:
    """Merge rules as arrays: how each token was made, and the rank of each pair that merges."""

    def __init__(self, vocabulary: dict[str, int], merges: list):
        size = max(vocabulary.values(), default=0) + 1
        self.size = size
        self.left, self.right = np.full(size, -1), np.full(size, -1)
        self.made = np.full(size, -1)
        pairs: dict[int, tuple[int, int]] = {}
        for rank, pair in enumerate(merges):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            x, y, whole = vocabulary[a], vocabulary[b], vocabulary[a + b]
            pairs[x * size + y] = rank, whole
            if self.made[whole] < 0:
                self.left[whole], self.right[whole], self.made[whole] = x, y, rank
        keys = np.fromiter(pairs, np.int64, len(pairs))
        order = np.argsort(keys)
        ranks = np.array(list(pairs.values()), np.int64).reshape(-1, 2)
        self.keys = np.append(keys[order], _NEVER)
        self.key_ranks = np.append(ranks[order, 0], _NEVER)
        self.merged = np.zeros(len(merges), np.int64)
        self.merged[ranks[:, 0]] = ranks[:, 1]
        composed = np.flatnonzero(self.made >= 0)
        whole = np.ones(size, bool)
        whole[composed] = self.separate(self.left[composed], self.right[composed], self.made[composed])
        for token in composed[np.argsort(self.made[composed])]:
            whole[token] &= whole[self.left[token]] & whole[self.right[token]]
        #: Tokens that merging makes of their own text.
        self.whole = whole

    def rank(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        keys = x * self.size + y
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.key_ranks[at], _NEVER)

    def separate(self, x: np.ndarray, y: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether no merge joins the neighbours x and y, or parts of them, before rank ``until``.

        Both tokens are taken apart in reverse order of merging. At each moment
        one part of x and one of y touch; a rule for the two fires if its rank
        comes before the merges that used up either part. Of equal merges the
        left one comes first.
        """
        fine = np.ones(len(x), bool)
        rows = np.arange(len(x))
        used_x = np.full(len(x), _NEVER) if until is None else until.astype(np.int64)
        used_y = used_x.copy()
        while len(rows):
            rank = self.rank(x, y)
            joined = (rank < used_x) & (rank <= used_y)
            fine[rows[joined]] = False
            made_x, made_y = self.made[x], self.made[y]
            undo_x, undo_y = made_x > made_y, (made_y >= made_x) & (made_y >= 0)
            used_x, used_y = np.where(undo_x, made_x, used_x), np.where(undo_y, made_y, used_y)
            x, y = np.where(undo_x, self.right[x], x), np.where(undo_y, self.left[y], y)
            more = ~joined & (undo_x | undo_y)
            rows, x, y, used_x, used_y = rows[more], x[more], y[more], used_x[more], used_y[more]
        return fine

    def merge(self, tokens: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge rule by rule inside each word: the pair of the lowest rank wherever it stands, from the left.

        ``word`` has the ascending word number of each token; both are returned as they end.
        """
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(tokens):
            rank = np.full(len(tokens), _NEVER)
            rank[:-1] = np.where(word[1:] == word[:-1], self.rank(tokens[:-1], tokens[1:]), _NEVER)
            begin = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            size = np.diff(np.append(begin, len(word)))
            least = np.repeat(np.minimum.reduceat(rank, begin), size)
            over = least == _NEVER
            done.append((tokens[over], word[over]))
            at = np.flatnonzero((rank == least) & ~over)
            if len(at):  # of overlapping pairs, as in "aaa", every second one
                run = np.flatnonzero(np.concatenate(([True], np.diff(at) != 1)))
                at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]
            tokens = tokens.copy()
            tokens[at] = self.merged[rank[at]]
            over[at + 1] = True
            tokens, word = tokens[~over], word[~over]
        tokens, word = (np.concatenate(x) for x in zip(*done)) if done else (tokens, word)
        order = np.argsort(word, kind="stable")
        return tokens[order], word[order]


class Codec:
    """Encodes and decodes as the tokenizers library does with the same file."""

    def __init__(self, definition: str):
        model = json.loads(definition)["model"]
        self.library = Tokenizer.from_str(definition)
        self.vocabulary: dict[str, int] = model["vocab"]
        self.suffix = model.get("end_of_word_suffix") or ""
        self.merges = Merges(self.vocabulary, model["merges"])
        added = {token.content: number for number, token in self.library.get_added_tokens_decoder().items()}
        self.added = added
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.strings = {number: text for text, number in (self.vocabulary | added).items()}
        self.longest = ahocorasick.Automaton()
        for text, number in self.vocabulary.items():
            if self.merges.whole[number]:
                self.longest.add_word(self._marked(text), number)
        self.longest.make_automaton()
        self.cache: dict[str, bytes] = {}
        self.speculated = self.merged = 0

    def _marked(self, token: str) -> str:
        """A vocabulary entry with its end-of-word suffix, if any, as one line feed."""
        return token[:-len(self.suffix)] + "\n" if self.suffix and token.endswith(self.suffix) else token

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in a row, and where each word's ids begin (and the last end)."""
        if not words:
            return np.zeros(0, np.int64), np.zeros(1, np.int64)
        end = "\n" if self.suffix else ""
        joined = end.join(words) + end
        guess = np.array(list(self.longest.iter_long(joined)), np.int64).reshape(-1, 2)
        size = np.fromiter(map(len, words), np.int64, len(words)) + len(end)
        limits = np.concatenate(([0], np.cumsum(size)))
        last, token = guess[:, 0], guess[:, 1]
        word = np.searchsorted(limits, last, "right") - 1
        lengths = self._lengths()[token]
        covered = np.bincount(word, lengths, len(words)).astype(np.int64)
        crosses = last + 1 - lengths < limits[word]
        failed = covered != size
        failed[word[crosses]] = True
        neighbours = np.flatnonzero(word[1:] == word[:-1])
        apart = self.merges.separate(token[neighbours], token[neighbours + 1])
        failed[word[neighbours[~apart]]] = True
        wrong = np.flatnonzero(failed)
        symbols = [self.vocabulary[x] for k in wrong for x in (*words[k][:-1], words[k][-1] + self.suffix)]
        exact, owner = self.merges.merge(np.array(symbols, np.int64), np.repeat(wrong, size[wrong] - len(end)))
        right = ~failed[word]
        token, word = np.concatenate((token[right], exact)), np.concatenate((word[right], owner))
        order = np.argsort(word, kind="stable")
        self.speculated += len(words) - len(wrong)
        self.merged += len(wrong)
        return token[order], np.searchsorted(word[order], np.arange(len(words) + 1))

    def _lengths(self) -> np.ndarray:
        if not hasattr(self, "_token_lengths"):
            self._token_lengths = np.zeros(self.merges.size, np.int64)
            for text, number in self.vocabulary.items():
                self._token_lengths[number] = len(self._marked(text))
        return self._token_lengths

    def _learn(self, chunks: list[str]) -> None:
        """Cache the ids of runs of text without white space."""
        text = self.library.normalizer.normalize_str(" ".join(chunks)) if self.library.normalizer else " ".join(chunks)
        found = self.library.pre_tokenizer.pre_tokenize_str(text)
        spaces = np.cumsum(np.frombuffer(text.encode("utf-32-le"), np.uint32) == 32)
        chunk = spaces[np.fromiter((span[0] for _, span in found), np.int64, len(found))]
        words = [word for word, _ in found]
        distinct = dict.fromkeys(words)
        for number, word in enumerate(distinct):
            distinct[word] = number
        ids, begin = self.encode_words(list(distinct))
        data = ids.astype("<u4").tobytes()
        limits = (4 * begin).tolist()
        pieces = [data[a:b] for a, b in zip(limits, limits[1:])]
        first = np.searchsorted(chunk, np.arange(len(chunks) + 1)).tolist()
        coded = [pieces[distinct[word]] for word in words]
        self.cache.update((text, b"".join(coded[a:b])) for text, a, b in zip(chunks, first, first[1:]))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        split: list[list] = []
        for text in texts:
            parts = self.added_pattern.split(text) if self.added_pattern and any(x in text for x in self.added) else [text]
            split.append([part if k % 2 else _WHITE_SPACE.split(part) if _SEPARATOR_CONTROLS.search(part) else part.split() for k, part in enumerate(parts)])
        if len(self.cache) > CACHED_WORDS:
            self.cache = {"": b""}
        self.cache[""] = b""
        new = list({chunk for parts in split for part in parts[::2] for chunk in part if chunk not in self.cache})
        if new:
            self._learn(new)
        known = self.cache.__getitem__
        return [b"".join(self.added[part].to_bytes(4, "little") if k % 2 else b"".join(map(known, part)) for k, part in enumerate(parts)) for parts in split]

    def decode(self, ids: bytes) -> str:
        """The text of ids: token strings joined by spaces, unless the file names a decoder."""
        numbers = np.frombuffer(ids, "<u4").tolist()
        if self.library.decoder:
            return self.library.decode(numbers, skip_special_tokens=False)
        return " ".join(map(self.strings.__getitem__, numbers))


_codecs: dict[str, Codec] = {}


def codec(definition: str) -> Codec:
    """The codec of a tokenizer file's text, kept for later tasks of the same Python process."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = Codec(definition)
    return _codecs[key]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode_documents(documents: DataFrame, definition: str, digests: bool = False) -> DataFrame:
    """Encode the whole text of each row and decode the ids again.

    Returns doc_id, n_tokens, and ids (array of int) with decoded (string), or
    with ``digests`` their SHA-256 in hexadecimal: ids_sha256 over the ids as
    little-endian unsigned 32-bit integers, decoded_sha256 over UTF-8. A null
    text counts as empty. Rows are handled one by one: repeated rows and ids
    give repeated results, and other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(definition)
        for batch in batches:
            for part in text_slices(batch):
                coded = coder.encode([text or "" for text in part.column("text").to_pylist()])
                decoded = [coder.decode(ids) for ids in coded]
                counts = pa.array([len(ids) // 4 for ids in coded], pa.int64())
                if digests:
                    results = [pa.array([hashlib.sha256(ids).hexdigest() for ids in coded], pa.string()),
                               pa.array([hashlib.sha256(text.encode()).hexdigest() for text in decoded], pa.string())]
                else:
                    results = [pa.array([np.frombuffer(ids, "<i4") for ids in coded], pa.list_(pa.int32())), pa.array(decoded, pa.string())]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), counts, *results], names)

    names = ["doc_id", "n_tokens", *(["ids_sha256", "decoded_sha256"] if digests else ["ids", "decoded"])]
    kinds = ("string", "string") if digests else ("array<int>", "string")
    schema = f"doc_id bigint, n_tokens bigint, {names[2]} {kinds[0]}, {names[3]} {kinds[1]}"
    return tables.map_batches(documents.select("doc_id", "text"), run, schema)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token count, and digests of its ids and of the text they decode to."""
    return encode_documents(tables.read(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), digests=True)
