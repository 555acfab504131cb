"""How the tokens of two tokenizers fit together on the same text.

Both token sequences of a text spell the same bytes. A pointer into each moves
on, the one whose token ends first, and where both end together the text is
cut into a group. All texts of a slice do so in lockstep: one array holds every
pointer, each step moves all of them, and finished texts leave the array. Long
texts enter as several lanes, begun at places where both tokenizers surely
begin a token, so that one long text doesn't keep the others' arrays waiting.

Of two tokens that end together one's text is the end of the other's. So the
pairs that can be linked are few, whatever the corpus, and follow from the two
vocabularies alone. Their counts over the corpus are therefore small enough to
broadcast.
"""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from airvault import storage
from airvault.llm import tables
from airvault.llm.bpe import tokenizer_file
from airvault.llm.pieces import CachedEncoder, PieceEncoder
from airvault.llm.words import Words, text_buffer, text_slices

#: Places where a lane could begin, for each that does.
_LANE = 64


def tokenizer_model(name: str, folder: str | None = None) -> bytes:
    """A binary tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class SpacedEncoder(CachedEncoder):
    """A sentencepiece tokenizer for texts that begin with the space it would add.

    Its tokens have spaces only in front, so those of a text are those of its
    parts, each from a space to the next one that follows another sign.
    """

    def __init__(self, model: bytes):
        super().__init__()
        self.library = SentencePieceProcessor(model_proto=model)
        tokens = range(self.library.get_piece_size())
        text = [self.library.id_to_piece(k) for k in tokens]
        if any("\u2581" in x.lstrip("\u2581") for x in text):
            raise ValueError("the tokenizer has tokens with a space inside")
        silent = lambda k: self.library.is_control(k) or self.library.is_unknown(k)
        self.spelling = [b"" if silent(k) else bytes([int(x[1:-1], 16)]) if self.library.is_byte(k) else x.replace("\u2581", " ").encode() for k, x in zip(tokens, text)]
        self.space = [self.library.piece_to_id("\u2581")]

    def split(self, texts: pa.Array) -> Words:
        data, offsets = text_buffer(texts)
        start = data == 0x20
        start[1:] &= data[:-1] != 0x20
        start[offsets[:-1][np.diff(offsets) > 0]] = True
        start = np.flatnonzero(start)
        first = np.searchsorted(start, offsets)
        return Words(data, offsets, start, np.append(start[1:], len(data))[:len(start)], np.repeat(np.arange(len(offsets) - 1), np.diff(first)), first)

    def library_ids(self, texts: list[str]) -> list[list[int]]:
        coded = self.library.encode([text[1:] for text in texts], num_threads=1)
        return [self.space if text == " " else ids for text, ids in zip(texts, coded)]


def byte_level_spelling(vocabulary: dict[str, int]) -> list[bytes]:
    """The bytes of each token: a printable sign stands for its own byte, the other bytes in order are U+0100 and on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in shown]
    byte = {chr(x): x for x in shown} | {chr(0x100 + k): x for k, x in enumerate(hidden)}
    spelling = [b""] * (max(vocabulary.values()) + 1)
    for token, number in vocabulary.items():
        spelling[number] = bytes(byte[x] for x in token)
    return spelling


def linkable_pairs(first: list[bytes], second: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a first and a second token of which one's text ends the other's, in order."""
    numbers: tuple[dict, dict] = defaultdict(list), defaultdict(list)
    for held, spelling in zip(numbers, (first, second)):
        for number, text in enumerate(spelling):
            held[text].append(number)
    ends = lambda text, least: (text[k:] for k in range(least, len(text)))
    pairs = [(a, b) for a, text in enumerate(first) for end in ends(text, 0) for b in numbers[1].get(end, ())]
    pairs += [(a, b) for b, text in enumerate(second) for end in ends(text, 1) for a in numbers[0].get(end, ())]
    return tuple(np.array(sorted(pairs), np.int64).reshape(-1, 2).T)


def lockstep_cuts(first: np.ndarray, second: np.ndarray, begin: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which first and which second tokens end where one of the other kind does.

    Given are the ends of all tokens, and the number of the first and the second
    token with which each lane begins. Lanes follow each other.
    """
    cut, other_cut = np.zeros(len(first), bool), np.zeros(len(second), bool)
    state = np.stack((begin, other, np.append(begin[1:], len(first))[:len(begin)]))
    while state.shape[1]:
        end, other_end = first[state[0]], second[state[1]]
        both = end == other_end
        cut[state[0, both]] = other_cut[state[1, both]] = True
        state[0] += end <= other_end
        state[1] += end >= other_end
        going = state[0] < state[2]
        if not going.all():
            state = state[:, going]
    return cut, other_cut


def _written(size: int, inner: str, last: str) -> np.ndarray:
    """Each id in decimal with what follows it, inside a group and at its end."""
    return np.array([[f"{number}{sign}" for number in range(size)] for sign in (inner, last)], "S8")


class Aligner:
    """Aligns a byte-level tokenizer (first) with a sentencepiece one (second)."""

    def __init__(self, definition: str, model: bytes):
        self.first, self.second = PieceEncoder(definition, plain=True), SpacedEncoder(model)
        special = {token.content for token in self.first.library.get_added_tokens_decoder().values()}
        vocabulary = {token: number for token, number in self.first.library.get_vocab().items() if token not in special}
        self.first.spelling = byte_level_spelling(vocabulary)
        self.sizes = [np.fromiter(map(len, x.spelling), np.int64, len(x.spelling)) for x in (self.first, self.second)]
        self.written = _written(len(self.sizes[0]), ",", "|"), _written(len(self.sizes[1]), ",", ";")
        #: Both tokens of each pair that can be linked.
        self.pairs = linkable_pairs(self.first.spelling, self.second.spelling)
        self.keys = self.pairs[0] * len(self.sizes[1]) + self.pairs[1]

    def _encoded(self, texts: pa.Array) -> list[tuple[Words, np.ndarray, np.ndarray, np.ndarray]]:
        """For both: the pieces of the texts, the first token of each piece (and the end), the ids, and where each text's begin."""
        found, exact = [], np.ones(len(texts), bool)
        for coder in (self.first, self.second):
            pieces = coder.split(texts)
            number = coder.numbers(pieces, pieces.hashes())
            exact[pieces.text[~coder.exact[number]]] = False
            size = coder.limits[number + 1] - coder.limits[number]
            found.append((pieces, np.concatenate(([0], np.cumsum(size))), *coder.gathered(pieces, number)))
        return found if exact.all() else self._encoded(pc.if_else(pa.array(exact), texts, ""))

    def align(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[bytes], np.ndarray, np.ndarray]:
        """For each text: its numbers of tokens, and its groups as text. For all: the linked pairs, and where each text's begin."""
        spaced = pc.if_else(pc.equal(pc.fill_null(texts, ""), ""), "", pc.binary_join_element_wise(" ", pc.fill_null(texts, ""), ""))
        (pieces, token, ids, begin), (other, other_token, other_ids, other_begin) = self._encoded(spaced)
        ends, other_ends = np.cumsum(self.sizes[0][ids]), np.cumsum(self.sizes[1][other_ids])
        shared = np.flatnonzero(np.isin(other.start, pieces.start, assume_unique=True))
        lane = shared[(np.arange(len(shared)) % _LANE == 0) | np.isin(shared, other.first)]
        cut, other_cut = lockstep_cuts(ends, other_ends, token[np.searchsorted(pieces.start, other.start[lane])], other_token[lane])

        last, other_last = np.flatnonzero(cut), np.flatnonzero(other_cut)
        links = np.searchsorted(self.keys, ids[last].astype(np.int64) * len(self.sizes[1]) + other_ids[other_last])
        # Groups in a row, each with its first tokens before its second ones.
        group, other_group = np.cumsum(cut) - cut, np.cumsum(other_cut) - other_cut
        at = np.arange(len(ids)) + np.concatenate(([0], other_last + 1))[group]
        other_at = np.arange(len(other_ids)) + last[other_group] + 1
        written = np.empty(len(ids) + len(other_ids), "S8")
        written[at], written[other_at] = self.written[0][cut.astype(int), ids], self.written[1][other_cut.astype(int), other_ids]
        signs = written.view(np.uint8)
        size = np.add.reduce(signs.reshape(-1, 8) > 0, 1) if len(written) else np.zeros(0, np.int64)
        limits = np.concatenate(([0], np.cumsum(size)))[begin + other_begin].tolist()
        content = signs[signs > 0].tobytes()
        groups = [content[a:max(a, b - 1)] for a, b in zip(limits, limits[1:])]
        return np.diff(begin), np.diff(other_begin), groups, links, np.searchsorted(last, begin)


_aligners: dict[str, Aligner] = {}


def aligner(definition: str, model: bytes) -> Aligner:
    """The aligner of two tokenizer files, kept for later tasks of the same Python process."""
    key = hashlib.sha256(definition.encode() + model).hexdigest()
    if key not in _aligners:
        _aligners.clear()
        _aligners[key] = Aligner(definition, model)
    return _aligners[key]


def align_documents(documents: DataFrame, definition: str, model: bytes, digests: bool = False) -> DataFrame:
    """Encode each whole text, with a space before it, by both tokenizers and align the tokens.

    Returns doc_id, n_a, n_b (tokens), groups and links. ``groups`` lists the ids
    between cuts, as in ``12,7|3;9|4,5``: first before second tokenizer; with
    ``digests`` it is groups_sha256, the SHA-256 of that in hexadecimal. ``links``
    has, packed as 32-bit integers, the number of each pair of tokens that end
    together (``Aligner.pairs``). Texts that are null or empty, or that a tokenizer
    doesn't spell byte by byte, have no tokens, and empty groups, unhashed. Rows are
    handled one by one: repeated rows and ids give repeated results, and other
    columns are ignored.
    """
    names = ["doc_id", "n_a", "n_b", "groups_sha256" if digests else "groups", "links"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(definition, model)
        for batch in batches:
            for part in text_slices(batch):
                n_a, n_b, groups, links, begin = both.align(part.column("text"))
                if digests:
                    groups = [hashlib.sha256(group).hexdigest() if group else "" for group in groups]
                packed = pa.array([links[a:b].astype("<i4").tobytes() for a, b in zip(begin, begin[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(n_a), pa.array(n_b), pa.array(groups, pa.string() if digests else pa.binary()).cast(pa.string()), packed], names)

    return tables.map_batches(documents.select("doc_id", "text"), run, f"doc_id bigint, n_a bigint, n_b bigint, {names[3]} string, links binary")


def _links(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The pair numbers of all rows, and where each row's begin."""
    packed = batch.column("links").to_pylist()
    return np.frombuffer(b"".join(packed), "<i4"), np.cumsum([0, *map(len, packed)]) // 4


def pair_counts(aligned: DataFrame, pairs: int) -> np.ndarray:
    """How many links of all documents hold each pair, by its number. Tasks add up their own first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(pairs, np.int64)
        for batch in batches:
            total += np.bincount(_links(batch)[0], minlength=pairs)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(total[held])], ["pair", "n"])

    found = tables.map_batches(aligned.select("links"), run, "pair int, n bigint").groupBy("pair").sum("n").toArrow()
    counts = np.zeros(pairs, np.int64)
    counts[found.column(0).to_numpy()] = found.column(1).to_numpy()
    return counts


def count_links(aligned: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Tell how usual the links of each document are.

    In place of ``links`` come n_groups, n_links, n_best and count_sum. A pair's
    count is the number of links of all documents that hold it. ``n_best`` are the
    links whose count is the highest of all pairs with their second token, and
    ``count_sum`` adds up the counts of the links. ``aligned`` is read twice, so
    give it stored.
    """
    both = aligner(definition, model)
    counts = pair_counts(aligned, len(both.keys))
    highest = np.zeros(len(both.sizes[1]), np.int64)
    np.maximum.at(highest, both.pairs[1], counts)
    shared = aligned.sparkSession.sparkContext.broadcast((counts, counts == highest[both.pairs[1]]))
    kept = [name for name in aligned.columns if name != "links"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, best = shared.value
        for batch in batches:
            links, begin = _links(batch)
            added = lambda values: pa.array(np.diff(np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[begin]))
            n = pa.array(np.diff(begin))
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), n, n, added(best[links]), added(counts[links])], [*kept, "n_groups", "n_links", "n_best", "count_sum"])

    schema = ", ".join(f"`{name}` {aligned.schema[name].dataType.simpleString()}" for name in kept)
    return tables.map_batches(aligned, run, f"{schema}, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint")


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens in a byte-level and a sentencepiece vocabulary, and how they link."""
    definition, model = tokenizer_file("byte_bpe_50k.json"), tokenizer_model("piece_bpe_32k.model")
    path = storage.shared_work_dir(spark, "aligned")
    align_documents(tables.read(spark, tables_dir, "documents"), definition, model, digests=True).write.parquet(path)
    linked = count_links(spark.read.parquet(path), definition, model)
    return linked.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
