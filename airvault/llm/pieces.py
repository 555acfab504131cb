"""Pre-tokens: the pieces that a byte-level tokenizer encodes one by one.

Such a tokenizer splits a text into runs of letters, of digits, of other signs
and of white space, each with one space before it if there is one; endings like
"'s" stand alone. Merging never crosses pieces, so the ids of a text are those
of its pieces in a row. Most pieces repeat, so each is encoded once and found
again by a hash. A batch of texts is split and looked up as numpy arrays.
"""

from __future__ import annotations

import hashlib
import os
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from airvault.llm.words import Words, text_buffer

#: An encoder forgets its pieces beyond this number.
CACHED_PIECES = 1_000_000
_OTHER, _LETTER, _NUMBER, _WHITE, _UNKNOWN = range(5)
_ENDINGS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")


@cache
def _kinds() -> np.ndarray:
    """The kind of each character: letter, number, white space, other, or unknown to this Python's Unicode tables."""
    of = {"L": _LETTER, "N": _NUMBER, "Z": _WHITE}
    names = map(unicodedata.category, map(chr, range(0x110000)))
    kinds = np.fromiter((_UNKNOWN if name == "Cn" else of.get(name[0], _OTHER) for name in names), np.uint8, 0x110000)
    kinds[[*range(0x09, 0x0E), 0x85]] = _WHITE
    return kinds


def split_pieces(texts: pa.Array, special: list[str] = ()) -> Words:
    """The pieces of each text. A text with a string of ``special``, or with unknown characters, is one piece."""
    data, offsets = text_buffer(texts)
    content = data.tobytes()
    codes = np.frombuffer(content.decode().encode("utf-32-le"), np.uint32)
    n = len(codes)
    byte = np.flatnonzero((data & 0xC0) != 0x80)  # where each character begins
    edge = np.zeros(n + 4, bool)
    edge[np.searchsorted(byte, offsets)] = True
    edge[n:] = True
    kind = np.append(_kinds()[codes], np.full(4, _WHITE, np.uint8))
    codes = np.append(codes, np.zeros(4, np.uint32))

    start = edge.copy()
    start[1:] |= kind[1:] != kind[:-1]
    last_white = np.flatnonzero((kind[:-1] == _WHITE) & (kind[1:] != _WHITE) & ~edge[1:])
    start[last_white] = True
    start[last_white[codes[last_white] == 0x20] + 1] = False
    quote = np.flatnonzero(start[:n] & (codes[:n] == ord("'")))
    for ending in _ENDINGS:
        at = quote
        for k, sign in enumerate(ending[1:], 1):
            at = at[(codes[at + k] == ord(sign)) & ~edge[at + k]]
        start[at + 1] = False
        start[at + len(ending)] = True

    odd = byte[np.flatnonzero(kind[:n] == _UNKNOWN)].tolist()
    for text in special:
        at = content.find(text.encode())
        while at >= 0:
            odd.append(at)
            at = content.find(text.encode(), at + 1)
    begin = byte[start[:n]]
    if odd:
        whole = np.zeros(len(offsets), bool)
        whole[np.searchsorted(offsets, odd, "right") - 1] = True
        owner = np.searchsorted(offsets, begin, "right") - 1
        begin = begin[~whole[owner] | (begin == offsets[owner])]
    first = np.searchsorted(begin, offsets)
    return Words(data, offsets, begin, np.append(begin[1:], len(data))[:len(begin)], np.repeat(np.arange(len(offsets) - 1), np.diff(first)), first)


class HashTable:
    """Numbers from 0 up by 64-bit keys, in arrays that are searched and filled for many keys at once."""

    def __init__(self, room: int = 2**16):
        size = 1 << (2 * room).bit_length()
        self.room, self.used = room, 0
        self.keys, self.values = np.zeros(size, np.uint64), np.full(size, -1, np.int32)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys & np.uint64(len(self.keys) - 1)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, -1 for those not held."""
        slot = self._slots(keys)
        found = np.where(self.keys[slot] == keys, self.values[slot], -1)
        left = np.flatnonzero((found < 0) & (self.values[slot] >= 0))
        while len(left):  # another key has the slot: look at the next one
            at = slot[left] = (slot[left] + 1) & (len(self.keys) - 1)
            found[left] = np.where(self.keys[at] == keys[left], self.values[at], -1)
            left = left[(found[left] < 0) & (self.values[at] >= 0)]
        return found

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Hold keys that are new and distinct."""
        if self.used + len(keys) > self.room:
            held = self.values >= 0
            keys, values = np.append(self.keys[held], keys), np.append(self.values[held], values)
            self.__init__(2 * len(keys))
        slot, left = self._slots(keys), np.arange(len(keys))
        while len(left):
            free = left[self.values[slot[left]] < 0]
            self.keys[slot[free]], self.values[slot[free]] = keys[free], values[free]
            left = left[self.keys[slot[left]] != keys[left]]
            slot[left] = (slot[left] + 1) & (len(self.keys) - 1)
        self.used += len(keys)


class CachedEncoder:
    """A tokenizer behind a cache of pieces: parts of texts whose ids don't depend on what stands around them.

    Piece number k has the ids from ``limits[k]`` to ``limits[k + 1]``. Given the
    ``spelling`` of each token, ``exact`` tells whether they spell the piece.
    """

    spelling: list[bytes] | None = None

    def __init__(self):
        self._forget()

    def split(self, texts: pa.Array) -> Words:
        raise NotImplementedError

    def library_ids(self, texts: list[str]) -> list[list[int]]:
        raise NotImplementedError

    def _forget(self) -> None:
        self.known = HashTable()
        self.ids, self.limits, self.exact = np.zeros(0, "<u4"), np.zeros(1, np.int64), np.zeros(0, bool)

    def numbers(self, pieces: Words, hashes: np.ndarray, which: np.ndarray | slice = slice(None)) -> np.ndarray:
        """The number of each piece, or of the chosen ones; new ones are encoded. Valid until the next call."""
        if self.known.used > CACHED_PIECES:
            self._forget()
        hashes = hashes[which]
        found = self.known.find(hashes)
        missed = np.flatnonzero(found < 0)
        if len(missed):
            new, first = np.unique(hashes[missed], return_index=True)
            start, end = pieces.start[which][missed[first]].tolist(), pieces.end[which][missed[first]].tolist()
            spelled = [pieces.data[a:b].tobytes() for a, b in zip(start, end)]
            coded = self.library_ids([text.decode() for text in spelled])
            self.known.add(new, np.arange(self.known.used, self.known.used + len(new), dtype=np.int32))
            self.ids = np.concatenate((self.ids, *(np.array(ids, "<u4") for ids in coded)))
            self.limits = np.concatenate((self.limits, self.limits[-1] + np.cumsum(np.fromiter(map(len, coded), np.int64, len(coded)))))
            if self.spelling:
                exact = [b"".join(map(self.spelling.__getitem__, ids)) == text for ids, text in zip(coded, spelled)]
                self.exact = np.append(self.exact, np.array(exact, bool))
            found[missed] = self.known.find(hashes[missed])
        return found

    def gathered(self, pieces: Words, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of numbered pieces in a row, and where those of each text begin (and the last ones end)."""
        size = self.limits[number + 1] - self.limits[number]
        ends = np.concatenate(([0], np.cumsum(size)))
        return self.ids[np.repeat(self.limits[number] - ends[:-1], size) + np.arange(ends[-1])], ends[pieces.first]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where those of each text begin (and the last ones end)."""
        pieces = self.split(texts)
        return self.gathered(pieces, self.numbers(pieces, pieces.hashes()))


class PieceEncoder(CachedEncoder):
    """A byte-level tokenizer of the tokenizers library; with ``plain``, strings of added tokens are ordinary text."""

    def __init__(self, definition: str, plain: bool = False):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a process for each core already
        self.library = Tokenizer.from_str(definition)
        self.library.encode_special_tokens = plain
        self.special = [] if plain else [token.content for token in self.library.get_added_tokens_decoder().values()]

    def split(self, texts: pa.Array) -> Words:
        return split_pieces(texts, self.special)

    def library_ids(self, texts: list[str]) -> list[list[int]]:
        return [coded.ids for coded in self.library.encode_batch_fast(texts, add_special_tokens=False)]


_encoders: dict[str, PieceEncoder] = {}


def encoder(definition: str) -> PieceEncoder:
    """The encoder of a tokenizer file's text, kept for later tasks of the same Python process."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = PieceEncoder(definition)
    return _encoders[key]
