"""Toxicity by a weighted lexicon, matched with an Aho-Corasick automaton.

Texts are folded first: lower case, plain forms of styled letters, letters of
other scripts that look Latin, and digits or signs written for letters. They are
also read without accents, since these tell words apart in some languages but
hide them in others; the reading with more weight counts. The lexicon holds beginnings of words,
so that inflected forms match, each weighted by how much likelier it is in a
toxic text. Phrases that begin with an entry but stand in harmless texts are
exceptions. A text's weight is set against its number of words.

Lexicon, exceptions and the scale of the score are learned from labelled texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import exp, log, log1p
from unicodedata import normalize

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airvault.llm import tables
from airvault.llm.samples import fit_logistic, labelled_sample
from airvault.llm.words import text_slices

#: Labelled texts of each class to learn from.
SAMPLE_ROWS = 4000
#: Letters of a lexicon entry.
SHORTEST, LONGEST = 4, 12
#: Share of the toxic texts that an entry must be in, and how much likelier it must be there.
LEAST_SHARE, LEAST_RATIO = 0.02, 20
TOXIC_FROM = 0.7

# Cyrillic and Greek letters and the Latin ones they look like, then digits and signs written for letters.
FOLDED = str.maketrans(
    "абсԁеһіјкӏмопԛрѕтԝухѵαενικορτυχγ" + "013457@$",
    "abcdehijklmonqpstwyxvaevikoptuxy" + "oieastas",
)
_WORD = regex.compile(r"[\p{L}\p{M}]+")
_ACCENTS = regex.compile("[\u0300-\u036f]+")


def fold(text: str) -> str:
    """The text as the lexicon has it. Full-width and other styled letters become plain ones."""
    return (text if text.isascii() else normalize("NFKC", text)).lower().translate(FOLDED)


def without_accents(text: str) -> str:
    return text if text.isascii() else normalize("NFC", _ACCENTS.sub("", normalize("NFD", text)))


@dataclass
class Lexicon:
    """Weights of word beginnings, phrases that don't count, and the scale (slope, offset) of the score."""

    weights: dict[str, float]
    exceptions: frozenset[str] = frozenset()
    scale: tuple[float, float] = (1.0, 0.0)
    _automaton: ahocorasick.Automaton | None = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_automaton": None}

    def hits(self, text: str) -> Iterator[tuple[str, str]]:
        """Entries that words of a folded text begin with, each with the phrase there: its word and the next."""
        if not self.weights:
            return
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for entry in self.weights:
                self._automaton.add_word(entry, entry)
            self._automaton.make_automaton()
        for last, entry in self._automaton.iter(text):
            start = last + 1 - len(entry)
            if start == 0 or not text[start - 1].isalpha():
                word = _WORD.match(text, start)
                following = _WORD.search(text, word.end())
                yield entry, f"{word[0]} {following[0]}" if following else word[0]

    def evidence(self, text: str) -> float:
        """The weight of a text's hits for its length, on a logarithmic scale."""
        folded = fold(text)
        total = max(
            sum(self.weights[entry] for entry, phrase in self.hits(reading) if phrase not in self.exceptions and phrase.split(" ")[0] not in self.exceptions)
            for reading in {folded, without_accents(folded)}
        )
        return log1p(1000 * total / (20 + len(folded.split()))) if total else 0.0

    def score(self, text: str) -> float:
        slope, offset = self.scale
        return 1 / (1 + exp(-max(-500.0, min(500.0, slope * self.evidence(text) + offset))))


def _count(sample: DataFrame, terms_of) -> DataFrame:
    """How many toxic and harmless texts have each term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                counts: tuple[Counter, Counter] = Counter(), Counter()
                for label, text in zip(part.column("label").to_pylist(), part.column("text").to_pylist()):
                    counts[label].update(terms_of(fold(text)))
                terms = list(counts[0] | counts[1])
                yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *(pa.array([count[x] for x in terms], pa.int64()) for count in counts)], ["term", "harmless", "toxic"])

    return tables.map_batches(sample, run, "term string, harmless bigint, toxic bigint").groupBy("term").agg(F.sum("harmless").alias("harmless"), F.sum("toxic").alias("toxic"))


def _beginnings(text: str) -> set[str]:
    return {word[:size] for word in set(_WORD.findall(text)) for size in range(SHORTEST, min(LONGEST, len(word)) + 1)}


def learn_lexicon(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Lexicon:
    """Learn from at most ``rows`` toxic and ``rows`` harmless texts; ``labels`` has doc_id and toxic (0 or 1)."""
    sample = labelled_sample(documents, labels, F.when(F.col("toxic").isin(0, 1), F.col("toxic").cast("int")), rows)
    sizes = {row.label: row["count"] for row in sample.groupBy("label").count().collect()}
    harmless, toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not harmless or not toxic:
        return Lexicon({}, scale=(0.0, -5.0 if harmless >= toxic else 5.0))
    ratio = (F.col("toxic") / toxic) / ((F.col("harmless") + 0.5) / harmless)
    found = _count(sample, _beginnings).where((F.col("toxic") >= max(2, LEAST_SHARE * toxic)) & (ratio >= LEAST_RATIO))
    counts = {row.term: (row.toxic, row.harmless) for row in found.collect()}  # at most a few for each word of a toxic text
    # Of beginnings that are in nearly the same texts, the longest says most.
    longer = Counter()
    for term, (count, _) in counts.items():
        longer[term[:-1]] = max(longer[term[:-1]], count)
    entries = {term for term, (count, _) in counts.items() if longer[term] < 0.95 * count}
    entries = {term for term in entries if not any(term[:size] in entries for size in range(SHORTEST, len(term)))}
    weights = {term: log(counts[term][0] / toxic * harmless / (counts[term][1] + 0.5)) for term in sorted(entries)}
    plain = Lexicon(weights)
    phrases = _count(sample, lambda text: {x for _, phrase in plain.hits(text) for x in (phrase, phrase.split(" ")[0])})
    excepted = phrases.where((F.col("harmless") >= 2) & (F.col("harmless") / harmless > F.col("toxic") / toxic)).select("term").collect()
    lexicon = Lexicon(weights, frozenset(row.term for row in excepted))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array([lexicon.evidence(text) for text in batch.column("text").to_pylist()], pa.float64())], ["label", "evidence"])

    known = np.array(tables.map_batches(sample, weigh, "label int, evidence double").collect(), float)  # the sample's rows
    fitted = fit_logistic(known[:, 1:], known[:, 0].astype(int), 2)
    slope, offset = (fitted[:, 1] - fitted[:, 0]).tolist()
    return Lexicon(weights, lexicon.exceptions, (slope, offset))


def score_documents(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Score each row's whole text: doc_id, score (0 to 1) and predicted (1 from 0.7).

    Null texts count as empty. Repeated rows are scored one by one, and columns
    besides doc_id and text are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                scores = np.array([lexicon.score(text or "") for text in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores), pa.array((scores >= TOXIC_FROM).astype(np.int32))], ["doc_id", "score", "predicted"])

    return tables.map_batches(documents.select("doc_id", "text"), run, "doc_id bigint, score double, predicted int")


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity. A third of the ids is held out: their labels teach nothing."""
    documents, labels = (tables.read(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    scored = score_documents(documents, learn_lexicon(documents, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
