"""Mixing documents to target weights by soft membership of domains.

A classifier fitted on a labelled table gives each document its probabilities
of belonging to each domain. Nonnegative rates, one for each document, are then
chosen so that the expected tokens of each domain meet their targets: a
least-squares problem solved by projected gradient steps. A step needs only
sums over all documents, of the size of the domains, and each rate follows from
its document's probabilities and the steps so far.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airvault import storage
from airvault.llm import tables
from airvault.llm.samples import fit_logistic, labelled_sample, softmax
from airvault.llm.words import split_words, text_slices

#: Labelled texts of each domain to fit the classifier on.
SAMPLE_ROWS = 3000
CELLS = 2**18
MOST_STEPS = 150
STEP_LENGTH = 1.8
#: Error of a domain's tokens, as a share of all, at which the steps end.
TOLERANCE = 5e-3

DOMAINS = ("clean", "poor", "toxic")
#: Shares of tokens that training is to see.
TARGETS = {"clean": 0.96, "poor": 0.02, "toxic": 0.02}


def domain_label() -> Column:
    """The number in DOMAINS of a row of the table of labels."""
    return F.when(F.col("toxic") == 1, 2).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 0).cast("int")


@dataclass
class DomainModel:
    """Probabilities of domains from the words typical of each and the shape of the text."""

    typical: np.ndarray  # (CELLS, domains): log ratio of a word's frequency in texts of the domain
    weights: np.ndarray
    mean: np.ndarray
    spread: np.ndarray

    def probabilities(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Domain probabilities and number of words of each text."""
        found, counts = features(texts, self.typical)
        return softmax(np.hstack([(found - self.mean) / self.spread, np.ones((len(found), 1))]) @ self.weights), counts


def _cells(texts: pa.Array):
    words = split_words(texts, lower=True)
    hashes = words.hashes()
    return words, hashes, (hashes % np.uint64(CELLS)).astype(np.int64)


def features(texts: pa.Array, typical: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text, the most and the mean typical word of each domain, and shares of odd characters and repeated words."""
    words, hashes, cells = _cells(texts)
    plain = split_words(texts)
    counts = words.counts
    n = np.maximum(1, counts)
    values = typical[cells]
    most = np.zeros((len(counts), typical.shape[1]))
    np.maximum.at(most, words.text, values)
    share = lambda marks, limits, size: np.diff(np.concatenate(([0], np.cumsum(marks)))[limits]) / np.maximum(1, size)
    size = np.diff(words.offsets)
    data = plain.data
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (words.text[1:] == words.text[:-1])
    means = [share(values[:, k], words.first, n) for k in range(typical.shape[1])]
    upper, sign = (data >= 65) & (data <= 90), (data > 32) & (data < 48) | (data == 124)
    return np.column_stack([most, *means, share(upper, words.offsets, size), share(sign, words.offsets, size), share(again, words.first, n)]), counts


def fit_domains(documents: DataFrame, labels: DataFrame, domains: int = len(DOMAINS), rows: int = SAMPLE_ROWS) -> DomainModel:
    """Fit on at most ``rows`` texts of each domain; ``labels`` has doc_id and label, the number of a domain."""
    sample = labelled_sample(documents, labels, F.col("label"), rows)
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words, _, cells = _cells(part.column("text"))
                pairs = np.unique(words.text * CELLS + cells)
                keys, texts = np.unique(part.column("label").to_numpy()[pairs // CELLS] * CELLS + pairs % CELLS, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(texts)], ["key", "texts"])

    counts = np.zeros(domains * CELLS)
    for key, texts in tables.map_batches(sample, count, "key bigint, texts bigint").groupBy("key").agg(F.sum("texts")).where("`sum(texts)` > 2").toLocalIterator():
        counts[key] = texts
    counts = counts.reshape(domains, CELLS).T
    sizes = np.zeros(domains)
    for label, size in sample.groupBy("label").count().collect():
        sizes[label] = size
    others = counts.sum(1, keepdims=True) - counts
    ratio = np.log((counts + 0.5) / np.maximum(1, sizes)) - np.log((others + 0.5) / np.maximum(1, sizes.sum() - sizes))
    typical = np.where(counts >= 0.01 * np.maximum(sizes, 300), np.clip(ratio, 0, 8), 0).astype(np.float32)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                found, _ = features(part.column("text"), typical)
                yield pa.RecordBatch.from_arrays([part.column("label"), pa.array(list(found), pa.list_(pa.float64()))], ["label", "features"])

    known = tables.map_batches(sample, describe, "label int, features array<double>").collect()  # the sample's rows
    inputs = np.array([row.features for row in known]).reshape(len(known), 2 * domains + 3)
    mean = inputs.mean(0) if len(known) else np.zeros(inputs.shape[1])
    spread = (inputs.std(0) if len(known) else 0 * mean) + 1e-6
    weights = fit_logistic((inputs - mean) / spread, np.array([row.label for row in known], int), domains)
    # The fit takes domains as equally common; how common they are is known from all labels.
    common = np.ones(domains)
    for label, size in labels.where("label is not null").groupBy("label").count().collect():
        common[label] += size
    weights[-1] += np.log(common / common.sum())
    return DomainModel(typical, weights, mean, spread)


def _memberships(documents: DataFrame, model: DomainModel) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                found, counts = model.probabilities(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(counts), pa.array(list(found), pa.list_(pa.float64()))], ["doc_id", "tokens", "domains"])

    return tables.map_batches(documents.select("doc_id", "text"), run, "doc_id bigint, tokens bigint, domains array<double>")


def _rates(domains: np.ndarray, steps: list[np.ndarray], most: float) -> np.ndarray:
    """Documents' rates after the steps: from 1, less their part of each step, never outside 0 to ``most``."""
    rate = np.ones(len(domains))
    for step in steps:
        rate = np.clip(rate - domains @ step, 0, most)
    return rate


def _members(batch: pa.RecordBatch, n: int) -> np.ndarray:
    return batch.column("domains").flatten().to_numpy().reshape(-1, n)


def _expected(known: DataFrame, steps: list[np.ndarray], most: float, n: int) -> np.ndarray:
    """Each domain's expected tokens after the steps."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n)
        for batch in batches:
            domains = _members(batch, n)
            total += (batch.column("tokens").to_numpy() * _rates(domains, steps, most)) @ domains
        yield pa.RecordBatch.from_arrays([pa.array(range(n)), pa.array(total)], ["domain", "tokens"])

    rows = tables.map_batches(known, run, "domain bigint, tokens double").groupBy("domain").agg(F.sum("tokens").alias("tokens")).collect()
    return np.array([row.tokens for row in sorted(rows)])


def document_rates(documents: DataFrame, model: DomainModel, targets: list[float], most: float = 1.0) -> DataFrame:
    """How often each document is to be seen: doc_id, tokens (words), domains (probabilities), rate (0 to ``most``).

    Expected tokens of each domain are to have the shares ``targets``. The total
    begins where the domain in the shortest supply would be used up at rate
    ``most``, and is lowered for as long as rates can't reach the shares. If none
    can, as when all documents are alike, a warning tells how near the rates come.
    Texts without words change nothing and keep the rate that their probabilities
    give. Repeated rows and ids count each; columns besides doc_id and text are ignored.
    """
    storage.checkpoint_base(documents.sparkSession)
    known = _memberships(documents, model).checkpoint()
    wanted = np.array(targets) / sum(targets)
    n = len(wanted)
    part = lambda k: F.col("tokens") * F.col("domains")[k]
    curvature = known.agg(*(F.sum(part(j) * F.col("domains")[k]) for j in range(n) for k in range(n))).first()
    if not curvature[0]:
        return known.withColumn("rate", F.lit(1.0))
    # Scaled by this matrix, a gradient step of a length below 2 never increases the squared error.
    scale = STEP_LENGTH * np.linalg.pinv(np.array(curvature, float).reshape(n, n), rcond=1e-9, hermitian=True)
    steps: list[np.ndarray] = []
    have = _expected(known, steps, most, n)
    total = (most * have[wanted > 0] / wanted[wanted > 0]).min()
    errors: list[float] = []
    while (error := np.abs(have - total * wanted).max() / total) > TOLERANCE:
        if len(steps) == MOST_STEPS:
            warnings.warn(f"domains get shares of {np.round(have / max(1, have.sum()), 4).tolist()} in place of {wanted.tolist()}")
            break
        errors.append(error)
        if len(errors) > 5 and error > 0.8 * errors[-6]:
            total, errors = 0.97 * total, []
        steps.append(scale @ (have - total * wanted))
        have = _expected(known, steps, most, n)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_rates(_members(batch, n), steps, most))], [*batch.schema.names, "rate"])

    return tables.map_batches(known, run, "doc_id bigint, tokens bigint, domains array<double>, rate double")


def domain_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read(spark, tables_dir, "labels").select("doc_id", domain_label().alias("label"))


def mix_documents(documents: DataFrame, labels: DataFrame, targets: dict[str, float] = TARGETS) -> DataFrame:
    """The documents, with all their columns, drawn by their rates; the draw depends on a row's id and text alone."""
    rows = documents.select(F.struct("*").alias("given"), F.xxhash64("doc_id", "text").alias("key"))
    rates = document_rates(rows.select(F.col("key").alias("doc_id"), "given.text"), fit_domains(documents, labels), [targets[x] for x in DOMAINS])
    draw = F.pmod(F.xxhash64(F.lit("mix"), "doc_id"), F.lit(10**6)) / 10**6
    dropped = rates.where(F.col("rate") <= draw).select(F.col("doc_id").alias("key")).distinct()
    return rows.join(dropped, "key", "left_anti").select("given.*")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's domain probabilities and rate in a mix of mostly clean text."""
    documents = tables.read(spark, tables_dir, "documents")
    model = fit_domains(documents, domain_labels(spark, tables_dir))
    rates = document_rates(documents, model, [TARGETS[x] for x in DOMAINS])
    return rates.select("doc_id", "tokens", *(F.col("domains")[k].alias(name) for k, name in enumerate(DOMAINS)), "rate")
