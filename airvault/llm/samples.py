"""Bounded samples of labelled documents, to fit small models on."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airvault import storage


def labelled_sample(documents: DataFrame, labels: DataFrame, label: Column, rows: int) -> DataFrame:
    """Texts with their label: columns label and text, at most ``rows`` for each value.

    Rows are chosen by a hash of doc_id; null labels and texts are left out. The
    chosen ids are few enough to broadcast, so the documents aren't shuffled.
    """
    storage.checkpoint_base(documents.sparkSession)
    known = labels.select("doc_id", label.alias("label")).where("label is not null and doc_id is not null").dropDuplicates(["doc_id"])
    values = [row.label for row in known.select("label").distinct().collect()]
    chosen = None
    for value in sorted(values):
        some = known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
        chosen = some if chosen is None else chosen.union(some)
    if chosen is None:
        chosen = known
    return documents.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").select("label", "text").checkpoint()


def fit_logistic(features: np.ndarray, labels: np.ndarray, classes: int, penalty: float = 1e-3, steps: int = 300) -> np.ndarray:
    """Weights of a multinomial logistic regression, a column for each class and the bias as last row."""
    inputs = np.hstack([features, np.ones((len(features), 1))])
    wanted = np.eye(classes)[labels]
    balance = 1 / np.maximum(1, wanted.sum(0))[labels]
    balance = balance[:, None] / balance.sum()
    weights, speed = np.zeros((inputs.shape[1], classes)), np.zeros((inputs.shape[1], classes))
    rate = 1 / (0.5 * np.linalg.norm(np.sqrt(balance) * inputs, 2) ** 2 + penalty) if len(inputs) else 0
    for step in range(steps if len(inputs) else 0):  # accelerated gradient steps
        ahead = weights + step / (step + 3) * speed
        change = inputs.T @ (balance * (softmax(inputs @ ahead) - wanted)) + penalty * ahead
        speed = ahead - rate * change - weights
        weights = weights + speed
    return weights


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(1, keepdims=True, initial=-1e300))
    return powers / powers.sum(1, keepdims=True)
