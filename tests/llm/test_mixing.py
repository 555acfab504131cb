import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from airvault.llm import mixing


def test_clean_text_stays_and_toxic_text_gets_its_share(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rates = mixing.mixed_documents(spark, folder).checkpoint()
    known = rates.join(mixing.domain_labels(spark, folder), "doc_id").groupBy("label").agg(F.mean("rate").alias("rate")).collect()
    rate = {row.label: row.rate for row in known}
    assert rate[0] > 0.97 and rate[1] < 0.3 and rate[2] < 0.3
    tokens = rates.agg(*(F.sum(F.col("tokens") * F.col("rate") * F.col(name)).alias(name) for name in mixing.DOMAINS)).first()
    assert all(abs(tokens[name] / sum(tokens) - share) < 0.01 for name, share in mixing.TARGETS.items())


@pytest.mark.parametrize("targets", [[0.96, 0.02, 0.02], [0.2, 0.2, 0.6], [0.4, 0.3, 0.3]])
def test_targets_are_met(spark, data_root, targets):
    folder = os.path.join(data_root, "sf0.01")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = mixing.fit_domains(documents, mixing.domain_labels(spark, folder))
    rates = mixing.document_rates(documents, model, targets)
    have = rates.agg(*(F.sum(F.col("tokens") * F.col("rate") * F.col("domains")[k]) for k in range(3)), F.min("rate"), F.max("rate")).first()
    assert all(abs(have[k] / sum(have[:3]) - share) < 0.01 for k, share in enumerate(targets))
    assert have[3] >= 0 and have[4] <= 1 and sum(have[:3]) > 0


def test_impossible_targets_are_reported(spark, monkeypatch):
    class Alike:
        def probabilities(self, texts):
            return np.full((len(texts), 2), 0.5), np.full(len(texts), 3)

    monkeypatch.setattr(mixing, "MOST_STEPS", 12)
    documents = spark.createDataFrame([(k, "a b c") for k in range(9)], "doc_id bigint, text string")
    with pytest.warns(UserWarning, match="in place of"):
        mixing.document_rates(documents, Alike(), [0.9, 0.1])


def test_columns_may_have_any_name(spark):
    documents = spark.createDataFrame([(1, "a b", 1, 2, 3), (2, "c d", 4, 5, 6)], "doc_id bigint, text string, key int, _row int, _id int")
    labels = spark.createDataFrame([], "doc_id bigint, label int")
    assert set(map(tuple, mixing.mix_documents(documents, labels).collect())) <= set(map(tuple, documents.collect()))


def test_odd_rows_without_labels(spark):
    documents = spark.createDataFrame([(1, None, 1.0), (1, "a b", 2.0), (None, "", 3.0)], "doc_id bigint, text string, rate double")
    labels = spark.createDataFrame([], "doc_id bigint, label int")
    assert mixing.mix_documents(documents.limit(0), labels).count() == 0
    assert mixing.mix_documents(documents, labels).columns == documents.columns


def test_rows_of_one_id_are_drawn_by_their_own_texts(spark, monkeypatch):
    rates = lambda documents, *_: documents.select("doc_id", F.when(F.col("text") == "good", 1.0).otherwise(0.0).alias("rate"))
    monkeypatch.setattr(mixing, "document_rates", rates)
    monkeypatch.setattr(mixing, "fit_domains", lambda *_: None)
    documents = spark.createDataFrame([(5, "good"), (5, "bad"), (None, "good"), (None, "bad")], "doc_id bigint, text string")
    assert {tuple(row) for row in mixing.mix_documents(documents, documents).collect()} == {(5, "good"), (None, "good")}
