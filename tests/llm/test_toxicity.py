import os

import pytest

from airvault.llm import toxicity
from airvault.llm.toxicity import Lexicon


def test_folding_exceptions_and_length():
    lexicon = Lexicon({"idiot": 3.0, "trash": 2.0}, frozenset({"trash can", "trashy"}), (2.0, -4.0))
    assert lexicon.evidence("You IDIOTS") == lexicon.evidence("You 1d1оts") > 0  # digits and a Cyrillic letter
    assert lexicon.evidence("the trash can") == lexicon.evidence("a trashy film") == lexicon.evidence("vidiot") == lexicon.evidence("") == 0
    assert lexicon.evidence("what trash") > lexicon.evidence("what trash" + " and more" * 100) > 0
    assert lexicon.evidence("You ídiots") == lexicon.evidence("You ｉｄｉｏｔｓ") == lexicon.evidence("You i\u0301diots") == lexicon.evidence("You idiots")
    assert lexicon.evidence("what trash " + "and more " * 250) == lexicon.evidence("what\n\ntrash\t" + "and\r\nmore  " * 250)
    assert lexicon.evidence("the trash" + " " * 50 + "can") == 0
    assert lexicon.score("idiot") > 0.7 > 0.1 > lexicon.score("")


def test_labels_of_held_out_documents_are_predicted(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    scored = toxicity.scored_documents(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    toxic = scored.toxic == 1
    assert len(scored) > 500
    assert (scored.predicted[toxic] == 1).mean() > 0.9
    # Some texts of poor quality are labelled toxic without a toxic word in them.
    assert (scored.predicted[toxic & (scored.quality == 1)] == 1).mean() > 0.98
    assert (scored.predicted[~toxic] == 1).mean() < 0.01


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1), (2, None)]])
def test_few_labels_and_odd_rows(spark, labels):
    documents = spark.createDataFrame([(1, "a b", 1), (1, None, 2), (None, "", 3)], "doc_id bigint, text string, score int")
    lexicon = toxicity.learn_lexicon(documents, spark.createDataFrame(labels, "doc_id bigint, toxic int"))
    assert toxicity.score_documents(documents, lexicon).count() == 3
    assert toxicity.score_documents(documents.limit(0), lexicon).count() == 0
