import numpy as np
import pytest

from airvault.llm.marks import Marks, grouped, identity


@pytest.mark.parametrize("doc_id", [None, 7, -7])
def test_rows_of_one_id_spread_over_groups(spark, doc_id):
    documents = spark.createDataFrame([(doc_id, f"text {k}") for k in range(300)], "doc_id bigint, text string")
    keyed, groups = grouped(documents, ["doc_id", "text"])
    rows = keyed.toArrow().combine_chunks().to_batches()[0]
    group = rows.column("_group").to_numpy()
    assert np.bincount(group).max() < 30
    doc, row = identity(rows)
    for k in range(0, 300, 50):
        one = Marks(doc[k:k + 1], row[k:k + 1], np.zeros(1, np.int64), np.ones(1, np.uint8))
        assert one.by_group(groups).column("_group").to_pylist() == [group[k]]
