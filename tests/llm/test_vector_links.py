import numpy as np

from airvault.llm import vector_links
from airvault.llm.vector_links import group_near_vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int, component_id string"


def slow_groups(rows):
    def sound(row):
        return row[2] is not None and row[1] and all(x is not None and np.isfinite(x) for x in row[1]) and any(row[1])

    x = [np.array(row[1], np.float32).astype(float) if sound(row) else None for row in rows]
    n = len(rows)
    linked = [[i != j and x[i] is not None and x[j] is not None and len(x[i]) == len(x[j]) and rows[i][2] == rows[j][2]
               and x[i] @ x[j] / np.sqrt((x[i] @ x[i]) * (x[j] @ x[j])) >= 0.93 for j in range(n)] for i in range(n)]
    results = []
    for i in range(n):
        reached, waiting = {i}, [i]
        while waiting:
            k = waiting.pop()
            new = {j for j in range(n) if linked[k][j]} - reached
            reached |= new
            waiting += new
        least = min(rows[j][0] for j in reached)
        results.append((rows[i][0], sum(linked[i]), least, least == rows[i][0]))
    return sorted(results)


def test_links_equal_plain_comparison(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "BLOCK_VECTORS", 40)
    rng = np.random.default_rng(4)
    rows = []
    for spread in (0.02, 0.05, 0.1, 0.15, 0.3, 2):
        centre = rng.normal(size=12)
        rows += [(centre + spread * rng.normal(size=12)).tolist() for _ in range(45)]
    rows += [rows[3]] * 30 + [[3 * v for v in rows[5]]]
    rows = [(k, row, int(rng.integers(2)), "x") for k, row in enumerate(rows)]
    odd = [None, [], [0.0] * 12, [None] * 12, [float("nan")] + [1.0] * 11, [float("inf")] * 12, [1.0, 2.0], [2.0, 4.0]]
    rows += [(1000 + k, row, 1, None) for k, row in enumerate(odd)] + [(2000, rows[3][1], None, None)]
    order = rng.permutation(len(rows))
    rows = [(int(5000 - row[0]), *row[1:]) for row in (rows[k] for k in order)]
    found = group_near_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert sorted(map(tuple, found.collect())) == slow_groups(rows)


def test_no_vectors(spark):
    assert group_near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
