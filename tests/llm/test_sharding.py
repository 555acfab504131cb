import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from airvault.llm import sharding


def slow_walk(rows, nodes, shards):
    """Each row's shard, by walking round the ring: ``rows`` are (node, order, row), ``nodes`` are (node, shard) in ring order."""
    room = [len(rows) // shards + (s < len(rows) % shards) for s in range(shards)]
    arcs = {node: sorted((order, row) for at, order, row in rows if at == node) for node, _ in nodes}
    found = Counter()
    for node, shard in nodes:
        while arcs[node] and room[shard]:
            found[arcs[node].pop(0)[1], shard] += 1
            room[shard] -= 1
    for k, (node, _) in enumerate(nodes):
        for _, row in arcs[node]:
            shard = next(s for _, s in nodes[k:] + nodes[:k] if room[s])
            found[row, shard] += 1
            room[shard] -= 1
    return found


@pytest.mark.parametrize("shards", [1, 7])
def test_equals_walking_round_the_ring(spark, shards):
    """Made-up rows: many share an id or have none, so that their arc of the ring overflows."""
    given = [(k, f"text {k}") for k in range(300)] + [(5, f"again {k}") for k in range(90)] + [(None, f"no id {k % 40}") for k in range(120)] + [(8, None), (9, "é")]
    documents = spark.createDataFrame([(*row, "x") for row in given], "doc_id bigint, text string, shard string").repartition(3)
    ring = {r.place: (r.node, r.shard) for r in sharding.ring(spark, shards).collect()}
    hashes = {r.doc_id: r.hash for r in documents.select("doc_id", F.xxhash64("doc_id").alias("hash")).distinct().collect()}
    rows = []
    for doc_id, text in given:
        content = (text or "").encode()
        place = hashes[doc_id] % sharding.PLACES
        order = place, hashes[doc_id], doc_id is not None, doc_id or 0, zlib.crc32(content), len(content) + 16
        rows.append((ring[place][0], order, (doc_id, len(content) + 16, zlib.crc32(content))))
    found = sharding.shard_documents(documents, shards).collect()
    assert Counter(((r.doc_id, r["size"], r.text_crc32), r.shard) for r in found) == slow_walk(rows, sorted(set(ring.values())), shards)
    slots = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(held) == list(range(len(held))) for held in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1 and len(slots) == shards
    assert sharding.shard_documents(documents.limit(0), shards).count() == 0
