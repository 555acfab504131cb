"""Near-duplicate vectors: all pairs above a cosine, found by traversing two cover trees together.

A cover tree has nested levels: every node covers its vectors within a radius,
and the radius halves from level to level. Two nodes whose centres are farther
apart than both radii and the threshold hold no pair, and two that are close
enough hold only pairs, so neither is looked at further.

Across the cluster, the top level is a few vectors that all others are assigned
to. Cells that the radii can't keep apart meet in a task, which builds their
trees. Equal vectors are one with a count. A task gives link counts and spanning
links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airvault import storage
from airvault.llm import tables
from airvault.operators.components import components

COSINE = 0.93
#: Vectors of a label that share a task; cells of the top level beyond this are split.
BLOCK_VECTORS = 2000
#: Cells at the top level at most.
MOST_CELLS = 64
_LEAF = 16
#: Distances are compared with this margin, and cosines decide what lies inside it.
_MARGIN = 1e-7


@dataclass
class Node:
    centre: int
    radius: float
    members: np.ndarray
    children: list[Node] = field(default_factory=list)


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def _apart(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * x @ y.T))


def cover_tree(x: np.ndarray, members: np.ndarray, centre: int | None = None, reach: float = 2.0) -> Node:
    """The tree over rows ``members`` of the unit vectors x; ``reach`` bounds the root's radius."""
    centre = int(members[0]) if centre is None else centre
    node = Node(centre, float(_apart(x[members], x[centre:centre + 1]).max()), members)
    while reach / 2 >= node.radius and reach > _MARGIN:
        reach /= 2
    if len(members) <= _LEAF or reach <= _MARGIN:
        return node
    rest, at = members, centre
    while len(rest):
        near = _apart(x[rest], x[at:at + 1])[:, 0] <= reach / 2
        near |= rest == at
        node.children.append(cover_tree(x, rest[near], at, reach / 2))
        rest = rest[~near]
        at = int(rest[0]) if len(rest) else at
    return node


def link_nodes(x: np.ndarray, copies: np.ndarray, one: Node, other: Node, cosine: float) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Links between the vectors of two trees, or inside one: for each vector how many, and pairs that connect all linked ones."""
    counts, pairs = np.zeros(len(x), np.int64), []
    most = np.sqrt(2 - 2 * cosine)
    waiting = [(one, other)]
    while waiting:
        a, b = waiting.pop()
        if a is b and 2 * a.radius <= most - _MARGIN:
            counts[a.members] += copies[a.members].sum() - copies[a.members]
            pairs.append((a.members, np.full(len(a.members), a.centre)))
        elif not a.children and not b.children:
            linked = x[a.members] @ x[b.members].T >= cosine
            if a is b:
                np.fill_diagonal(linked, False)
            i, j = np.nonzero(linked)
            counts[a.members] += linked @ copies[b.members]
            if a is not b:
                counts[b.members] += copies[a.members] @ linked
            pairs.append((a.members[i], b.members[j]))
        else:
            left, right = a.children or [a], b.children or [b]
            apart = _apart(x[[n.centre for n in left]], x[[n.centre for n in right]])
            radii = np.array([n.radius for n in left])[:, None] + np.array([n.radius for n in right])
            near = apart <= radii + most + _MARGIN
            if a is b:
                near = np.triu(near)
            for i, j in zip(*np.nonzero(near)):
                p, q = left[i], right[j]
                if p is not q and apart[i, j] + radii[i, j] <= most - _MARGIN:
                    counts[p.members] += copies[q.members].sum()
                    counts[q.members] += copies[p.members].sum()
                    both = np.concatenate((p.members, q.members))
                    pairs.append((both, np.full(len(both), p.centre)))
                else:
                    waiting.append((p, q))
    return counts, pairs


def _spanning(pairs: list[tuple[np.ndarray, np.ndarray]], n: int) -> np.ndarray:
    """For each vector the first one that the pairs connect it with."""
    root = np.arange(n)
    if pairs:
        i, j = (np.concatenate(x) for x in zip(*pairs))
        while True:
            least = np.minimum(root[i], root[j])
            before = root.copy()
            np.minimum.at(root, root[i], least)
            np.minimum.at(root, root[j], least)
            root = root[root]
            if (root == before).all():
                break
    return root


def _cells(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Assign each vector to the nearest pivot; those of another length share cell -1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("embedding").to_pylist()
            cell, apart = np.full(len(rows), -1), np.full(len(rows), 4.0)
            fit = [k for k, row in enumerate(rows) if len(row) == pivots.shape[1]]
            if fit:
                gaps = _apart(unit(np.array([rows[k] for k in fit])), pivots)
                cell[fit], apart[fit] = gaps.argmin(1), gaps.min(1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int32()), pa.array(apart)], [*batch.schema.names, "cell", "apart"])

    return tables.map_batches(vectors, run, "label string, id bigint, copies bigint, embedding array<double>, cell int, apart double")


def _linked(vectors: DataFrame, cosine: float) -> DataFrame:
    """For each distinct vector and task: id, links (rows it is linked with there) and other (one it is connected with)."""
    largest = vectors.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    chosen = vectors.orderBy(F.xxhash64("id"), "id").limit(max(1, min(MOST_CELLS, -(-largest // BLOCK_VECTORS)))).select("embedding").collect()
    width = len(chosen[0].embedding) if chosen else 1
    pivots = unit(np.array([row.embedding for row in chosen if len(row.embedding) == width], float)) if chosen else np.ones((1, 1))
    assigned = _cells(vectors, pivots).checkpoint()
    gaps = _apart(pivots, pivots)
    gap = F.array(*(F.array(*(F.lit(float(x)) for x in row)) for row in gaps))
    cells = assigned.groupBy("label", "cell").agg(F.max("apart").alias("radius"), F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks"))
    one, other = (cells.select("label", *(F.col(name).alias(name + side) for name in ("cell", "radius", "blocks"))) for side in "12")
    between = F.when((F.col("cell1") < 0) | (F.col("cell2") < 0), 0.0).otherwise(F.get(F.get(gap, F.greatest(F.col("cell1"), F.lit(0))), F.greatest(F.col("cell2"), F.lit(0))))
    # At most MOST_CELLS cells of a label are compared with each other.
    meetings = (one.join(other, "label").where((F.col("cell1") <= F.col("cell2")) & (between <= F.col("radius1") + F.col("radius2") + float(np.sqrt(2 - 2 * cosine)) + _MARGIN))
                .withColumn("block1", F.explode(F.sequence(F.lit(0), F.col("blocks1") - 1))).withColumn("block2", F.explode(F.sequence(F.lit(0), F.col("blocks2") - 1)))
                .where("cell1 < cell2 or block1 <= block2"))
    meeting = ["label", "cell1", "block1", "cell2", "block2"]
    first = meetings.select(*meeting, F.col("cell1").alias("cell"), F.col("block1").alias("block"), F.lit(1).alias("side"))
    second = meetings.where("cell1 < cell2 or block1 < block2").select(*meeting, F.col("cell2").alias("cell"), F.col("block2").alias("block"), F.lit(2).alias("side"))
    blocks = assigned.join(cells.select("label", "cell", "blocks"), ["label", "cell"]).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    tasks = first.union(second).join(blocks, ["label", "cell", "block"]).select(*meeting, "side", "id", "copies", "embedding")

    def link(table: pa.Table) -> pa.Table:
        rows, side = table.column("embedding").to_pylist(), table.column("side").to_numpy()
        ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
        found: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(3)]
        length = np.fromiter(map(len, rows), np.int64, len(rows))
        for size in np.unique(length):
            same = np.flatnonzero(length == size)
            x = unit(np.array([rows[k] for k in same], float))
            trees = [cover_tree(x, members) for members in (np.flatnonzero(side[same] == 1), np.flatnonzero(side[same] == 2)) if len(members)]
            if len(trees) < len(np.unique(side)):
                continue
            counts, pairs = link_nodes(x, copies[same], trees[0], trees[-1], cosine)
            linked = np.flatnonzero(counts)
            for part, values in zip(found, (ids[same][linked], counts[linked], ids[same][_spanning(pairs, len(x))[linked]])):
                part.append(values)
        return pa.table(dict(zip(("id", "links", "other"), map(np.concatenate, found))))

    return tasks.groupBy(*meeting).applyInArrow(link, "id bigint, links bigint, other bigint")


def group_near_vectors(embeddings: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``cosine``.

    Returns, for each row, vec_id, n_links (other rows linked directly),
    component_id (smallest vec_id that links reach) and kept (whether that is its
    own). Null, empty and zero vectors, those with a null or non-finite component,
    and rows without a label link with nothing. Vectors of different lengths are
    never linked. Repeated rows count as copies; other columns are ignored.
    """
    storage.checkpoint_base(embeddings.sparkSession)
    vector = F.col("embedding").cast("array<double>")
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = (embeddings.select("vec_id", F.col("label").cast("string").alias("label"), vector.alias("embedding"))
            .withColumn("usable", F.coalesce(sound & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False)))
            .withColumn("hash1", F.when(F.col("usable"), F.xxhash64("embedding"))).withColumn("hash2", F.when(F.col("usable"), F.hash("embedding"))))
    key = ["label", "hash1", "hash2"]
    distinct = rows.where("usable").groupBy(*key).agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.any_value("embedding").alias("embedding")).checkpoint()
    found = _linked(distinct.select("label", "id", "copies", "embedding"), cosine).checkpoint()
    named = components(found.select("id", "other")).withColumnRenamed("node", "id")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = distinct.select(*key, "id", "copies").join(links, "id", "left").join(named, "id", "left").select(
        *key, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "vec_id")
    return rows.select("vec_id", *key).join(known, key, "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))


def near_vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's links and near-duplicate group."""
    return group_near_vectors(tables.read(spark, tables_dir, "embeddings"))
