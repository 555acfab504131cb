"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Each shard has many nodes on a ring. A row belongs to the next node clockwise
from the hash of its id; when that node's shard is full, it goes on clockwise
to the next shard with room. Shard sizes may differ by one row at most, so the
room of all shards together is exactly the number of rows.

Only counts of rows by ring arc decide what overflows, and their number is
fixed by the ring. Rows are ranked inside their arc, and the overflow of an
arc is its last rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airvault.llm import tables

NODES_PER_SHARD = 100
#: Places on the ring. A node takes one, so there must be many more than nodes.
PLACES = 2**16


def ring(spark: SparkSession, shards: int, nodes: int = NODES_PER_SHARD) -> DataFrame:
    """The node that each place of the ring belongs to: place, node (its own place) and shard.

    Where nodes of two shards fall on one place, the lower shard has it.
    """
    taken = (spark.range(shards * nodes)
             .select((F.col("id") % shards).cast("int").alias("shard"), F.pmod(F.xxhash64(F.col("id") % shards, F.floor(F.col("id") / shards)), F.lit(PLACES)).alias("place"))
             .groupBy("place").agg(F.min("shard").alias("shard")))
    places = spark.range(PLACES).withColumnRenamed("id", "place").join(taken, "place", "left")
    node = F.when(F.col("shard").isNotNull(), F.struct(F.col("place").alias("node"), "shard"))
    onward = Window.orderBy(F.desc("place")).rowsBetween(Window.unboundedPreceding, 0)
    owner = F.coalesce(F.last(node, ignorenulls=True).over(onward), F.min(node).over(Window.partitionBy()))
    return places.select("place", owner.alias("owner")).select("place", "owner.node", "owner.shard")


def _stretches(arcs: DataFrame, shards: int) -> DataFrame:
    """Which ranks of each arc go to which shard: node, shard, first, last and begin (the slot of the first).

    ``arcs`` has node, shard and n, the rows of the arc before each node. A shard
    keeps its own rows up to its room, in ring order; then the overflow of each
    arc, in ring order, fills the shards it meets clockwise.
    """
    everything = Window.partitionBy()
    own = Window.partitionBy("shard").orderBy("node").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("n").over(everything)
    room = F.floor(total / shards) + F.when(F.col("shard") < total % shards, 1).otherwise(0)
    kept = F.least(F.col("n"), F.greatest(F.lit(0), F.col("room") - F.coalesce(F.sum("n").over(own), F.lit(0))))
    kept_arcs = arcs.withColumn("room", room).withColumn("kept", kept)
    # One row with the whole ring: its size is the number of nodes, whatever the data.
    whole = kept_arcs.agg(F.sort_array(F.collect_list(F.struct("node", "shard", "n", "kept", "room"))).alias("arcs"))
    prepared = whole.selectExpr(
        "arcs",
        f"""transform(sequence(0, {shards - 1}), s -> aggregate(filter(arcs, a -> a.shard = s), named_struct('kept', 0L, 'room', 0L),
            (t, a) -> named_struct('kept', t.kept + a.kept, 'room', cast(a.room as bigint)), t -> t.room - t.kept)) as spare""",
        "transform(arcs, a -> a.shard) as around",
    )
    # The aggregate keeps the optimiser from computing these columns anew for each step below.
    filled = prepared.agg(*(F.first(name).alias(name) for name in prepared.columns)).selectExpr(
        "arcs",
        """aggregate(
            filter(transform(arcs, (a, i) -> named_struct('node', a.node, 'at', i, 'kept', a.kept, 'rest', a.n - a.kept)), a -> a.rest > 0),
            named_struct('spare', spare, 'moves', cast(array() as array<struct<node: bigint, shard: int, first: bigint, n: bigint>>)),
            (t, a) -> aggregate(
                array_distinct(concat(slice(around, a.at + 1, size(around)), slice(around, 1, a.at))),
                named_struct('spare', t.spare, 'moves', t.moves, 'first', a.kept, 'rest', a.rest),
                (u, s) -> if(u.rest = 0 or u.spare[s] = 0, u, named_struct(
                    'spare', transform(u.spare, (v, i) -> if(i = s, v - least(v, u.rest), v)),
                    'moves', concat(u.moves, array(named_struct('node', a.node, 'shard', s, 'first', u.first, 'n', least(u.spare[s], u.rest)))),
                    'first', u.first + least(u.spare[s], u.rest),
                    'rest', u.rest - least(u.spare[s], u.rest))),
                u -> named_struct('spare', u.spare, 'moves', u.moves)),
            t -> t.moves) as moves""",
    )
    stays = "transform(filter(arcs, a -> a.kept > 0), a -> named_struct('node', a.node, 'shard', a.shard, 'first', 0L, 'n', a.kept))"
    stretches = filled.selectExpr(f"inline(concat({stays}, moves))")
    earlier = Window.partitionBy("shard").orderBy("node", "first").rowsBetween(Window.unboundedPreceding, -1)
    return stretches.select("node", F.col("shard").alias("target"), "first", (F.col("first") + F.col("n")).alias("end"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("begin"))


def shard_documents(documents: DataFrame, shards: int) -> DataFrame:
    """Deal rows to ``shards`` shards whose counts differ by one at most.

    Returns doc_id, size (UTF-8 bytes of the text, plus 16), text_crc32, law
    ("rows"), shard, slot (0, 1, ... inside the shard) and grown_shard (null: it
    is defined only where the id alone decides). Null texts count as empty; null
    and repeated ids are dealt out like others; other columns are ignored.
    """
    if not 0 < shards * NODES_PER_SHARD <= PLACES // 4:
        raise ValueError(f"shards must be from 1 to {PLACES // 4 // NODES_PER_SHARD}")
    places = F.broadcast(ring(documents.sparkSession, shards))  # PLACES rows
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = (documents.select("doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64("doc_id").alias("hash"))
            .withColumn("place", F.pmod("hash", F.lit(PLACES))).join(places, "place"))
    arcs = rows.groupBy("node", "shard").agg(F.count("*").alias("n"))
    nodes = places.select("node", "shard").distinct().join(arcs.drop("shard"), "node", "left").fillna(0, ["n"])
    rank = F.row_number().over(Window.partitionBy("node").orderBy("place", "hash", "doc_id", "text_crc32", "size")) - 1
    ranked = rows.drop("shard").withColumn("rank", rank)
    stretches = F.broadcast(_stretches(nodes, shards)).alias("s")  # a few rows for each node
    inside = (ranked.node == F.col("s.node")) & (F.col("rank") >= F.col("s.first")) & (F.col("rank") < F.col("s.end"))
    return ranked.join(stretches, inside).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("s.target").alias("shard"),
        (F.col("s.begin") + F.col("rank") - F.col("s.first")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in forty shards."""
    return shard_documents(tables.read(spark, tables_dir, "documents"), 40)
