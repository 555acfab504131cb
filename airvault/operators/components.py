"""Connected components of a large graph by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airvault import storage


def _pull(links: DataFrame, only_down: bool) -> DataFrame:
    """Link neighbours to the smallest node around each node: all larger ones, or with ``only_down`` the smaller ones and the node."""
    ways = links.select(F.col("node").alias("at"), F.col("other").alias("to"))
    if not only_down:
        ways = ways.union(links.select(F.col("other").alias("at"), F.col("node").alias("to")))
    least = ways.groupBy("at").agg(F.least(F.min("to"), F.col("at")).alias("least"))
    joined = ways.join(least, "at")
    pulled = joined.select(F.col("to").alias("node"), F.col("least").alias("other")).where("node > other") if only_down else joined.where("to > at").select(F.col("to").alias("node"), F.col("least").alias("other"))
    if only_down:
        pulled = pulled.union(least.select(F.col("at").alias("node"), F.col("least").alias("other")))
    return pulled.where("node > other").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: node, component.

    ``links`` has two columns of nodes, numbers or structs. The smallest nodes have no row of
    their own. Each round writes its links to the checkpoint folder; the number
    of rounds grows with the logarithm of the longest chain.
    """
    first, second = links.columns
    storage.checkpoint_base(links.sparkSession)
    links = links.select(F.greatest(first, second).alias("node"), F.least(first, second).alias("other")).where("node > other").distinct().checkpoint()
    digest = lambda frame: frame.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
    before = digest(links)
    while before[0]:
        links = _pull(_pull(links, False), True).checkpoint()
        after = digest(links)
        if after == before:
            break
        before = after
    return links.select("node", F.col("other").alias("component"))
