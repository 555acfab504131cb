"""Global ranking without funnelling a table through one task.

``row_number()`` over an unpartitioned window moves every row into a single
partition. Here rows are range-partitioned on the order key, ranked inside
each range, and shifted by the row counts of the ranges before them. Only
one count per range is combined, which is bounded by the partition count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def global_position(df: DataFrame, order_cols, name: str = "position", num_ranges: int | None = None) -> DataFrame:
    """Add a 1-based position in ascending order of ``order_cols`` (unique keys)."""
    order_cols = list(order_cols)
    spark = df.sparkSession
    n = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_cols).withColumn("_range", F.spark_partition_id())
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order_cols)))
    sizes = local.groupBy("_range").agg(F.max("_local").alias("_n"))
    offsets = sizes.select(
        "_range",
        (F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), on="_range", how="inner")
        .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("int"))
        .drop("_range", "_local", "_offset")
    )


def bucketed_rank(
    df: DataFrame,
    partition_cols,
    bucket: "F.Column",
    order_cols,
    name: str,
    ties_share: bool = True,
) -> DataFrame:
    """Rank rows inside each partition key without holding a whole key in one task.

    ``bucket`` must be non-decreasing in the order (for instance the UTC day
    of a time that leads the order). Rows are ranked inside each
    (key, bucket), then shifted by the number of rows of the key's earlier
    buckets. A hot key is thereby spread over as many tasks as it has
    buckets. ``ties_share`` gives ``rank`` (ties share a rank); otherwise
    ``row_number``.
    """
    partition_cols = list(partition_cols)
    b = df.withColumn("_bucket", bucket)
    fn = F.rank() if ties_share else F.row_number()
    local = b.withColumn("_local", fn.over(Window.partitionBy(*partition_cols, "_bucket").orderBy(*order_cols)))
    sizes = b.groupBy(*partition_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*partition_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*partition_cols, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    keys = partition_cols + ["_bucket"]
    return (
        local.join(offsets, on=keys, how="inner")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_bucket", "_local", "_offset")
    )
