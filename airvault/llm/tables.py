"""Reading the document tables, and running Arrow functions over them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from airvault.session import ship_library
from airvault.sources.tables import table_path


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def map_batches(rows: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``mapInArrow`` with this library importable on the executors."""
    ship_library(rows.sparkSession)
    return rows.mapInArrow(function, schema)
