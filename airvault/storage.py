"""File-system helpers on the driver: metadata calls only, never file contents.

They go through Hadoop's FileSystem API of the running session, so the same
code works for local folders, HDFS and object stores.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, p = _fs(spark, src)
    q = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(dst)
    return bool(fs.rename(p, q))


def replace_file(spark: SparkSession, src: str, dst: str) -> None:
    """Move a file over another in one step; raises if it can't, and the old file stays."""
    jvm = spark.sparkContext._jvm
    source, target = (jvm.org.apache.hadoop.fs.Path(x) for x in (src, dst))
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = target.getFileSystem(conf).makeQualified(target)
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf).rename(target.getFileSystem(conf).makeQualified(source), target, options)


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a path this run created (a staging folder), recursively."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def checkpoint_base(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    On a cluster ``spark.checkpoint.dir`` names shared storage that every
    executor can reach. A local session without that setting gets a new
    temporary folder, which is then set as its checkpoint folder.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")
        base = tempfile.mkdtemp(prefix="airvault-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def shared_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run, under the session's checkpoint folder,
    so jobs that cut lineage or stage files use shared storage."""
    return f"{checkpoint_base(spark)}/airvault-{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, stored in a fresh folder and read back.

    It is stored plainly, without compression or dictionaries, so the planner
    knows its true size and broadcasts it only below the session's threshold.
    """
    path = shared_work_dir(df.sparkSession, name)
    df.write.option("compression", "none").option("parquet.enable.dictionary", "false").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_path(path: str) -> str:
    """A 'file:' URI as a plain local path; other paths unchanged."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def ensure_dir(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


__all__ = ["path_exists", "replace_file", "rename", "list_names", "delete_own", "checkpoint_base", "shared_work_dir", "written", "local_path", "ensure_dir"]


def listing_conf(path: str) -> dict:
    """Listing settings for a folder: on a local file system the driver lists
    it directly (each call is cheap); elsewhere Spark's distributed listing
    is kept."""
    local = path.startswith("file:") or "://" not in path
    return {"spark.sql.sources.parallelPartitionDiscovery.threshold": "1000000"} if local else {}
