"""Listing a folder's data files by the executors.

Spark's own file sources keep every file's status on the driver. Here one task
lists the folders right below the root, a folder for each station in an archive,
and the others list those. The driver sees neither, however many files there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airvault.session import ship_library
from airvault.storage import local_path

_FILES = "path string, size bigint, last_modified timestamp"


def opened(path: str):
    """The file system of a path or URI, and the path inside it."""
    import pyarrow.fs as pafs

    if "://" in path and not path.startswith("file:"):
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), "/" + local_path(path).lstrip("/")


def _lister(root: str, suffix: str, deep: bool):
    """Lists what lies right in each given folder, or with ``deep`` all files below it, given files themselves."""

    def visible(path: str) -> bool:
        return not any(part[:1] in ("_", ".") for part in path.split("/"))

    def run(batches):
        import pyarrow as pa
        from pyarrow.fs import FileSelector, FileType

        fs, base = opened(root)
        base = base.rstrip("/")
        for batch in batches:
            for path in batch.column("path").to_pylist():
                found = fs.get_file_info(f"{base}/{path}".rstrip("/"))
                if found.type == FileType.Directory:
                    found = fs.get_file_info(FileSelector(found.path, allow_not_found=True, recursive=deep))
                else:
                    found = [found] if found.type == FileType.File else []
                rows = [(file.path[len(base) + 1:], file) for file in found]
                rows = [(name, file) for name, file in rows if visible(name) and (file.type == FileType.File and name.endswith(suffix) or file.type == FileType.Directory and not deep)]
                yield pa.RecordBatch.from_arrays([
                    pa.array([f"{root}/{name}" if deep else name for name, _ in rows], pa.string()),
                    pa.array([file.size for _, file in rows], pa.int64()),
                    pa.array([file.mtime for _, file in rows], pa.timestamp("us", tz="UTC")),
                ], ["path", "size", "last_modified"])

    return run


def list_files(spark: SparkSession, root: str, suffix: str = ".parquet") -> DataFrame:
    """Path, size and time of each file below ``root`` whose name ends so; names led by '_' or '.' are passed over.

    The folder is listed whenever the result is computed, not before.
    """
    ship_library(spark)
    root = root.rstrip("/")
    top = spark.range(1, numPartitions=1).selectExpr("'' AS path").mapInArrow(_lister(root, suffix, False), _FILES)
    dealt = top.select("path").repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    return dealt.mapInArrow(_lister(root, suffix, True), _FILES)
