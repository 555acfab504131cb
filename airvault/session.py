"""Session settings the archive relies on."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings for writing the archive: microsecond timestamps in Parquet and
# no speculative task copies, since writes have side effects.
ARCHIVE_WRITE_CONF = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.speculation": "false",
    "spark.ui.enabled": "false",
}


@contextmanager
def conf_scope(spark: SparkSession, settings: dict):
    """Set runtime SQL settings for a block and restore the previous values."""
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def build_session(master: str = "local[*]", app_name: str = "airvault", extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings, for scripts and local runs."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


_SHIPPED: dict[str, str] = {}


def ship_package(spark: SparkSession, package) -> None:
    """Make a Python package importable by the executors' Python workers.

    The package folder is zipped once per driver process and added with
    ``addPyFile``, as with ``--py-files`` on spark-submit. Jobs call this
    before running Python code on the executors.
    """
    import os
    import tempfile
    import zipfile

    folder = os.path.dirname(os.path.abspath(package.__file__))
    name = package.__name__
    key = f"{id(spark.sparkContext)}:{name}"
    if key in _SHIPPED:
        return
    out = os.path.join(tempfile.mkdtemp(prefix="airvault-code-"), f"{name.replace('.', '_')}.zip")
    parent = os.path.dirname(folder)
    with zipfile.ZipFile(out, "w") as z:
        for root, _, files in os.walk(folder):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(root, f)
                    z.write(full, os.path.relpath(full, parent))
    spark.sparkContext.addPyFile(out)
    _SHIPPED[key] = out


def ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors."""
    import airvault

    ship_package(spark, airvault)
