"""airvault: a Spark-native archive of air-quality sensor readings.

The library turns a registry of sensor deployments, landed history
responses and an object listing into a station-by-day Parquet archive, a
station manifest, and the explorer and analyst reads over that archive.
Every operator is a DataFrame -> DataFrame function; I/O sits at the edges
(``sources``, ``sinks``) and whole runs live in ``plans`` and ``streaming``.
"""

__all__ = ["schema"]
