"""Listing a folder by tasks, against walking through it."""

import os
from pathlib import Path

from airvault.sources.files import list_files
from airvault.sources.listing import live_inventory


def test_lists_what_a_walk_finds(spark, scratch):
    names = ["top.parquet", "station=a b/date=2024-01-01/a b_2024-01-01.parquet", "station=a b/date=2024-01-02/x.parquet", "station=a%3Ab/date=2024-01-03/y.parquet",
             "station=c/note.txt", "station=c/.x.parquet", "_temporary/0/z.parquet", "station=d/_delta/z.parquet", ".hidden/z.parquet"]
    for k, name in enumerate(names):
        file = Path(scratch, "air-quality", name)
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text("x" * k)
    os.mkdir(f"{scratch}/air-quality/station=empty")
    for root in (f"{scratch}/air-quality/", f"file://{scratch}/air-quality"):
        found = list_files(spark, root).collect()
        assert {(r.path.removeprefix(root.rstrip("/") + "/"), r.size) for r in found} == {(name, k) for k, name in enumerate(names[:4])}
    assert {(r.station, str(r.date)) for r in live_inventory(spark, scratch).collect()} == {("a b", "2024-01-01"), ("a b", "2024-01-02"), ("a:b", "2024-01-03")}
    assert list_files(spark, f"{scratch}/nowhere").isEmpty()
