"""The catch-up run over the small tables: reruns, stops and failures."""

import pyspark.sql.functions as F
import pytest

from airvault import jobs
from airvault.plans.catch_up import IncompleteRun, run_catch_up
from airvault.sources.archive import archive_scan
from tests.helpers import spark_rows


def run(spark, sf, work, payloads=None, layout="partitioned", raise_on_failure=False):
    i = jobs.Inputs(spark, sf)
    return run_catch_up(
        spark,
        registry_pages=i.table("registry_pages"),
        payloads=payloads if payloads is not None else i.table("history_payloads"),
        station_directory=i.table("station_directory"),
        listing_table=i.table("archive_listing"),
        store_root=f"{work}/store",
        work_dir=work + "/" + str(abs(hash((layout, raise_on_failure, payloads is None)))),
        layout=layout,
        raise_on_failure=raise_on_failure,
    )


def test_rerun_writes_nothing_and_inventory_grows(spark, sf0001, scratch):
    first = run(spark, sf0001, scratch)
    written = first.written_days.count()
    assert written > 0
    plan_days = spark.read.parquet(f"{scratch}/{abs(hash(('partitioned', False, True)))}/plan")
    assert first.inventory.count() == jobs.distinct_partitions(spark, sf0001).count() + written
    assert plan_days.join(jobs.distinct_partitions(spark, sf0001), ["station", "date"]).count() == 0
    second = run_catch_up(
        spark,
        registry_pages=jobs.Inputs(spark, sf0001).table("registry_pages"),
        payloads=jobs.Inputs(spark, sf0001).table("history_payloads"),
        station_directory=jobs.Inputs(spark, sf0001).table("station_directory"),
        listing_table=jobs.Inputs(spark, sf0001).table("archive_listing"),
        store_root=f"{scratch}/store",
        work_dir=f"{scratch}/again",
    )
    assert second.written_days.count() == 0
    assert second.unfinished.count() == first.unfinished.count()


@pytest.mark.parametrize("fraction", [0.0, 0.3, 0.7])
def test_resume_after_stop_equals_one_run(spark, sf0001, scratch, fraction):
    i = jobs.Inputs(spark, sf0001)
    payloads = i.table("history_payloads")
    cut = payloads.agg(F.percentile_approx("fetched_at", fraction).alias("t")).first().t
    run(spark, sf0001, f"{scratch}/r", payloads=payloads.filter(F.col("fetched_at") < F.lit(cut)), layout="named")
    second = run(spark, sf0001, f"{scratch}/r", layout="named")
    resumed = archive_scan(spark, second.archive_root)
    whole = jobs.incremental_archive(spark, sf0001)
    assert spark_rows(resumed) == spark_rows(whole)


def test_failed_requests_raise_after_writing(spark, sf001, scratch):
    with pytest.raises(IncompleteRun):
        run(spark, sf001, scratch, raise_on_failure=True)
    assert archive_scan(spark, f"{scratch}/store/air-quality").count() > 0
