"""The nightly run: all standing reports, computed from the raw feeds and published together.

A run writes its tables into a folder of its own, and the overview of them last. Readers take the
newest run whose overview has committed. So they see the tables of one finished run, and a run that
fails or is stopped changes nothing for them.
"""

from __future__ import annotations

import os
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.plans import fraud, logins, marketing, orders, traffic, weblog
from eventlens.session import use_utc, work_dir
from eventlens.sources.sinks import folder_names, is_committed, write_table

#: Each report with the column that its total sums up, if it has one.
REPORTS = {
    "hot_items": (traffic.hot_items, "cnt"),
    "hot_pages": (weblog.hot_pages, "cnt"),
    "page_views_hourly": (traffic.page_views_hourly, "pv"),
    "unique_visitors_hourly": (traffic.unique_visitors_hourly, "uv"),
    "bitmap_unique_visitors": (traffic.bitmap_unique_visitors, "uv"),
    "channel_counts": (marketing.channel_counts, "cnt"),
    "marketing_totals": (marketing.marketing_totals, "cnt"),
    "province_click_counts": (fraud.province_click_counts, "cnt"),
    "login_fail_pairs": (logins.login_fail_pairs, None),
    "consecutive_login_failures": (logins.consecutive_login_failures, None),
    "order_payment_status": (orders.order_payment_status, None),
    "reconcile_payments": (orders.reconcile_payments, None),
    "interval_join_payments": (orders.interval_join_payments, None),
}
OVERVIEW = "overview"
#: Reports computed at the same time, so that the last tasks of one don't leave the cluster idle.
AT_ONCE = 4


def publish_reports(spark: SparkSession, base_dir: str, folder: str, reports: dict = REPORTS) -> str:
    """Compute every report and publish them as the newest run below ``folder``; returns the run's folder."""
    use_utc(spark)
    run = os.path.join(folder, f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")

    def compute(name: str) -> DataFrame:
        job, total = reports[name]
        table = write_table(job(spark, base_dir), os.path.join(run, name))
        total = F.coalesce(F.sum(total), F.lit(0)) if total else F.lit(None)
        return table.agg(F.count("*").alias("rows"), total.cast("long").alias("total")).select(F.lit(name).alias("report"), "rows", "total")

    with ThreadPoolExecutor(AT_ONCE) as pool:
        lines = list(pool.map(inheritable_thread_target(spark)(compute), reports))
    write_table(reduce(DataFrame.unionByName, lines).coalesce(1), os.path.join(run, OVERVIEW))
    return run


def published_run(spark: SparkSession, folder: str) -> str | None:
    """The folder of the newest finished run; read all tables of one reader from it."""
    runs = (os.path.join(folder, name) for name in reversed(folder_names(spark, folder)))
    return next((run for run in runs if is_committed(spark, os.path.join(run, OVERVIEW))), None)


def nightly_reports(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Publish the reports and return the overview: ``report, rows, total`` of each table.

    ``folder`` defaults to ``nightly_reports`` in the shared work folder.
    """
    run = publish_reports(spark, base_dir, folder or work_dir(spark, "nightly_reports"))
    return spark.read.parquet(os.path.join(run, OVERVIEW))
