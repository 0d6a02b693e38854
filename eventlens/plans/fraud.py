"""Jobs over the ad-click feed: the daily click cap and what it feeds."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eventlens.functions.time import HOUR, MINUTE, window_end_label as label
from eventlens.operators import fraud, windows
from eventlens.session import new_run_dir, use_utc
from eventlens.sources.feeds import AD_CLICKS, deliveries, load_feed
from eventlens.sources.sinks import write_table


def _clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return load_feed(spark, base_dir, AD_CLICKS)


def cap_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks passing the cap of 100 per user, ad and UTC+8 day."""
    return fraud.cap_clicks(_clicks(spark, base_dir))


def blacklist_warnings(spark: SparkSession, base_dir: str) -> DataFrame:
    """One warning per user, ad and UTC+8 day over the cap."""
    return fraud.blacklist_warnings(_clicks(spark, base_dir))


def province_click_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Capped clicks per province per sliding hour; warnings go to a side table.

    Clicks are numbered once, and both outputs read the written numbers.
    """
    clicks = _clicks(spark, base_dir)
    run = new_run_dir(spark, "province_click_counts")
    numbered = write_table(fraud.numbered_clicks(clicks), os.path.join(run, "numbered_clicks"))
    write_table(fraud.blacklist_warnings(clicks, numbered=numbered), os.path.join(run, "blacklist_warnings"))
    return write_table(fraud.province_click_counts(clicks, numbered=numbered), os.path.join(run, "province_counts"))


def click_cap_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC+8 day: clicks received, passed, dropped, pairs warned, users."""
    return fraud.click_cap_summary(_clicks(spark, base_dir))


def local_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each click's UTC+8 day and when that day starts."""
    return fraud.local_days(_clicks(spark, base_dir))


def sliding_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each click in each of its twelve sliding hours (5 minute slide)."""
    rows = deliveries(_clicks(spark, base_dir).select("seq", "epoch_s"))
    return windows.assign_sliding(rows, "epoch_s", HOUR, 5 * MINUTE).select(
        "seq", "window_start", "window_end"
    )


def window_end_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly click windows with their end as text in UTC and UTC+8."""
    rows = deliveries(_clicks(spark, base_dir).select("seq", "epoch_s"))
    counts = windows.tumbling_counts(rows, [], "epoch_s", HOUR, out="clicks")
    return counts.select(
        "window_end",
        label("window_end").alias("label"),
        label("window_end", 8 * HOUR).alias("label_local"),
        "clicks",
    )
