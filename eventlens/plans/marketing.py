"""Jobs over the app-promotion feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators import filters, marketing
from eventlens.session import new_run_dir, use_utc
from eventlens.sources.feeds import MARKETING, deliveries, load_feed
from eventlens.sources.sinks import write_table


def _marketing(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return load_feed(spark, base_dir, MARKETING)


def drop_behavior(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marketing rows without uninstalls (NULL behaviour kept), with millisecond ``ts``."""
    return filters.drop_behavior(_marketing(spark, base_dir), "UNINSTALL")


def event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Epoch milliseconds of each delivery as a timestamp."""
    return deliveries(_marketing(spark, base_dir).select("seq", "epoch_ms", "ts"))


def channel_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actions per channel and behaviour per sliding hour (5 s slide), written as a table."""
    counts = marketing.channel_counts(_marketing(spark, base_dir))
    return write_table(counts, new_run_dir(spark, "channel_counts"))


def marketing_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """All actions but uninstalls per sliding hour (5 s slide)."""
    return marketing.marketing_totals(_marketing(spark, base_dir))


def channel_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks, installs and installs per click of each channel and day."""
    return marketing.channel_conversion(_marketing(spark, base_dir))
