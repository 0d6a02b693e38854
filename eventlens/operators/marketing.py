"""App-promotion statistics: actions per channel and behaviour in sliding windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.filters import drop_behavior
from eventlens.operators.windows import sliding_counts
from eventlens.sources.feeds import deliveries

HOUR_MS = 3_600_000
SECOND_MS = 1_000


def promotion_rows(marketing: DataFrame, drop: str = "UNINSTALL") -> DataFrame:
    """Marketing rows without ``drop`` (NULL kept), each delivery once, narrowed."""
    narrow = marketing.select("seq", "channel", "behavior", "epoch_ms")
    return drop_behavior(narrow, drop)


def channel_counts(
    marketing: DataFrame, size_ms: int = HOUR_MS, slide_ms: int = 5 * SECOND_MS, drop: str = "UNINSTALL"
) -> DataFrame:
    """Actions per channel, behaviour and sliding window: ``window_end, channel, behavior, cnt``."""
    rows = promotion_rows(marketing, drop)
    counts = sliding_counts(rows, ["channel", "behavior"], "epoch_ms", size_ms, slide_ms, unit_s=0.001)
    return counts.select("window_end", "channel", "behavior", "cnt")


def marketing_totals(
    marketing: DataFrame, size_ms: int = HOUR_MS, slide_ms: int = 5 * SECOND_MS, drop: str = "UNINSTALL"
) -> DataFrame:
    """All actions but ``drop`` per sliding window, labelled ``total``."""
    rows = promotion_rows(marketing, drop)
    counts = sliding_counts(rows, [], "epoch_ms", size_ms, slide_ms, unit_s=0.001)
    return counts.select(
        "window_end", F.lit("total").alias("channel"), F.lit("total").alias("behavior"), "cnt"
    )


def channel_conversion(marketing: DataFrame) -> DataFrame:
    """``day, channel, clicks, installs, installs_per_click``; the last is NULL on a day without clicks."""
    wanted = marketing.filter(F.col("behavior").isin("CLICK", "INSTALL")).select("seq", "channel", "behavior", "ts")
    counts = deliveries(wanted).groupBy(F.to_date("ts").alias("day"), "channel").agg(
        F.count_if(F.col("behavior") == "CLICK").alias("clicks"), F.count_if(F.col("behavior") == "INSTALL").alias("installs")
    )
    return counts.withColumn("installs_per_click", F.when(F.col("clicks") > 0, F.col("installs") / F.col("clicks")))
