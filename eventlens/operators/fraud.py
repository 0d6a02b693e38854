"""Click fraud: a daily cap per user and ad, warnings, and province counts.

The cap numbers each (user, ad, local day)'s clicks in ``(ts, seq)`` order and
passes the first ``cap``. A click's number is found in two levels, so no task
sorts a whole hot key-day: clicks are counted per one-minute slice, a running
sum over those slice counts (at most 1,440 per key and day) gives the clicks
before each slice, and only rows of slices that can still hold numbers up to
``cap + 1`` are numbered, within their slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import HOUR, MINUTE, local_day, local_day_start
from eventlens.operators.windows import sliding_counts
from eventlens.sources.feeds import deliveries

CAP = 100
DAY_OFFSET_S = 8 * HOUR
SLICE_S = MINUTE
WARNING_TEXT = "click over%dtimes."

CLICK_COLUMNS = ("seq", "user_id", "ad_id", "province", "city", "epoch_s", "ts")


def click_rows(clicks: DataFrame, offset_s: int = DAY_OFFSET_S) -> DataFrame:
    """Each click once, with its ``local_day``."""
    return deliveries(clicks.select(*CLICK_COLUMNS)).withColumn(
        "local_day", local_day("epoch_s", offset_s)
    )


def slice_counts(
    rows: DataFrame, keys: Sequence[str] = ("user_id", "ad_id"), slice_s: int = SLICE_S
) -> DataFrame:
    """Clicks per key, day and slice, with ``before``, the clicks of earlier slices that day."""
    keys = list(keys)
    per = rows.groupBy(*keys, "local_day", F.floor(F.col("epoch_s") / slice_s).alias("slice")).agg(
        F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy(*keys, "local_day").orderBy("slice")
    return per.withColumn(
        "before",
        F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )


def numbered_clicks(
    clicks: DataFrame,
    cap: int = CAP,
    keys: Sequence[str] = ("user_id", "ad_id"),
    offset_s: int = DAY_OFFSET_S,
    slice_s: int = SLICE_S,
) -> DataFrame:
    """Clicks with ``click_no``, their number within key and local day, for numbers up to ``cap + 1``.

    Rows of later slices, which can only be dropped, are left out.
    """
    keys = list(keys)
    rows = click_rows(clicks, offset_s).withColumn("slice", F.floor(F.col("epoch_s") / slice_s))
    live = slice_counts(rows, keys, slice_s).filter(F.col("before") <= cap).select(
        *keys, "local_day", "slice", "before"
    )
    w = Window.partitionBy(*keys, "local_day", "slice").orderBy("epoch_s", "seq")
    numbered = rows.join(live, [*keys, "local_day", "slice"]).withColumn(
        "click_no", (F.col("before") + F.row_number().over(w)).cast("int")
    )
    return numbered.filter(F.col("click_no") <= cap + 1).drop("slice", "before")


def cap_clicks(
    clicks: DataFrame, cap: int = CAP, offset_s: int = DAY_OFFSET_S, numbered: DataFrame | None = None
) -> DataFrame:
    """Clicks that pass the daily cap, with ``local_day`` and ``click_no``.

    ``numbered`` may pass in the output of ``numbered_clicks``, such as a written table.
    """
    numbered = numbered_clicks(clicks, cap, offset_s=offset_s) if numbered is None else numbered
    return numbered.filter(F.col("click_no") <= cap).select(
        "seq", "user_id", "ad_id", "province", "city", "ts", "local_day", "click_no"
    )


def blacklist_warnings(
    clicks: DataFrame, cap: int = CAP, offset_s: int = DAY_OFFSET_S, numbered: DataFrame | None = None
) -> DataFrame:
    """One warning per key and local day over the cap, at click ``cap + 1``."""
    numbered = numbered_clicks(clicks, cap, offset_s=offset_s) if numbered is None else numbered
    return numbered.filter(F.col("click_no") == cap + 1).select(
        "user_id",
        "ad_id",
        "local_day",
        F.col("ts").alias("warn_ts"),
        F.col("seq").alias("warn_seq"),
        F.format_string(WARNING_TEXT, F.lit(cap)).alias("message"),
    )


def province_click_counts(
    clicks: DataFrame, cap: int = CAP, size_s: int = HOUR, slide_s: int = 5 * MINUTE, numbered: DataFrame | None = None
) -> DataFrame:
    """Passed clicks per province and sliding window: ``window_end, province, cnt``."""
    passed = cap_clicks(clicks, cap, numbered=numbered).select("seq", "province", F.unix_seconds("ts").alias("epoch_s"))
    return sliding_counts(passed, ["province"], "epoch_s", size_s, slide_s)


def click_cap_summary(clicks: DataFrame, cap: int = CAP, offset_s: int = DAY_OFFSET_S) -> DataFrame:
    """Per local day: clicks, passed, dropped, pairs warned and distinct users.

    Computed from per-key slice counts alone; no click row is numbered.
    """
    rows = click_rows(clicks, offset_s)
    per_key = rows.groupBy("user_id", "ad_id", "local_day").agg(F.count(F.lit(1)).alias("total"))
    return per_key.groupBy("local_day").agg(
        F.sum("total").cast("long").alias("clicks"),
        F.sum(F.least(F.col("total"), F.lit(cap))).cast("long").alias("passed"),
        F.sum(F.greatest(F.col("total") - cap, F.lit(0))).cast("long").alias("dropped"),
        F.count(F.when(F.col("total") > cap, True)).alias("warned_pairs"),
        F.count_distinct("user_id").alias("users"),
    )


def local_days(clicks: DataFrame, offset_s: int = DAY_OFFSET_S) -> DataFrame:
    """Each click's local day and the UTC instant it starts."""
    rows = deliveries(clicks.select("seq", "epoch_s", "ts"))
    day = local_day("epoch_s", offset_s)
    return rows.select("seq", "ts", day.alias("local_day"), local_day_start(day, offset_s).alias("day_start"))
