"""Shop traffic: item view counts, hot items, page views and unique visitors.

Inputs are the behaviour feed with ``ts`` (see ``sources.feeds``). Page views
are rows whose ``behavior`` is exactly ``pv``.

Distinct-user counts are insensitive to replayed rows, so they skip the replay
shuffle; counts of rows drop replays first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.hashing import BITMAP_BITS, bitmap_offset, salt_bucket
from eventlens.functions.time import HOUR, MINUTE
from eventlens.operators.filters import is_behavior
from eventlens.operators.ranking import top_n_per_window
from eventlens.operators.windows import sliding_counts, tumbling_counts
from eventlens.sources.feeds import deliveries


def page_view_rows(behavior: DataFrame, *cols: str, value: str = "pv") -> DataFrame:
    """Page-view rows projected to ``cols``, each delivery once."""
    need = ["seq", *[c for c in cols if c != "seq"]]
    return deliveries(behavior.filter(is_behavior(value)).select(*need))


def item_view_counts(behavior: DataFrame, size_s: int = HOUR, slide_s: int = 5 * MINUTE) -> DataFrame:
    """Page views per item and sliding window: ``window_end, item_id, cnt``."""
    rows = page_view_rows(behavior, "item_id", "epoch_s")
    return sliding_counts(rows, ["item_id"], "epoch_s", size_s, slide_s)


def hot_items(
    behavior: DataFrame, n: int = 5, size_s: int = HOUR, slide_s: int = 5 * MINUTE
) -> DataFrame:
    """Top ``n`` items per sliding window: ``window_end, rank, item_id, cnt``."""
    return top_n_per_window(item_view_counts(behavior, size_s, slide_s), "item_id", n)


def page_views(behavior: DataFrame, size_s: int = HOUR) -> DataFrame:
    """Page views per tumbling window: ``window_end, pv``."""
    rows = page_view_rows(behavior, "epoch_s")
    return tumbling_counts(rows, [], "epoch_s", size_s, out="pv")


def salted_page_views(behavior: DataFrame, size_s: int = HOUR, buckets: int = 10) -> DataFrame:
    """Page views per tumbling window in two stages through ``buckets`` salt buckets.

    The bucket is a hash of ``seq``, so a retried task puts every row in the
    same bucket. Same result as ``page_views``.
    """
    rows = page_view_rows(behavior, "epoch_s").withColumn("bucket", salt_bucket("seq", buckets))
    partial = tumbling_counts(rows, ["bucket"], "epoch_s", size_s, out="part")
    return partial.groupBy("window_end").agg(F.sum("part").alias("pv"))


def _pv_hours(behavior: DataFrame, size_s: int, *cols: str) -> DataFrame:
    end = (F.floor(F.col("epoch_s") / F.lit(size_s)).cast("long") + 1) * F.lit(size_s)
    return behavior.filter(is_behavior("pv")).select(
        F.timestamp_seconds(end).alias("window_end"), *cols
    )


def unique_visitors(behavior: DataFrame, size_s: int = HOUR) -> DataFrame:
    """Exact distinct users among page views per tumbling window: ``window_end, uv``."""
    return _pv_hours(behavior, size_s, "user_id").groupBy("window_end").agg(
        F.count_distinct("user_id").alias("uv")
    )


def approx_unique_visitors(behavior: DataFrame, size_s: int = HOUR, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per window: ``window_end, uv_approx``.

    Fixed-size state per window, merged map-side; replays and row order do not
    change the estimate.
    """
    return _pv_hours(behavior, size_s, "user_id").groupBy("window_end").agg(
        F.approx_count_distinct("user_id", rsd).alias("uv_approx")
    )


def visitor_offsets(behavior: DataFrame, bits: int = BITMAP_BITS) -> DataFrame:
    """Bitmap offset of each distinct page-viewing user: ``user_id, offset``."""
    users = behavior.filter(is_behavior("pv")).select("user_id").distinct()
    return users.select("user_id", bitmap_offset("user_id", bits).alias("offset"))


def bitmap_unique_visitors(behavior: DataFrame, size_s: int = HOUR, bits: int = BITMAP_BITS) -> DataFrame:
    """Distinct bitmap offsets of page-viewing users per window: ``window_end, uv``.

    One hash, so colliding users count once and the result never exceeds the
    exact count. Offsets are computed once per (window, user).
    """
    pairs = _pv_hours(behavior, size_s, "user_id").distinct()
    return (
        pairs.select("window_end", bitmap_offset("user_id", bits).alias("offset"))
        .groupBy("window_end")
        .agg(F.count_distinct("offset").alias("uv"))
    )


def bitmap_window_state(behavior: DataFrame, size_s: int = HOUR, bits: int = BITMAP_BITS) -> DataFrame:
    """Per-window visitor bitmaps: ``window_end, bucket, bitmap``.

    Offsets are split into Spark bitmap buckets; OR-merging two states is
    idempotent, so replaying input leaves a merged state unchanged.
    """
    pairs = _pv_hours(behavior, size_s, "user_id").distinct()
    offs = pairs.select("window_end", bitmap_offset("user_id", bits).cast("long").alias("offset"))
    return offs.groupBy(
        "window_end", F.bitmap_bucket_number("offset").alias("bucket")
    ).agg(F.bitmap_construct_agg(F.bitmap_bit_position("offset")).alias("bitmap"))


def merge_bitmap_states(*states: DataFrame) -> DataFrame:
    """OR-merge bitmap states by window and bucket."""
    merged = states[0]
    for s in states[1:]:
        merged = merged.unionByName(s)
    return merged.groupBy("window_end", "bucket").agg(F.bitmap_or_agg("bitmap").alias("bitmap"))


def bitmap_state_counts(state: DataFrame) -> DataFrame:
    """Visitor counts of a bitmap state: ``window_end, uv``."""
    return state.groupBy("window_end").agg(F.sum(F.bitmap_count("bitmap")).cast("long").alias("uv"))


def running_unique_visitors(behavior: DataFrame, size_s: int = HOUR, bits: int = BITMAP_BITS) -> DataFrame:
    """The running bitmap count, emitted when a page view sets a new offset.

    Within each window, rows are taken in ``(ts, seq)`` order; the first row of
    each offset gets ``uv_count`` 1, 2, ... Returns ``window_end, uv_count, seq``.
    The final step ranks only first-of-offset rows, at most ``bits`` per window.
    """
    rows = page_view_rows(behavior, "user_id", "epoch_s")
    end = (F.floor(F.col("epoch_s") / F.lit(size_s)).cast("long") + 1) * F.lit(size_s)
    keyed = rows.select(
        F.timestamp_seconds(end).alias("window_end"),
        bitmap_offset("user_id", bits).alias("offset"),
        F.struct("epoch_s", "seq").alias("at"),
    )
    firsts = keyed.groupBy("window_end", "offset").agg(F.min("at").alias("at"))
    order = Window.partitionBy("window_end").orderBy("at")
    return firsts.select(
        "window_end",
        F.row_number().over(order).cast("long").alias("uv_count"),
        F.col("at.seq").alias("seq"),
    )


def hourly_traffic_summary(behavior: DataFrame, size_s: int = HOUR, bits: int = BITMAP_BITS) -> DataFrame:
    """Page views, exact visitors and bitmap visitors per window, in one pass.

    Rows are reduced to one count per (window, user) first; visitors and offsets
    then come from that much smaller table.
    """
    rows = page_view_rows(behavior, "user_id", "epoch_s")
    end = (F.floor(F.col("epoch_s") / F.lit(size_s)).cast("long") + 1) * F.lit(size_s)
    per_user = rows.groupBy(F.timestamp_seconds(end).alias("window_end"), "user_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_user.withColumn("offset", bitmap_offset("user_id", bits))
        .groupBy("window_end")
        .agg(
            F.sum("n").cast("long").alias("pv"),
            F.count(F.lit(1)).alias("uv"),
            F.count_distinct("offset").alias("uv_bitmap"),
        )
    )


def top_categories(behavior: DataFrame, n: int = 3, size_s: int = HOUR) -> DataFrame:
    """Top ``n`` categories per tumbling window: ``window_end, rank, category_id, cnt``."""
    rows = page_view_rows(behavior, "category_id", "epoch_s")
    counts = tumbling_counts(rows, ["category_id"], "epoch_s", size_s)
    return top_n_per_window(counts, "category_id", n)


def conversion_funnel(behavior: DataFrame, size_s: int = HOUR) -> DataFrame:
    """Distinct users per tumbling window who viewed, carted, favourited and bought.

    Exact behaviour values only. Users are reduced to one row per (window,
    user) with four flags before the per-window count, so a crawler's many
    rows cost one row. Output: ``window_end, viewers, carters, favouriters, buyers``.
    """
    end = (F.floor(F.col("epoch_s") / F.lit(size_s)).cast("long") + 1) * F.lit(size_s)
    rows = behavior.filter(F.col("behavior").isin("pv", "cart", "fav", "buy")).select(
        F.timestamp_seconds(end).alias("window_end"), "user_id", "behavior"
    )
    per_user = rows.groupBy("window_end", "user_id").agg(
        *[F.max(F.col("behavior") == b).alias(b) for b in ("pv", "cart", "fav", "buy")]
    )
    return per_user.groupBy("window_end").agg(
        F.count(F.when(F.col("pv"), True)).alias("viewers"),
        F.count(F.when(F.col("cart"), True)).alias("carters"),
        F.count(F.when(F.col("fav"), True)).alias("favouriters"),
        F.count(F.when(F.col("buy"), True)).alias("buyers"),
    )


def hot_items_by_category(
    behavior: DataFrame, n: int = 5, size_s: int = HOUR, slide_s: int = 5 * MINUTE
) -> DataFrame:
    """Top ``n`` items per category and sliding window: ``window_end, category_id, rank, item_id, cnt``.

    The category of an item is fixed, so counts per (category, item) and the
    rank runs per (window end, category).
    """
    rows = page_view_rows(behavior, "category_id", "item_id", "epoch_s")
    counts = sliding_counts(rows, ["category_id", "item_id"], "epoch_s", size_s, slide_s)
    order = Window.partitionBy("window_end", "category_id").orderBy(F.col("cnt").desc(), F.col("item_id"))
    return (
        counts.withColumn("rank", F.row_number().over(order).cast("int"))
        .filter(F.col("rank") <= n)
        .select("window_end", "category_id", "rank", "item_id", "cnt")
    )
