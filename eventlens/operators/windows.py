"""Event-time windows: assignment and counting.

Windows are ``[end - size, end)`` with ``end`` a multiple of ``slide`` since the
epoch. Counting never copies a row into each of its ``size / slide`` windows.
A row adds +1 at the first window end that holds it and -1 just past the last
one; per key, a running sum over these deltas, ordered by window end, gives the
count of every end at once, and each count is expanded only over the run of
ends where it holds (a sweep over panes; compare "No Pane, No Gain", SIGMOD
Record 2005). Work grows with the rows plus the output, not with
rows x windows per row, and the deltas are pre-aggregated map-side before the
shuffle. Window ends are cut into ranges that are swept apart, so that a busy key, or a
total without any key, is spread over tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import pane_index


#: Window ends that are swept at once.
RANGE_ENDS = 4096


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def assign_tumbling(df: DataFrame, epoch_s: str = "epoch_s", size_s: int = 3600) -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the tumbling window holding each row."""
    start = F.floor(F.col(epoch_s) / F.lit(size_s)).cast("long") * F.lit(size_s)
    return df.withColumn("window_start", F.timestamp_seconds(start)).withColumn(
        "window_end", F.timestamp_seconds(start + F.lit(size_s))
    )


def assign_sliding(
    df: DataFrame, epoch_s: str = "epoch_s", size_s: int = 3600, slide_s: int = 300
) -> DataFrame:
    """One row per (row, window) for every sliding window holding the row.

    Use for inspecting membership; counting should go through ``sliding_counts``.
    """
    _check_ratio(size_s, slide_s)
    k = size_s // slide_s
    pane = pane_index(epoch_s, slide_s)
    ends = F.sequence(pane + F.lit(1), pane + F.lit(k))
    return (
        df.withColumn("_end_idx", F.explode(ends))
        .withColumn("window_end", F.timestamp_seconds(F.col("_end_idx") * F.lit(slide_s)))
        .withColumn("window_start", F.timestamp_seconds(F.col("_end_idx") * F.lit(slide_s) - F.lit(size_s)))
        .drop("_end_idx")
    )


def _check_ratio(size: int, slide: int) -> None:
    if slide <= 0 or size <= 0 or size % slide:
        raise ValueError(f"window size {size} must be a positive multiple of slide {slide}")


def interval_counts(
    df: DataFrame,
    keys: Sequence[str],
    first_end,
    last_end,
    weight=None,
    out: str = "cnt",
) -> DataFrame:
    """Counts per key and window-end index, from rows that each count in a run of ends.

    Each row counts ``weight`` (default 1) in every end index from ``first_end``
    to ``last_end``, both inclusive; rows with ``first_end > last_end`` count
    nowhere. Returns ``keys``, ``end_idx`` and ``out`` for every index with a
    positive count. Keys may be NULL; NULL forms its own group.
    """
    keys = list(keys)
    w = F.lit(1).cast("long") if weight is None else _col(weight).cast("long")
    lo, hi = _col(first_end), _col(last_end)
    ranges = F.sequence(F.floor(F.col("_lo") / RANGE_ENDS), F.floor(F.col("_hi") / RANGE_ENDS))
    in_range = (
        df.select(*keys, lo.cast("long").alias("_lo"), hi.cast("long").alias("_hi"), w.alias("_w"))
        .filter(F.col("_lo") <= F.col("_hi"))
        .select("*", F.explode(ranges).alias("_range"))
    )
    deltas = (
        in_range.select(
            *keys,
            "_range",
            F.inline(
                F.array(
                    F.struct(F.greatest("_lo", F.col("_range") * RANGE_ENDS).alias("idx"), F.col("_w").alias("d")),
                    F.struct((F.least("_hi", (F.col("_range") + 1) * RANGE_ENDS - 1) + 1).alias("idx"), (-F.col("_w")).alias("d")),
                )
            ),
        )
        .groupBy(*keys, "_range", "idx")
        .agg(F.sum("d").alias("d"))
    )
    order = Window.partitionBy(*keys, "_range").orderBy("idx")
    running = deltas.select(
        *keys,
        "idx",
        F.sum("d").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias(out),
        F.lead("idx").over(order).alias("_next"),
    )
    return running.filter(F.col(out) > 0).select(
        *keys,
        F.explode(F.sequence(F.col("idx"), F.col("_next") - 1)).alias("end_idx"),
        F.col(out),
    )


def sliding_counts(
    df: DataFrame,
    keys: Sequence[str],
    epoch: str,
    size: int,
    slide: int,
    unit_s: float = 1,
    out: str = "cnt",
) -> DataFrame:
    """Rows per key and sliding window, as ``keys, window_end, out``.

    ``epoch`` is in the unit of ``size`` and ``slide`` (seconds, or milliseconds
    with ``unit_s=0.001``). Windows without rows are absent. ``df`` must hold
    each delivery once.
    """
    _check_ratio(size, slide)
    k = size // slide
    pane = pane_index(epoch, slide)
    counted = interval_counts(df, keys, pane + 1, pane + k, out=out)
    return _with_window_end(counted, keys, slide, unit_s, out)


def _with_window_end(counted: DataFrame, keys, slide: int, unit_s: float, out: str) -> DataFrame:
    if unit_s == 1:
        end = F.timestamp_seconds(F.col("end_idx") * F.lit(slide))
    else:
        step_ms = int(round(slide * unit_s * 1000))
        end = F.timestamp_millis(F.col("end_idx") * F.lit(step_ms))
    return counted.select(end.alias("window_end"), *keys, out)


def tumbling_counts(
    df: DataFrame, keys: Sequence[str], epoch_s: str = "epoch_s", size_s: int = 3600, out: str = "cnt"
) -> DataFrame:
    """Rows per key and tumbling window, as ``window_end, keys, out``."""
    end = (F.floor(F.col(epoch_s) / F.lit(size_s)).cast("long") + 1) * F.lit(size_s)
    return (
        df.groupBy(F.timestamp_seconds(end).alias("window_end"), *keys)
        .agg(F.count(F.lit(1)).alias(out))
    )
