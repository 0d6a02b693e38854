"""Late data: the running maximum time in arrival order, and what it excludes.

A streaming job judges a row late against the largest event time seen before
it arrived. In batch this is a running maximum over ``seq``, a global order.
It is computed in two levels so that no task holds the whole feed: rows are cut
into ``seq`` ranges, the maximum of each range is taken, a prefix maximum over
that small per-range table (its size is the number of ranges, bounded by
``max_ranges``) is broadcast back, and the running maximum is finished inside
each range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.filters import is_page_request
from eventlens.operators.ranking import top_n_per_window
from eventlens.operators.sequences import prefix_across_buckets
from eventlens.operators.windows import interval_counts
from eventlens.sources.access_log import parsed_requests
from eventlens.sources.feeds import deliveries

SEQS_PER_RANGE = 1 << 16
MAX_RANGES = 1 << 16


def running_max_before(
    df: DataFrame,
    value: str,
    seq: str = "seq",
    out: str = "max_before",
    seqs_per_range: int = SEQS_PER_RANGE,
    max_ranges: int = MAX_RANGES,
    span_of: DataFrame | None = None,
) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows with a smaller ``seq`` (NULL if none).

    ``df`` must hold each ``seq`` once. One small aggregate finds the seq span
    to size the ranges, over ``span_of`` if given (any frame whose seqs cover
    those of ``df``, such as the unparsed feed, which reads one column).
    """
    span = (df if span_of is None else span_of).agg(F.min(seq).alias("lo"), F.max(seq).alias("hi")).first()
    if span is None or span["lo"] is None:
        return df.withColumn(out, F.lit(None).cast(df.schema[value].dataType))
    lo, hi = int(span["lo"]), int(span["hi"])
    ranges = max(1, min(max_ranges, (hi - lo) // seqs_per_range + 1))
    width = (hi - lo) // ranges + 1
    ranged = df.withColumn("_range", ((F.col(seq) - F.lit(lo)) / F.lit(width)).cast("long"))
    within = Window.partitionBy("_range").orderBy(seq).rowsBetween(Window.unboundedPreceding, -1)
    scanned = ranged.withColumn("_within", F.max(value).over(within))
    # The scan is already partitioned by range, so the per-range maxima need no second shuffle of the rows.
    per_range = scanned.groupBy("_range").agg(F.max(value).alias("_range_max"))
    prior = per_range.select(
        "_range",
        F.max("_range_max").over(
            Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
        ).alias("_prior"),
    )
    return (
        scanned.join(F.broadcast(prior), "_range", "left")
        .withColumn(out, F.greatest("_within", "_prior"))
        .drop("_range", "_within", "_prior")
    )


def page_requests(log: DataFrame) -> DataFrame:
    """Page GET requests of good lines: ``seq, ip, ts, url``.

    Replays are dropped after the filter, so that only these columns are shuffled.
    """
    return deliveries(parsed_requests(log, dedupe=False).filter(is_page_request()).select("seq", "ip", "ts", "url"))


def _with_epoch(requests: DataFrame) -> DataFrame:
    return requests.withColumn("epoch_s", F.unix_seconds("ts"))


def page_view_counts(log: DataFrame, size_s: int = 600, slide_s: int = 5) -> DataFrame:
    """Requests per URL and sliding window, with no lateness limit: ``window_end, url, cnt``."""
    req = _with_epoch(page_requests(log))
    pane = F.floor(F.col("epoch_s") / slide_s).cast("long")
    counted = interval_counts(req, ["url"], pane + 1, pane + size_s // slide_s)
    return counted.select(F.timestamp_seconds(F.col("end_idx") * slide_s).alias("window_end"), "url", "cnt")


def judged_requests(log: DataFrame) -> DataFrame:
    """Page requests with ``epoch_s`` and ``max_s``, the newest request time among earlier seqs."""
    req = _with_epoch(page_requests(log))
    return running_max_before(req, "epoch_s", out="max_s", span_of=log.select("seq"))


def late_revision_counts(
    log: DataFrame, size_s: int = 600, slide_s: int = 5, lateness_s: int = 60, judged: DataFrame | None = None
) -> DataFrame:
    """Final counts when a window accepts rows until the running maximum passes ``end + lateness``.

    A request counts in the windows holding it whose end is at least
    ``max_seen - lateness``. Returns ``window_end, url, cnt``. ``judged`` may
    pass in the output of ``judged_requests`` (for example a written table).
    """
    judged = judged_requests(log) if judged is None else judged
    pane = F.floor(F.col("epoch_s") / slide_s).cast("long")
    open_from = F.ceil((F.col("max_s") - lateness_s) / F.lit(slide_s)).cast("long")
    first = F.greatest(pane + 1, F.coalesce(open_from, pane + 1))
    counted = interval_counts(judged, ["url"], first, pane + size_s // slide_s)
    return counted.select(F.timestamp_seconds(F.col("end_idx") * slide_s).alias("window_end"), "url", "cnt")


def late_events(
    log: DataFrame, size_s: int = 600, slide_s: int = 5, lateness_s: int = 60, judged: DataFrame | None = None
) -> DataFrame:
    """Requests late for every window holding them: ``seq, url, ts, max_seen_ts``."""
    return too_late(judged_requests(log) if judged is None else judged, size_s, slide_s, lateness_s)


def too_late(judged: DataFrame, size_s: int, slide_s: int, lateness_s: int) -> DataFrame:
    """The judged requests whose last window was closed for good: ``seq, url, ts, max_seen_ts``."""
    last_end = F.floor(F.col("epoch_s") / slide_s).cast("long") * slide_s + size_s
    return judged.filter(F.col("max_s") > last_end + lateness_s).select(
        "seq", "url", "ts", F.timestamp_seconds("max_s").alias("max_seen_ts")
    )


def hot_pages(
    log: DataFrame,
    n: int = 3,
    size_s: int = 600,
    slide_s: int = 5,
    lateness_s: int = 60,
    judged: DataFrame | None = None,
) -> DataFrame:
    """Top ``n`` URLs per window end from the late-revised counts: ``window_end, rank, url, cnt``."""
    counts = late_revision_counts(log, size_s, slide_s, lateness_s, judged)
    return top_n_per_window(counts, "url", n)


def lateness_counts(times: DataFrame, span_of: DataFrame | None = None) -> DataFrame:
    """``late_ms, rows``: how many rows of a feed are behind the newest earlier time by how much.

    ``times`` holds ``seq`` and ``time_ms``, each delivery once; rows in time have 0.
    """
    judged = running_max_before(times, "time_ms", span_of=span_of)
    late = F.greatest(F.lit(0).cast("long"), F.col("max_before") - F.col("time_ms"))
    return judged.groupBy(late.alias("late_ms")).agg(F.count("*").alias("rows"))


def watermark_delays(counts: DataFrame) -> DataFrame:
    """``feed, rows, late_rows, delay_99_ms, delay_999_ms, delay_all_ms`` from ``feed, late_ms, rows``.

    A delay is the smallest lateness on record that the named share of rows doesn't exceed. Running sums
    are taken minute by minute of lateness, so a feed with many different values is spread over tasks.
    """
    minutes = counts.withColumn("minute", F.floor(F.col("late_ms") / 60_000))
    so_far = prefix_across_buckets(minutes, ["feed"], "minute", ["late_ms"], "rows", "sum", "so_far")
    totals = counts.groupBy("feed").agg(F.sum("rows").alias("total"))

    def delay(per_mille: int) -> Column:
        return F.min(F.when(F.col("so_far") * 1000 >= F.col("total") * per_mille, F.col("late_ms")))

    return so_far.join(F.broadcast(totals), "feed").groupBy("feed").agg(
        F.sum("rows").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("late_ms") > 0, F.col("rows"))), F.lit(0)).alias("late_rows"),
        delay(990).alias("delay_99_ms"),
        delay(999).alias("delay_999_ms"),
        F.max("late_ms").alias("delay_all_ms"),
    )
