"""Hot pages on a stream, revised as late rows change closed windows.

A window is ranked once the watermark reaches its end. For a minute more, late requests
still count, and each micro-batch that has some ranks the windows they changed again.

Both tables grow by what a micro-batch changed and nothing is written twice. Counts
are kept as runs of windows with the same count, as a single request is part of 120
windows. Counts only grow, so the largest count of a page in a window is its current one. A
ranking is replaced as a whole by the window's next revision.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.operators.filters import is_page_request
from eventlens.operators.ranking import top_n_per_window
from eventlens.sources import access_log
from eventlens.sources.sinks import append_batch_once, committed_attempt, read_batches, run_of
from eventlens.streaming.sliding import counts_of_runs, sliding_runs_stream

COUNTS, RANKINGS = "counts", "rankings"


def revised_page_counts_stream(
    log: DataFrame, delay_ms: int = 1000, lateness_s: int = 60, size_s: int = 600, slide_s: int = 5
) -> DataFrame:
    """Page counts of sliding windows as runs, when they close and whenever late requests change them."""
    requests = access_log.parsed_requests(log, dedupe=False).filter(is_page_request())
    return sliding_runs_stream(requests, ["url"], size_s * 1000, slide_s * 1000, delay_ms, lateness_s * 1000)


def page_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The current counts of closed windows: ``window_end, url, cnt``."""
    return _current(_counts(read_batches(spark, os.path.join(folder, COUNTS))))


def _as_runs(counts: DataFrame) -> DataFrame:
    """Counts of single windows as runs of one window; runs stay as they are."""
    if "window_end" not in counts.columns:
        return counts
    end = F.unix_millis("window_end")
    return counts.select(
        end.alias("first_end"), end.alias("last_end"), "n", "share", "url", F.lit(True).alias("is_late"), F.lit(1).cast("long").alias("slide_ms")
    )


def _counts(runs: DataFrame) -> DataFrame:
    return counts_of_runs(runs, [key for key in ("url", "share") if key in runs.columns])


def _current(counts: DataFrame) -> DataFrame:
    if "share" not in counts.columns:
        return counts.groupBy("window_end", "url").agg(F.max("n").alias("cnt"))
    shares = counts.groupBy("window_end", "url", "share").agg(F.max("n").alias("n"))
    return shares.groupBy("window_end", "url").agg(F.sum("n").alias("cnt"))


def ranking_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Every ranking of every closed window: ``window_end, rank, url, cnt, revision``."""
    return read_batches(spark, os.path.join(folder, RANKINGS))


def current_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """The last ranking of every closed window: ``window_end, rank, url, cnt``."""
    revisions = ranking_revisions(spark, folder).withColumn("last", F.max("revision").over(Window.partitionBy("window_end")))
    return revisions.filter("revision = last").select("window_end", "rank", "url", "cnt")


def rankings_handler(folder: str, n: int = 3) -> Callable[[DataFrame, int], None]:
    """A micro-batch handler that adds changed counts and the new rankings of their windows, once per batch.

    Takes ``revised_page_counts_stream``, or counts of single windows as ``window_end, n, share, url``,
    where a page's requests are counted in shares that add up. A folder belongs to one
    streaming query; the micro-batch's number is the revision.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, counts = batch.sparkSession, os.path.join(folder, COUNTS)
        append_batch_once(_as_runs(batch), counts, batch_id)
        # The written counts are read, as the stream would count once more for its batch.
        written = spark.read.parquet(committed_attempt(spark, os.path.join(counts, run_of(batch), str(batch_id))))
        closed, late = counts_of_runs(written, ["url"]), written.filter("is_late")
        first, last = late.agg(F.min("first_end"), F.max("last_end")).first()
        if first is None:
            # Each page has one count in a window that closes, so there is nothing to merge.
            current = closed.withColumnRenamed("n", "cnt")
        else:
            # Late requests change the last minute of windows only. Their other pages are in earlier batches.
            changed = F.broadcast(counts_of_runs(late, ["url"]).select("window_end").distinct())
            earlier = read_batches(spark, counts).filter((F.col("last_end") >= first) & (F.col("first_end") <= last))
            earlier = earlier.withColumns({"first_end": F.greatest("first_end", F.lit(first)), "last_end": F.least("last_end", F.lit(last))})
            revised = _current(_counts(earlier).join(changed, "window_end", "left_semi"))
            current = revised.unionByName(closed.withColumnRenamed("n", "cnt").join(changed, "window_end", "left_anti"))
        ranked = top_n_per_window(current, "url", n)
        append_batch_once(ranked.withColumn("revision", F.lit(batch_id)), os.path.join(folder, RANKINGS), batch_id)

    return handle
