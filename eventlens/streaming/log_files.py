"""Web server log files followed as they arrive, and requests that come too late.

``follow_log_files`` reads a folder of text files as a stream. Each micro-batch
goes to two tables: parsed requests, and bad lines as they were. A file belongs to one
micro-batch, and a table takes a micro-batch once. So a stop at any point, also between
the two writes, neither loses nor repeats a line.

``late_requests_handler`` diverts page requests that are late for all their windows. A
request is judged by the newest time before it in arrival order. Within a
micro-batch that is a running maximum; from one to the next, only the newest time
and the last position are kept. Positions rise, so what was read up to there is
a replay.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.operators.filters import is_page_request
from eventlens.operators.lateness import running_max_before, too_late
from eventlens.sources.access_log import classified, parsed_requests, request_columns
from eventlens.sources.sinks import append_batch_once, committed_attempt, run_of
from eventlens.streaming.jobs import start_batches

REQUESTS, QUARANTINE = "requests", "quarantine"
LATE, NEWEST = "late", "newest"


def read_log_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The lines of a folder's text files as a stream of ``line``; only a newline ends one."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder).select(F.col("value").alias("line"))


def land_lines(lines: DataFrame, batch_id: int, tables_dir: str) -> None:
    """Append a micro-batch's good lines as requests and its bad ones to the quarantine, each once.

    Requests have ``ip, user_id, ts, method, url``; the quarantine has ``line`` and ``reason``.
    """
    found = classified(lines.withColumn("seq", F.lit(None).cast("long")), dedupe=False)
    requests = found.filter("reason IS NULL").select(*request_columns())
    append_batch_once(requests, os.path.join(tables_dir, REQUESTS), batch_id)
    append_batch_once(found.filter("reason IS NOT NULL").select("line", "reason"), os.path.join(tables_dir, QUARANTINE), batch_id)


def follow_log_files(
    spark: SparkSession,
    folder: str,
    tables_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Land the log files of ``folder`` in the tables ``requests`` and ``quarantine`` below ``tables_dir``.

    Read the tables with ``read_batches``. Files must be moved into the folder once they are whole.
    """
    lines = read_log_lines(spark, folder, max_files_per_trigger)
    return start_batches(lines, lambda batch, number: land_lines(batch, number, tables_dir), checkpoint_dir, available_now)


def page_requests_stream(log: DataFrame) -> DataFrame:
    """Page requests of a log stream, replays included: ``seq, url, ts, epoch_s``."""
    requests = parsed_requests(log, dedupe=False).filter(is_page_request())
    return requests.select("seq", "url", "ts", F.unix_seconds("ts").alias("epoch_s"))


def late_requests_handler(
    folder: str, size_s: int = 600, slide_s: int = 5, lateness_s: int = 60
) -> Callable[[DataFrame, int], None]:
    """A micro-batch handler that appends late requests to the table ``late`` below ``folder``.

    Takes ``page_requests_stream`` in the order of ``seq``. Late requests have ``seq, url,
    ts, max_seen_ts``, as in the batch job ``late_events``.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = os.path.join(folder, NEWEST, run_of(batch), str(batch_id - 1))
        last_seq, newest_s = None, None
        if batch_id:
            last_seq, newest_s = spark.read.parquet(committed_attempt(spark, before)).first()
        requests = batch.distinct()
        if last_seq is not None:
            requests = requests.filter(F.col("seq") > last_seq)
        requests = requests.persist()
        try:
            judged = running_max_before(requests, "epoch_s", out="earlier_s")
            judged = judged.withColumn("max_s", F.greatest("earlier_s", F.lit(newest_s).cast("long")))
            append_batch_once(too_late(judged, size_s, slide_s, lateness_s), os.path.join(folder, LATE), batch_id)
            reached = requests.agg(
                F.greatest(F.max("seq"), F.lit(last_seq).cast("long")).alias("seq"),
                F.greatest(F.max("epoch_s"), F.lit(newest_s).cast("long")).alias("newest_s"),
            )
            append_batch_once(reached.coalesce(1), os.path.join(folder, NEWEST), batch_id)
        finally:
            requests.unpersist()

    return handle
