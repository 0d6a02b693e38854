"""Small feeds delivered to a streaming job in parts, with a restart after each."""

from __future__ import annotations

import os

from eventlens.session import new_run_dir
from eventlens.sources.feeds import SCHEMAS, with_event_time
from eventlens.streaming.jobs import read_feed_stream, start_batches


def play(spark, feeds: dict[str, list[list[tuple]]], build, handler) -> str:
    """Run ``build(*streams)`` once per part of the feeds and once more; returns the folder given to ``handler``.

    ``feeds`` has the rows of each part by feed name, in the columns of the feed.
    """
    run = new_run_dir(spark, "test-stream")
    sink, parts = os.path.join(run, "sink"), max(map(len, feeds.values()))
    for part in range(parts + 1):
        for name, rows in feeds.items():
            if part < len(rows):
                spark.createDataFrame(rows[part], SCHEMAS[name]).coalesce(1).write.mode("append").parquet(os.path.join(run, name))
        streams = [read_feed_stream(spark, os.path.join(run, name), name) for name in feeds]
        query = start_batches(build(*streams), handler(sink), os.path.join(run, "checkpoint"))
        query.awaitTermination()
    return sink


def table(spark, name: str, parts: list[list[tuple]]):
    """All parts of a feed as a table with event times."""
    return with_event_time(spark.createDataFrame([row for part in parts for row in part], SCHEMAS[name]), name)
