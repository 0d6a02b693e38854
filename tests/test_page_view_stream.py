"""Hourly page views on a stream. The feed is made up."""

from __future__ import annotations

import os

from eventlens.session import new_run_dir
from eventlens.sources.feeds import SCHEMAS
from eventlens.streaming.jobs import hourly_page_views_stream, read_feed_stream, start_append, start_batches


def test_each_view_counts_once_and_takes_little_state(spark):
    """2,000 views in two hours, some delivered again, and two copies of a row without a position."""
    run = new_run_dir(spark, "test-stream")
    source, sink, checkpoint = (os.path.join(run, name) for name in ("source", "sink", "checkpoint"))
    views = [(seq, 1, 1, 1, "pv", seq * 3) for seq in range(2000)]
    lost = (None, 1, 1, 1, "pv", 10)
    parts = [[*views[:1500], lost, lost], [*views[1300:], (5000, 1, 1, 1, "cart", 5)], [(9999, 1, 1, 1, "pv", 10**6)]]
    kept = []
    for part in parts:
        spark.createDataFrame(part, SCHEMAS["user_behavior"]).coalesce(1).write.mode("append").parquet(source)
        query = start_append(hourly_page_views_stream(read_feed_stream(spark, source, "user_behavior")), sink, checkpoint)
        query.awaitTermination()
        kept += [operator["numRowsTotal"] for progress in query.recentProgress for operator in progress["stateOperators"]]
    found = {row.window_end.timestamp(): row.pv for row in spark.read.parquet(sink).collect()}
    assert found == {3600: 1201, 7200: 800}
    assert 0 < max(kept) < 10


def test_handler_of_a_stream_without_state_keeps_the_partitions(spark):
    run, found, name = new_run_dir(spark, "test-stream"), [], "spark.sql.shuffle.partitions"
    spark.createDataFrame([(1, 1, 1, 1, "pv", 1)], SCHEMAS["user_behavior"]).write.parquet(os.path.join(run, "source"))
    usual = spark.conf.get(name)
    spark.conf.set(name, "500")
    try:
        views = read_feed_stream(spark, os.path.join(run, "source"), "user_behavior")
        handle = lambda batch, number: found.append(batch.sparkSession.conf.get(name))
        start_batches(views, handle, os.path.join(run, "checkpoint"), has_state=False).awaitTermination()
    finally:
        spark.conf.set(name, usual)
    assert found == ["500"]
