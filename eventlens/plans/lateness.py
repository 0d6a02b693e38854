"""How late each feed's rows arrive, to choose the watermarks of its streams."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import lateness
from eventlens.session import new_run_dir, use_utc
from eventlens.sources.access_log import parsed_requests
from eventlens.sources.feeds import ACCESS_LOG, EVENT_FEEDS, TIME_COLUMNS, deliveries, read_table
from eventlens.sources.sinks import write_table


def feed_lateness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed, the watermark delays that keep 99 %, 99.9 % and all of its rows."""
    use_utc(spark)
    counts = []
    for name in (*EVENT_FEEDS, ACCESS_LOG):
        feed = read_table(spark, base_dir, name)
        if name == ACCESS_LOG:
            times = parsed_requests(feed, dedupe=False).select("seq", F.unix_millis("ts").alias("time_ms"))
        else:
            column, unit = TIME_COLUMNS[name]
            times = feed.select("seq", (F.col(column) * (1000 if unit == "s" else 1)).alias("time_ms"))
        found = lateness.lateness_counts(deliveries(times), span_of=feed)
        counts.append(found.select(F.lit(name).alias("feed"), "late_ms", "rows"))
    return lateness.watermark_delays(write_table(reduce(DataFrame.unionByName, counts), new_run_dir(spark, "lateness-counts")))
