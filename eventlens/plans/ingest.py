"""Landing the raw feeds as day-partitioned tables, each delivery once.

A feed's table is written once per target; a rerun or a resumed run skips
feeds whose table has committed, so it neither duplicates nor loses rows.
Spark's commit protocol publishes a table only when its write commits.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import new_run_dir, use_utc
from eventlens.sources.feeds import EVENT_FEEDS, TIME_COLUMNS, deliveries, read_table
from eventlens.sources.sinks import committed_attempt


def event_day(name: str):
    """UTC date of a feed's event time."""
    col, unit = TIME_COLUMNS[name]
    seconds = F.col(col) if unit == "s" else F.floor(F.col(col) / 1000)
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))


def land_feed(spark: SparkSession, base_dir: str, name: str, target: str) -> str:
    """Write one feed, each seq once, partitioned by ``day``; skipped if already landed.

    Returns the landed table's folder. Each attempt writes a folder of its own
    below ``target/name``, so one that stopped halfway leaves nothing that counts.
    """
    folder = os.path.join(target, name)
    if not committed_attempt(spark, folder):
        path = os.path.join(folder, f"attempt-{uuid.uuid4().hex}")
        rows = deliveries(read_table(spark, base_dir, name)).withColumn("day", event_day(name))
        rows.sortWithinPartitions("day").write.mode("errorifexists").partitionBy("day").parquet(path)
    return committed_attempt(spark, folder)


def landing_report(spark: SparkSession, base_dir: str, name: str, path: str) -> DataFrame:
    """Per day of one feed: ``rows`` landed and ``replays`` dropped."""
    landed = spark.read.parquet(path).groupBy("day").agg(F.count(F.lit(1)).alias("rows"))
    received = read_table(spark, base_dir, name).groupBy(event_day(name).alias("day")).agg(
        F.count(F.lit(1)).alias("received")
    )
    return received.join(landed, "day", "left").select(
        F.lit(name).alias("feed"),
        "day",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        (F.col("received") - F.coalesce("rows", F.lit(0))).cast("long").alias("replays"),
    )


def land_feeds(
    spark: SparkSession, base_dir: str, target: str, feeds: Sequence[str] = EVENT_FEEDS
) -> DataFrame:
    """Land every feed below ``target`` and report ``feed, day, rows, replays``."""
    use_utc(spark)
    report = None
    for name in feeds:
        path = land_feed(spark, base_dir, name, target)
        part = landing_report(spark, base_dir, name, path)
        report = part if report is None else report.unionByName(part)
    return report


def ingest_event_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the six event feeds into a new folder; a second pass over it changes nothing."""
    target = new_run_dir(spark, "ingest_event_tables")
    land_feeds(spark, base_dir, target)
    return land_feeds(spark, base_dir, target)
