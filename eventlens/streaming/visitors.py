"""A table of bitmap visitor counts per hour, merged batch by batch.

A batch adds the visitor bitmaps of its own hours (Spark bitmap buckets over the
offsets of ``functions.hashing.bitmap_offset``), and nothing that is there is
written again. The bitmaps of an hour are merged by OR when the table is read. OR gives the
same result in any order and any number of times. So a batch that is delivered again,
in part or under another number, changes nothing.

``merge_history`` puts the bitmaps of all batches so far into one batch, for tables that
have seen many.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators import traffic
from eventlens.session import new_run_dir
from eventlens.sources.sinks import append_batch_once, read_batches


def merge_visitor_batch(batch: DataFrame, table_dir: str, batch_id: int, size_s: int = 3600) -> bool:
    """Merge one batch of behaviour rows into the table; returns False for a batch that it has already."""
    return append_batch_once(traffic.bitmap_window_state(batch, size_s), table_dir, batch_id)


def merge_history(spark: SparkSession, table_dir: str) -> str:
    """Write the table with one merged batch to a new folder beside the old one, and return its path."""
    merged = traffic.merge_bitmap_states(read_batches(spark, table_dir))
    folder = os.path.join(os.path.dirname(table_dir.rstrip("/")), os.path.basename(new_run_dir(spark, "visitors")))
    append_batch_once(merged, folder, 0)
    return folder


def visitor_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table's current rows: ``window_end, uv``."""
    return traffic.bitmap_state_counts(traffic.merge_bitmap_states(read_batches(spark, table_dir)))


def upsert_handler(table_dir: str, size_s: int = 3600):
    """A ``foreachBatch`` handler merging each micro-batch into the table."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_visitor_batch(batch, table_dir, batch_id, size_s)

    return handle
