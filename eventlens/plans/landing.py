"""Jobs that land raw text exports as typed tables.

Each takes the export's file paths and an output folder, writes the typed rows
and the quarantine of bad lines as two tables, and returns the rows read back.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from eventlens.session import use_utc
from eventlens.sources import text
from eventlens.sources.sinks import write_table

LAYOUTS = {
    "behavior": text.BEHAVIOR_LAYOUT,
    "ad_clicks": text.AD_CLICK_LAYOUT,
    "logins": text.LOGIN_LAYOUT,
    "orders": text.ORDER_LAYOUT,
    "receipts": text.RECEIPT_LAYOUT,
}


def land_lines(spark: SparkSession, paths: Sequence[str], out_dir: str) -> DataFrame:
    """Lines with their positions, written as a table."""
    use_utc(spark)
    return write_table(text.read_lines(spark, paths), os.path.join(out_dir, "lines"))


def land_delimited(spark: SparkSession, paths: Sequence[str], kind: str, out_dir: str) -> DataFrame:
    """A CSV export of one feed (``kind`` names its layout) as typed rows and a quarantine."""
    use_utc(spark)
    rows, bad = text.read_delimited(spark, paths, LAYOUTS[kind])
    write_table(bad, os.path.join(out_dir, "quarantine"))
    return write_table(rows, os.path.join(out_dir, "rows"))


def land_points(spark: SparkSession, paths: Sequence[str], out_dir: str) -> DataFrame:
    """Training rows as labelled feature lists, and a quarantine."""
    use_utc(spark)
    rows, bad = text.read_points(spark, paths)
    write_table(bad, os.path.join(out_dir, "quarantine"))
    return write_table(rows, os.path.join(out_dir, "rows"))
