"""The shop's raw feeds as DataFrames.

Each feed carries ``seq``, its arrival position; a replayed delivery repeats a
row with the same ``seq`` and equal values. Loaders read the parquet tables of a
folder and add ``ts``, the event time. Operators filter and project first and
drop replays after that, so the replay shuffle carries only the columns a job
needs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventlens.functions.time import event_time

BEHAVIOR = "user_behavior"
ACCESS_LOG = "access_log"
MARKETING = "marketing_events"
AD_CLICKS = "ad_clicks"
LOGINS = "login_events"
ORDERS = "order_events"
RECEIPTS = "receipts"
POINTS = "points"

SCHEMAS: dict[str, T.StructType] = {
    BEHAVIOR: T.StructType(
        [
            T.StructField("seq", T.LongType()),
            T.StructField("user_id", T.LongType()),
            T.StructField("item_id", T.LongType()),
            T.StructField("category_id", T.IntegerType()),
            T.StructField("behavior", T.StringType()),
            T.StructField("epoch_s", T.LongType()),
        ]
    ),
    ACCESS_LOG: T.StructType(
        [T.StructField("seq", T.LongType()), T.StructField("line", T.StringType())]
    ),
    MARKETING: T.StructType(
        [
            T.StructField("seq", T.LongType()),
            T.StructField("user_id", T.LongType()),
            T.StructField("behavior", T.StringType()),
            T.StructField("channel", T.StringType()),
            T.StructField("epoch_ms", T.LongType()),
        ]
    ),
    AD_CLICKS: T.StructType(
        [
            T.StructField("seq", T.LongType()),
            T.StructField("user_id", T.LongType()),
            T.StructField("ad_id", T.LongType()),
            T.StructField("province", T.StringType()),
            T.StructField("city", T.StringType()),
            T.StructField("epoch_s", T.LongType()),
        ]
    ),
    LOGINS: T.StructType(
        [
            T.StructField("seq", T.LongType()),
            T.StructField("user_id", T.LongType()),
            T.StructField("ip", T.StringType()),
            T.StructField("login_state", T.StringType()),
            T.StructField("epoch_s", T.LongType()),
        ]
    ),
    ORDERS: T.StructType(
        [
            T.StructField("seq", T.LongType()),
            T.StructField("order_id", T.LongType()),
            T.StructField("event_type", T.StringType()),
            T.StructField("tx_id", T.StringType()),
            T.StructField("epoch_s", T.LongType()),
        ]
    ),
    RECEIPTS: T.StructType(
        [
            T.StructField("seq", T.LongType()),
            T.StructField("tx_id", T.StringType()),
            T.StructField("pay_channel", T.StringType()),
            T.StructField("epoch_s", T.LongType()),
        ]
    ),
    POINTS: T.StructType(
        [T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())]
    ),
}

# Column holding each feed's raw event time, and its unit.
TIME_COLUMNS: dict[str, tuple[str, str]] = {
    BEHAVIOR: ("epoch_s", "s"),
    MARKETING: ("epoch_ms", "ms"),
    AD_CLICKS: ("epoch_s", "s"),
    LOGINS: ("epoch_s", "s"),
    ORDERS: ("epoch_s", "s"),
    RECEIPTS: ("epoch_s", "s"),
}

EVENT_FEEDS = (BEHAVIOR, MARKETING, AD_CLICKS, LOGINS, ORDERS, RECEIPTS)


def table_path(base_dir: str, name: str) -> str:
    """Path of a feed table in a folder of parquet tables."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one feed table with its fixed schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def with_event_time(df: DataFrame, name: str) -> DataFrame:
    """Add ``ts``, the feed's event time as a timestamp."""
    col, unit = TIME_COLUMNS[name]
    return df.withColumn("ts", event_time(col, unit))


def load_feed(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A raw feed with ``ts`` added; replays are still present."""
    df = read_table(spark, base_dir, name)
    if name in TIME_COLUMNS:
        df = with_event_time(df, name)
    return df


def deliveries(df: DataFrame) -> DataFrame:
    """One row per delivery.

    A replayed copy repeats every value of its row, so removing equal rows over
    the projected columns (which include ``seq``) removes exactly the replays.
    Grouping on all columns runs as a hash aggregate even for text columns,
    where keeping the first value of a column would need a sort.
    """
    return df.dropDuplicates()
