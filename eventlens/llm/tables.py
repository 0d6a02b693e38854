"""Reading input tables and keeping intermediate ones for the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import new_run_dir
from eventlens.sources.sinks import write_table

#: Ids sent to every executor at most, about 32 MB in memory.
BROADCAST_IDS = 1_000_000
#: Keys that can be common to more than one in so many rows.
COMMON_KEYS = 1000


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One parquet table of a folder; any path that Spark can read."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def keep(df: DataFrame, job: str) -> DataFrame:
    """Write an intermediate table to the shared work folder and read it back.

    Later steps then read the table instead of computing it again, also after
    an executor is lost.
    """
    return write_table(df, new_run_dir(df.sparkSession, job))


def by_id(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """``docs`` with the ids in ``ids`` (``left_semi``) or without them (``left_anti``).

    The ids are counted first. Few enough of them go to the documents; with
    more, both sides are shuffled. The rows are the same.
    """
    ids = keep(ids.select(F.col("doc_id").alias("listed_id")).distinct(), "listed-ids")
    listed = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    return docs.join(listed, docs["doc_id"] == listed["listed_id"], how)


def join_values(rows: DataFrame, values: DataFrame, key: str) -> DataFrame:
    """``rows`` with the one row of ``values`` for their ``key``; rows whose key has none go.

    Keys of more than one in ``COMMON_KEYS`` rows are joined where the rows are, as there
    can be no more of them than that, whatever the tables' size. The others are shuffled, so no task
    gets all rows of a common key. ``rows`` should be a written table, as it is read three times.
    """
    least = rows.count() / COMMON_KEYS
    common = keep(rows.groupBy(key).count().where(F.col("count") > least).select(key), "common-keys")
    of_common = F.broadcast(values.join(F.broadcast(common), key, "left_semi"))
    others = rows.join(F.broadcast(common), key, "left_anti").join(values, key)
    return rows.join(of_common, key).unionByName(others)
