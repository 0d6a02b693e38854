"""Table sinks: plain tables, idempotent batch appends and routed outputs.

A sink never deletes: every attempt at a write gets a new folder, and a batch
whose write has committed is skipped when it is retried. Readers only follow
folders with Spark's commit marker, so an attempt that failed halfway leaves
nothing that they see and never blocks the next one.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_MARKER = "_SUCCESS"


def _fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether a folder holds a committed Spark write."""
    return _fs_exists(spark, os.path.join(path, COMMIT_MARKER))


def folder_names(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder, sorted; none if it does not exist."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []


def committed_attempt(spark: SparkSession, folder: str) -> str | None:
    """The subfolder of ``folder`` whose write has committed; the first by name if there are several."""
    paths = (os.path.join(folder, name) for name in folder_names(spark, folder))
    return next((path for path in paths if is_committed(spark, path)), None)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Write ``df`` as a new table at ``path`` and return the table read back."""
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return df.sparkSession.read.format(fmt).load(path)


def run_of(df: DataFrame) -> str:
    """The streaming query that a micro-batch belongs to, or ``batch`` outside a stream.

    A query keeps its id as long as it keeps its checkpoint, so batch numbers of
    different jobs are never mistaken for each other.
    """
    return df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"


def new_attempt(folder: str) -> str:
    """A subfolder of ``folder`` that no other attempt uses."""
    return os.path.join(folder, f"attempt-{uuid.uuid4().hex}")


def append_batch_once(
    df: DataFrame,
    folder: str,
    batch_id: int,
    label: str | None = None,
    label_col: str = "label",
) -> bool:
    """Append one batch of results to ``folder``, at most once per job and ``batch_id``.

    Every attempt writes into a folder of its own; if the batch has committed
    before (a retried batch), nothing is written. Returns whether it wrote.
    ``read_batches`` gives every committed batch once.
    """
    target = os.path.join(folder, run_of(df), str(int(batch_id)))
    if committed_attempt(df.sparkSession, target):
        return False
    if label is not None:
        df = df.withColumn(label_col, F.lit(label))
    df.write.mode("errorifexists").parquet(new_attempt(target))
    return True


def read_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of every committed batch of every job; leftovers of failed attempts are not read."""
    batches = [os.path.join(folder, run, b) for run in folder_names(spark, folder)
               for b in folder_names(spark, os.path.join(folder, run))]
    committed = [path for batch in batches if (path := committed_attempt(spark, batch))]
    if not committed:
        raise FileNotFoundError(f"no committed batch in {folder}")
    return spark.read.parquet(*committed)


def route_by_status(
    df: DataFrame,
    folder: str,
    sinks: Mapping[str, Column],
    sink_col: str = "sink",
) -> dict[str, DataFrame]:
    """Split one result into sink tables by condition, in a single write.

    ``sinks`` maps a sink name to its condition; conditions are tried in order
    and a row goes to the first that holds, so no row reaches two sinks. Rows
    matching none are routed to ``unrouted``. The result is written once,
    partitioned by sink; each sink's table is its partition folder.
    """
    expr = None
    for name, cond in sinks.items():
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    routed = df.withColumn(sink_col, expr.otherwise(F.lit("unrouted")))
    routed.write.mode("errorifexists").partitionBy(sink_col).parquet(folder)
    spark = df.sparkSession
    tables = {}
    for name in sinks:
        path = os.path.join(folder, f"{sink_col}={name}")
        if _fs_exists(spark, path):
            tables[name] = spark.read.parquet(path).withColumn(sink_col, F.lit(name))
        else:
            tables[name] = spark.createDataFrame([], routed.schema)
    return tables
