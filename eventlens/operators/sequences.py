"""Keyed scans over time-ordered rows, split into time buckets.

A detector that looks back (or ahead) at most ``reach`` seconds does not need
a key's whole history in one task. Rows are cut into fixed time buckets per
key, and the rows within ``reach`` of a bucket's edge are copied into the
neighbouring bucket as context. Window functions then run per (key, bucket):
a hot key is spread over as many tasks as it has busy buckets, and only
``reach / bucket`` of the rows are copied. Context rows are marked and never
produce output themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"
CONTEXT = "_context"


def bucket_of(epoch_s, bucket_s: int) -> Column:
    c = F.col(epoch_s) if isinstance(epoch_s, str) else epoch_s
    return F.floor(c / F.lit(bucket_s)).cast("long")


def with_context(
    df: DataFrame,
    epoch_s: str,
    bucket_s: int,
    back_s: int = 0,
    ahead_s: int = 0,
    ahead_rows: Column | None = None,
) -> DataFrame:
    """Assign rows to time buckets, copying edge rows into neighbours as context.

    With ``back_s``, rows in the last ``back_s`` seconds of a bucket are also
    context of the next bucket (for look-back). With ``ahead_s``, rows in the
    first ``ahead_s`` seconds of a bucket are also context of the previous one
    (for look-ahead); ``ahead_rows`` restricts which rows are copied ahead.
    Both reaches must not exceed ``bucket_s``.
    """
    if back_s > bucket_s or ahead_s > bucket_s:
        raise ValueError("context reach must not exceed the bucket size")
    b = bucket_of(epoch_s, bucket_s)
    t = F.col(epoch_s)
    entries = [F.struct(b.alias(BUCKET), F.lit(False).alias(CONTEXT))]
    if back_s > 0:
        entries.append(
            F.when(t >= (b + 1) * bucket_s - back_s, F.struct((b + 1).alias(BUCKET), F.lit(True).alias(CONTEXT)))
        )
    if ahead_s > 0:
        cond = t < b * bucket_s + ahead_s
        if ahead_rows is not None:
            cond = cond & ahead_rows
        entries.append(F.when(cond, F.struct((b - 1).alias(BUCKET), F.lit(True).alias(CONTEXT))))
    copies = F.filter(F.array(*entries), lambda e: e.isNotNull())
    return df.select("*", F.inline(copies))


# Scans whose reach is not bounded in time -------------------------------
#
# A running aggregate, or the previous / next row, over a key's whole history
# is computed in two levels: within (key, bucket) partitions by a window, and
# across buckets from a per-(key, bucket) summary with one row per bucket,
# joined back. ``bucket`` must not decrease along ``order``. A hot key is then
# sorted bucket by bucket in many tasks, and its summary has one row per
# bucket.


def prefix_across_buckets(
    df: DataFrame, keys: list[str], bucket: str, order: list[str], value, how: str, out: str
) -> DataFrame:
    """Add ``out``, the inclusive running ``sum`` or ``max`` of ``value`` per key in ``order``."""
    agg = {"sum": F.sum, "max": F.max}[how]
    v = F.col(value) if isinstance(value, str) else value
    inside = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    scanned = df.withColumn("_v", v).withColumn("_in", agg("_v").over(inside))
    # Already partitioned by (key, bucket): the summary needs no shuffle of the rows.
    per_bucket = scanned.groupBy(*keys, bucket).agg(agg("_v").alias("_bucket_total"))
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    prior = per_bucket.select(*keys, bucket, agg("_bucket_total").over(before).alias("_prior"))
    joined = scanned.join(prior, [*keys, bucket], "left")
    if how == "sum":
        total = F.coalesce(F.col("_prior"), F.lit(0)) + F.col("_in")
    else:
        total = F.greatest(F.col("_prior"), F.col("_in"))
    return joined.withColumn(out, total).drop("_v", "_in", "_prior")


def neighbour_across_buckets(
    df: DataFrame, keys: list[str], bucket: str, order: list[str], cols: list[str], out: str, previous: bool = True
) -> DataFrame:
    """Add ``out``, a struct of ``cols`` from the previous (or next) row of the key in ``order``."""
    payload = F.struct(*[F.col(c) for c in cols])
    rank = F.struct(*[F.col(c) for c in order])
    inside = Window.partitionBy(*keys, bucket).orderBy(*order)
    near = F.lag(payload).over(inside) if previous else F.lead(payload).over(inside)
    scanned = df.withColumn("_near", near)
    edge = (F.max_by if previous else F.min_by)(payload, rank)
    per_bucket = scanned.groupBy(*keys, bucket).agg(edge.alias("_edge"))
    across = Window.partitionBy(*keys).orderBy(bucket)
    other = F.lag("_edge").over(across) if previous else F.lead("_edge").over(across)
    prior = per_bucket.select(*keys, bucket, other.alias("_other"))
    joined = scanned.join(prior, [*keys, bucket], "left")
    return joined.withColumn(out, F.coalesce(F.col("_near"), F.col("_other"))).drop("_near", "_other")
