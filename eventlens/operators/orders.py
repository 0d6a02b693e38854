"""Order payment detection: paid within the limit, or timed out.

Each order's rows are taken in ``(ts, seq)`` order. A create is paid by the
first later pay of its order if that pay comes less than ``within_s`` after
it; otherwise it times out, and a later pay does not undo that. Only pays up
to ``within_s`` ahead can matter, so the scan runs per (order, time bucket)
with the first ``within_s`` of each next bucket's pays as context.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.filters import is_valid_payment
from eventlens.operators.sequences import BUCKET, CONTEXT, with_context
from eventlens.session import new_run_dir
from eventlens.sources.feeds import deliveries
from eventlens.sources.sinks import write_table

PAY_LIMIT_S = 900
BUCKET_S = 3600


def order_rows(orders: DataFrame) -> DataFrame:
    """Each order event once: ``seq, order_id, event_type, tx_id, epoch_s``."""
    return deliveries(orders.select("seq", "order_id", "event_type", "tx_id", "epoch_s"))


def order_payment_status(orders: DataFrame, within_s: int = PAY_LIMIT_S, bucket_s: int = BUCKET_S) -> DataFrame:
    """One row per create: ``order_id, create_seq, create_ts, deadline, status, pay_seq, pay_ts, tx_id``.

    ``status`` is ``paid`` (with the paying event) or ``timeout`` (pay columns NULL).
    """
    rows = order_rows(orders).filter(F.col("event_type").isin("create", "pay"))
    is_pay = F.col("event_type") == F.lit("pay")
    rows = with_context(rows, "epoch_s", max(bucket_s, within_s), ahead_s=within_s, ahead_rows=is_pay)
    later_first = (
        Window.partitionBy("order_id", BUCKET)
        .orderBy(F.col("epoch_s").desc(), F.col("seq").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    pay = F.struct(F.col("epoch_s").alias("s"), F.col("seq").alias("seq"), F.col("tx_id").alias("tx_id"))
    scanned = rows.select(
        "*", F.last(F.when(is_pay, pay), ignorenulls=True).over(later_first).alias("next_pay")
    )
    creates = scanned.filter(~F.col(CONTEXT) & (F.col("event_type") == F.lit("create")))
    paid = F.col("next_pay").isNotNull() & (F.col("next_pay.s") - F.col("epoch_s") < within_s)
    return creates.select(
        "order_id",
        F.col("seq").alias("create_seq"),
        F.timestamp_seconds("epoch_s").alias("create_ts"),
        F.timestamp_seconds(F.col("epoch_s") + within_s).alias("deadline"),
        F.when(paid, F.lit("paid")).otherwise(F.lit("timeout")).alias("status"),
        F.when(paid, F.col("next_pay.seq")).alias("pay_seq"),
        F.when(paid, F.timestamp_seconds(F.col("next_pay.s"))).alias("pay_ts"),
        F.when(paid, F.col("next_pay.tx_id")).alias("tx_id"),
    )


def order_timeouts(orders: DataFrame, within_s: int = PAY_LIMIT_S) -> DataFrame:
    """Creates not paid in time: ``order_id, create_seq, create_ts, deadline``."""
    status = order_payment_status(orders, within_s)
    return status.filter(F.col("status") == "timeout").select("order_id", "create_seq", "create_ts", "deadline")


def payment_latency(orders: DataFrame, within_s: int = PAY_LIMIT_S) -> DataFrame:
    """``day, paid, p50_s, p90_s, p99_s`` of paid orders by their day of creation.

    A quantile is the smallest delay that so many of the day's delays don't exceed. Delays are
    whole seconds below the limit, so a day's counts by delay are a small table.
    """
    paid = order_payment_status(orders, within_s).filter(F.col("status") == "paid").select(
        F.to_date("create_ts").alias("day"), (F.unix_seconds("pay_ts") - F.unix_seconds("create_ts")).alias("delay_s")
    )
    quantile = "percentile_disc({}) WITHIN GROUP (ORDER BY delay_s)"
    return paid.groupBy("day").agg(
        F.count("*").alias("paid"),
        *[F.expr(quantile.format(q)).cast("long").alias(name) for name, q in (("p50_s", 0.5), ("p90_s", 0.9), ("p99_s", 0.99))],
    )


def refund_candidates(orders: DataFrame, receipts: DataFrame, within_s: int = PAY_LIMIT_S, bucket_s: int = BUCKET_S) -> DataFrame:
    """Payments with a transaction id that pay no create: ``pay_seq, order_id, tx_id, pay_ts, reason, confirmed``.

    ``reason`` is ``no_create`` without an earlier create of the order, ``repeated`` if an
    earlier one was paid, else ``late``. ``confirmed`` tells whether a receipt has the transaction id.

    A payment pays a create exactly if the row before it, among the order's creates and payments, is a
    create less than ``within_s`` older. So one look back decides it, and the reason
    follows from the order's first create and first paying event.
    """
    spark = orders.sparkSession
    rows = order_rows(orders).filter(F.col("event_type").isin("create", "pay"))
    rows = with_context(rows, "epoch_s", max(bucket_s, within_s), back_s=within_s)
    in_bucket = Window.partitionBy("order_id", BUCKET).orderBy("epoch_s", "seq")
    pays = (
        (F.col("event_type") == "pay")
        & (F.lag("event_type").over(in_bucket) == "create")
        & (F.col("epoch_s") - F.lag("epoch_s").over(in_bucket) < within_s)
    )
    judged = rows.withColumn("pays", F.coalesce(pays, F.lit(False))).filter(~F.col(CONTEXT))
    judged = write_table(
        judged.select("order_id", "seq", "epoch_s", "event_type", "tx_id", "pays"), new_run_dir(spark, "judged-payments")
    )
    at = F.struct("epoch_s", "seq")
    firsts = write_table(
        judged.groupBy("order_id").agg(
            F.min(F.when(F.col("event_type") == "create", at)).alias("first_create"), F.min(F.when(F.col("pays"), at)).alias("first_paid")
        ),
        new_run_dir(spark, "first-payments"),
    )
    known = write_table(receipts.select("tx_id").distinct().withColumn("confirmed", F.lit(True)), new_run_dir(spark, "receipted"))
    reason = (
        F.when(F.col("first_paid") < at, "repeated").when(F.col("first_create") < at, "late").otherwise("no_create")
    )
    return (
        judged.filter(is_valid_payment() & ~F.col("pays"))
        .join(firsts, "order_id")
        .join(known, "tx_id", "left")
        .select(
            F.col("seq").alias("pay_seq"), "order_id", "tx_id", F.timestamp_seconds("epoch_s").alias("pay_ts"),
            reason.alias("reason"), F.coalesce("confirmed", F.lit(False)).alias("confirmed"),
        )
    )
