"""Payments and provider receipts: interval join and one-to-one reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.filters import valid_payments
from eventlens.operators.sequences import BUCKET, CONTEXT, prefix_across_buckets, with_context
from eventlens.session import new_run_dir
from eventlens.sources.feeds import deliveries
from eventlens.sources.sinks import write_table

JOIN_BUCKET_S = 3600
RECONCILE_BUCKET_S = 3600


def payment_rows(orders: DataFrame) -> DataFrame:
    """Valid payments once: ``pay_seq, order_id, tx_id, pay_s``."""
    return valid_payments(orders).select(
        F.col("seq").alias("pay_seq"), "order_id", "tx_id", F.unix_seconds("ts").alias("pay_s")
    )


def receipt_rows(receipts: DataFrame) -> DataFrame:
    """Receipts once: ``receipt_seq, tx_id, pay_channel, receipt_s``."""
    return deliveries(receipts.select("seq", "tx_id", "pay_channel", "epoch_s")).select(
        F.col("seq").alias("receipt_seq"), "tx_id", "pay_channel", F.col("epoch_s").alias("receipt_s")
    )


def interval_join(
    pays: DataFrame,
    receipts: DataFrame,
    lower_s: int = -3,
    upper_s: int = 5,
    bucket_s: int = JOIN_BUCKET_S,
) -> DataFrame:
    """Every (payment, receipt) pair of one tx_id with ``pay + lower <= receipt <= pay + upper``.

    The equi-join key is the tx_id plus a time bucket of the receipt; each
    payment is sent to the one or two buckets its bound touches, so a busy
    tx_id is spread over time and each pair is found once.
    """
    if upper_s - lower_s > bucket_s:
        raise ValueError("join bound wider than the bucket")
    p = pays.select(
        "*",
        F.explode(
            F.sequence(
                F.floor((F.col("pay_s") + lower_s) / bucket_s).cast("long"),
                F.floor((F.col("pay_s") + upper_s) / bucket_s).cast("long"),
            )
        ).alias("_b"),
    )
    r = receipts.withColumn("_b", F.floor(F.col("receipt_s") / bucket_s).cast("long"))
    joined = p.join(r, ["tx_id", "_b"]).filter(
        F.col("receipt_s").between(F.col("pay_s") + lower_s, F.col("pay_s") + upper_s)
    )
    return joined.select(
        "tx_id",
        "pay_seq",
        "receipt_seq",
        "order_id",
        F.timestamp_seconds("pay_s").alias("pay_ts"),
        F.timestamp_seconds("receipt_s").alias("receipt_ts"),
        "pay_channel",
    )


def reconcile(pays: DataFrame, receipts: DataFrame, wait_s: int = 5, bucket_s: int = RECONCILE_BUCKET_S) -> DataFrame:
    """One-to-one matching of payments and receipts per tx_id.

    Events of a tx_id are scanned by time, payments before receipts at equal
    time, ``seq`` within a side; at most one event waits. An event matches the
    waiting one when it is of the other side and at most ``wait_s`` later;
    otherwise the waiting one is unmatched and the new one waits. So an event
    matches its predecessor exactly when they qualify and the predecessor did
    not itself match; within a run of qualifying neighbours, matches alternate,
    which window functions compute from each event's position in its run.
    Runs never span a gap longer than ``wait_s``, so the windows run per
    (tx_id, piece between such gaps), and a busy tx_id is spread over pieces.

    Returns ``status, tx_id, pay_seq, receipt_seq, pay_ts, receipt_ts`` with
    status ``matched``, ``unmatched_pay`` or ``unmatched_receipt``.
    """
    events = pays.select(
        "tx_id", F.lit(0).alias("side"), F.col("pay_seq").alias("seq"), F.col("pay_s").alias("s")
    ).unionByName(
        receipts.select(
            "tx_id", F.lit(1).alias("side"), F.col("receipt_seq").alias("seq"), F.col("receipt_s").alias("s")
        )
    )
    order = ["s", "side", "seq"]
    # A gap longer than the wait expires whatever waits, so the scan restarts there:
    # cut each tx_id into pieces at such gaps, found per hour bucket with context rows.
    framed = with_context(events, "s", max(bucket_s, wait_s), back_s=wait_s)
    near = Window.partitionBy("tx_id", BUCKET).orderBy(*order)
    gap = F.col("s") - F.lag("s").over(near) > wait_s
    flagged = framed.withColumn("_new", F.coalesce(gap, F.lit(True)).cast("int")).filter(~F.col(CONTEXT))
    flagged = write_table(flagged, new_run_dir(flagged.sparkSession, "payments-and-receipts"))
    pieces = prefix_across_buckets(flagged, ["tx_id"], BUCKET, order, "_new", "sum", "_piece")
    events = pieces.select("tx_id", "side", "seq", "s", "_piece")
    w = Window.partitionBy("tx_id", "_piece").orderBy(*order)
    qualifies = (
        (F.lag("side").over(w) != F.col("side")) & (F.col("s") - F.lag("s").over(w) <= wait_s)
    )
    step1 = events.select(
        "*",
        F.coalesce(qualifies, F.lit(False)).alias("q"),
        F.row_number().over(w).alias("pos"),
        F.lag("seq").over(w).alias("p_seq"),
        F.lag("s").over(w).alias("p_s"),
    )
    run_start = F.max(F.when(~F.col("q"), F.col("pos"))).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    step2 = step1.withColumn("matched", F.col("q") & ((F.col("pos") - run_start) % 2 == 1))
    step3 = step2.withColumn("next_matched", F.coalesce(F.lead("matched").over(w), F.lit(False)))

    is_pay = F.col("side") == 0
    pairs = step3.filter("matched").select(
        F.lit("matched").alias("status"),
        "tx_id",
        F.when(is_pay, F.col("seq")).otherwise(F.col("p_seq")).alias("pay_seq"),
        F.when(is_pay, F.col("p_seq")).otherwise(F.col("seq")).alias("receipt_seq"),
        F.timestamp_seconds(F.when(is_pay, F.col("s")).otherwise(F.col("p_s"))).alias("pay_ts"),
        F.timestamp_seconds(F.when(is_pay, F.col("p_s")).otherwise(F.col("s"))).alias("receipt_ts"),
    )
    left = step3.filter(~F.col("matched") & ~F.col("next_matched")).select(
        F.when(is_pay, F.lit("unmatched_pay")).otherwise(F.lit("unmatched_receipt")).alias("status"),
        "tx_id",
        F.when(is_pay, F.col("seq")).alias("pay_seq"),
        F.when(~is_pay, F.col("seq")).alias("receipt_seq"),
        F.when(is_pay, F.timestamp_seconds("s")).alias("pay_ts"),
        F.when(~is_pay, F.timestamp_seconds("s")).alias("receipt_ts"),
    )
    return pairs.unionByName(left)
