"""Jobs over the order and receipt feeds: timeouts, reconciliation and the funnel."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import filters, orders, payments
from eventlens.session import new_run_dir, use_utc
from eventlens.sources.feeds import ORDERS, RECEIPTS, load_feed
from eventlens.sources.sinks import append_batch_once, read_batches, route_by_status as route, write_table


def _orders(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return load_feed(spark, base_dir, ORDERS)


def _pays_and_receipts(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    pays = payments.payment_rows(_orders(spark, base_dir))
    receipts = payments.receipt_rows(load_feed(spark, base_dir, RECEIPTS))
    return pays, receipts


def order_payment_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each create paid within 15 minutes or timed out; the two go to separate tables."""
    status = orders.order_payment_status(_orders(spark, base_dir))
    run = new_run_dir(spark, "order_payment_status")
    tables = route(status, run, {"paid_orders": F.col("status") == "paid", "order_timeouts": F.col("status") == "timeout"})
    return tables["paid_orders"].unionByName(tables["order_timeouts"]).drop("sink")


def order_timeouts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Creates not paid within 15 minutes, with their deadline."""
    return orders.order_timeouts(_orders(spark, base_dir))


def route_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order statuses routed to a paid table and a timeout table in one write."""
    status = orders.order_payment_status(_orders(spark, base_dir)).select("create_seq", "order_id", "status")
    run = new_run_dir(spark, "route_by_status")
    tables = route(status, run, {"paid_orders": F.col("status") == "paid", "order_timeouts": F.col("status") == "timeout"})
    return tables["paid_orders"].unionByName(tables["order_timeouts"]).select("create_seq", "order_id", "status", "sink")


def write_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order timeouts appended to a results folder with the label ``timeout``; a retry adds nothing."""
    timeouts = orders.order_timeouts(_orders(spark, base_dir)).select("create_seq", "order_id", "deadline")
    folder = os.path.join(new_run_dir(spark, "write_results"), "results")
    append_batch_once(timeouts, folder, 0, label="timeout")
    append_batch_once(timeouts, folder, 0, label="timeout")
    return read_batches(spark, folder).select("create_seq", "order_id", "deadline", "label")


def valid_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pay events carrying a transaction id."""
    return filters.valid_payments(_orders(spark, base_dir))


def interval_join_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments paired with receipts from 3 s before to 5 s after, written as a table."""
    pays, receipts = _pays_and_receipts(spark, base_dir)
    pairs = payments.interval_join(pays, receipts, -3, 5)
    return write_table(pairs, new_run_dir(spark, "interval_join_payments"))


def reconcile_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-to-one reconciliation; matched pairs and each kind of leftover go to their own table."""
    pays, receipts = _pays_and_receipts(spark, base_dir)
    result = payments.reconcile(pays, receipts, 5)
    run = new_run_dir(spark, "reconcile_payments")
    tables = route(
        result,
        run,
        {s: F.col("status") == s for s in ("matched", "unmatched_pay", "unmatched_receipt")},
        sink_col="output",
    )
    out = tables["matched"].unionByName(tables["unmatched_pay"]).unionByName(tables["unmatched_receipt"])
    return out.select("status", "tx_id", "pay_seq", "receipt_seq", "pay_ts", "receipt_ts")


def unmatched_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments left without a receipt by the reconciliation."""
    pays, receipts = _pays_and_receipts(spark, base_dir)
    result = payments.reconcile(pays, receipts, 5)
    return result.filter(F.col("status") == "unmatched_pay").select("pay_seq", "tx_id", "pay_ts")


def unmatched_receipts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receipts left without a payment by the reconciliation."""
    pays, receipts = _pays_and_receipts(spark, base_dir)
    result = payments.reconcile(pays, receipts, 5)
    return result.filter(F.col("status") == "unmatched_receipt").select("receipt_seq", "tx_id", "receipt_ts")


def payment_funnel_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day of creation: creates, paid, timeouts, and paid orders with a receipt."""
    feed = _orders(spark, base_dir)
    status = orders.order_payment_status(feed)
    pays, receipts = _pays_and_receipts(spark, base_dir)
    receipted = payments.interval_join(pays, receipts, -3, 5).select("pay_seq").distinct()
    receipted = receipted.withColumns({"has_receipt": F.lit(True), "spread": F.lit(0).cast("long")})
    # Timed-out orders have no pay_seq; their own numbers keep them from meeting in one task.
    status = status.withColumn("spread", F.when(F.col("pay_seq").isNull(), F.col("create_seq")).otherwise(0))
    joined = status.join(receipted, ["pay_seq", "spread"], "left")
    return joined.groupBy(F.to_date("create_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("creates"),
        F.count(F.when(F.col("status") == "paid", True)).alias("paid"),
        F.count(F.when(F.col("status") == "timeout", True)).alias("timeouts"),
        F.count(F.when((F.col("status") == "paid") & F.col("has_receipt"), True)).alias("receipted"),
    )


def order_payment_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day of creation, exact quantiles of the seconds that paid orders took."""
    return orders.payment_latency(_orders(spark, base_dir))


def refund_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments that settle no open order, with the reason and whether the provider confirmed them."""
    return orders.refund_candidates(_orders(spark, base_dir), load_feed(spark, base_dir, RECEIPTS))
