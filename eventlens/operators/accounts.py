"""Accounts that log in from the same addresses, and accounts that were probably taken over."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import HOUR
from eventlens.operators.graph import connected_components
from eventlens.operators.sequences import BUCKET, CONTEXT, bucket_of, prefix_across_buckets, with_context
from eventlens.session import new_run_dir
from eventlens.sources.feeds import deliveries
from eventlens.sources.sinks import write_table


def linked_accounts(logins: DataFrame, state: str = "success") -> DataFrame:
    """``user_id, group_id, accounts, addresses`` of every account with a login in ``state``.

    Accounts with a common address are in one group, and so are those joined by a
    chain of such accounts; ``group_id`` is the smallest of them. Each account is linked to the
    smallest one of its address. So there are as many links as accounts at
    addresses, also where a million accounts share one.
    """
    used = logins.filter(F.col("login_state") == state).select("user_id", "ip").distinct()
    used = write_table(used, new_run_dir(logins.sparkSession, "account-addresses"))
    first = used.groupBy("ip").agg(F.min("user_id").alias("first"))
    links = used.join(first, "ip").select("user_id", "first")
    groups = connected_components(links, "user_id", "first").withColumnRenamed("node", "user_id")
    placed = used.select("user_id").distinct().join(groups, "user_id", "left").select(
        "user_id", F.coalesce("component", "user_id").alias("group_id")
    )
    placed = write_table(placed, new_run_dir(logins.sparkSession, "account-groups"))
    addresses = first.join(placed, first["first"] == placed["user_id"]).groupBy("group_id").agg(F.count("*").alias("addresses"))
    sizes = placed.groupBy("group_id").agg(F.count("*").alias("accounts"))
    return placed.join(sizes.join(addresses, "group_id"), "group_id").select("user_id", "group_id", "accounts", "addresses")


def account_takeovers(
    logins: DataFrame, behavior: DataFrame, times: int = 3, within_s: int = 5, bought_within_s: int = 24 * HOUR
) -> DataFrame:
    """Successful logins directly after a run of failures that raised an alert, with later purchases.

    Returns ``user_id, login_seq, login_ts, ip, fail_count, buys``. A run is alerted if ``times``
    adjacent failures of it span less than ``within_s``. ``fail_count`` counts the whole run, however
    long it is. ``buys`` counts the user's purchases from the login to ``bought_within_s`` later.

    An account under attack for days is scanned hour by hour in different tasks. Each hour leaves
    at most two pieces of runs that may go on in its neighbours; only these are joined per account.
    """
    spark = logins.sparkSession
    rows = deliveries(logins.select("seq", "user_id", "ip", "login_state", "epoch_s"))
    rows = with_context(rows, "epoch_s", HOUR, back_s=within_s)
    in_hour = Window.partitionBy("user_id", BUCKET).orderBy("epoch_s", "seq")
    failed = F.coalesce(F.col("login_state") == "fail", F.lit(False)).cast("int")
    alerted = (F.sum("failed").over(in_hour.rowsBetween(1 - times, 0)) == times) & (
        F.col("epoch_s") - F.lag("epoch_s", times - 1).over(in_hour) < within_s
    )
    rows = rows.withColumn("failed", failed).withColumn("alerts", F.coalesce(alerted, F.lit(False)).cast("int"))
    earlier = in_hour.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.filter(~F.col(CONTEXT)).withColumn("piece", F.coalesce(F.sum(1 - F.col("failed")).over(earlier), F.lit(0)))
    # A piece is a row that isn't a failure with all failures before it, or the failures left at the hour's end.
    end = F.when(F.col("failed") == 0, F.struct("seq", "epoch_s", "ip", F.col("login_state").eqNullSafe("success").alias("success")))
    pieces = rows.groupBy("user_id", BUCKET, "piece").agg(
        F.sum("failed").alias("fail_count"), F.sum("alerts").alias("alerts"), F.max(end).alias("end")
    )
    goes_on = (F.col("piece") == 0) | F.col("end").isNull()
    pieces = write_table(
        pieces.filter(goes_on | (F.col("end.success") & (F.col("alerts") > 0))).withColumn("goes_on", goes_on),
        new_run_dir(spark, "failure-runs"),
    )
    before = Window.partitionBy("user_id").orderBy(BUCKET, "piece").rowsBetween(Window.unboundedPreceding, -1)
    runs = (
        pieces.filter("goes_on").withColumn("run", F.count("end").over(before))
        .groupBy("user_id", "run")
        .agg(F.sum("fail_count").alias("fail_count"), F.sum("alerts").alias("alerts"), F.max("end").alias("end"))
    )
    found = pieces.filter("NOT goes_on").unionByName(runs, allowMissingColumns=True).filter("end.success AND alerts > 0")
    found = write_table(
        found.select("user_id", F.col("end.seq").alias("login_seq"), F.col("end.epoch_s").alias("login_s"), F.col("end.ip").alias("ip"), "fail_count"),
        new_run_dir(spark, "takeovers"),
    )
    buys = deliveries(behavior.filter(F.col("behavior") == "buy").select("seq", "user_id", "epoch_s"))
    counted = _counts_between(found, buys.join(found, "user_id", "left_semi"), bought_within_s)
    return found.join(counted, "login_seq").select(
        "user_id", "login_seq", F.timestamp_seconds("login_s").alias("login_ts"), "ip", "fail_count", "buys"
    )


def _counts_between(found: DataFrame, buys: DataFrame, within_s: int) -> DataFrame:
    """``login_seq, buys``: purchases from each login to ``within_s`` later, both ends included.

    It is the running number of purchases at the end less that before the login, so no
    login is paired with its purchases.
    """
    edge = F.inline(F.array(
        F.struct(F.col("login_s").alias("epoch_s"), F.lit(0).alias("place")),
        F.struct((F.col("login_s") + within_s).alias("epoch_s"), F.lit(2).alias("place")),
    ))
    edges = found.select("user_id", F.col("login_seq").alias("seq"), edge)
    events = edges.unionByName(buys.select("user_id", "seq", "epoch_s", F.lit(1).alias("place")))
    events = write_table(events.withColumn("hour", bucket_of("epoch_s", HOUR)), new_run_dir(found.sparkSession, "logins-and-buys"))
    is_buy = (F.col("place") == 1).cast("long")
    running = prefix_across_buckets(events, ["user_id"], "hour", ["epoch_s", "place", "seq"], is_buy, "sum", "so_far")
    return running.filter("place <> 1").groupBy(F.col("seq").alias("login_seq")).agg(
        F.sum(F.when(F.col("place") == 2, F.col("so_far")).otherwise(-F.col("so_far"))).alias("buys")
    )
