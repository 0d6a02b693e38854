"""Failed-login detectors.

A failure is a row whose ``login_state`` is exactly ``fail``; anything else,
``FAIL`` and NULL included, is a non-failure. Each user's rows are taken in
``(ts, seq)`` order over all their rows, after replays are dropped.

The pair and run detectors look back at most ``within`` seconds, so they run
per (user, time bucket) with context rows (see ``sequences``). The burst
detector is a state machine; it is cut at gaps longer than ``within`` (where
its state always resets) and each piece is scanned in Arrow batches. The
arrival-order detector finds each row's predecessor across seq buckets.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.operators.sequences import (
    BUCKET,
    CONTEXT,
    neighbour_across_buckets,
    prefix_across_buckets,
    with_context,
)
from eventlens.session import new_run_dir
from eventlens.sources.feeds import deliveries
from eventlens.sources.sinks import write_table

BUCKET_S = 900
SEQ_BUCKET = 1 << 16
ALERT_COLUMNS = ("user_id", "first_seq", "last_seq", "first_fail_ts", "last_fail_ts", "fail_count")
BURST_TEXT = "login fail in %ds for %d times"


def login_rows(logins: DataFrame) -> DataFrame:
    """Each attempt once: ``seq, user_id, epoch_s, is_fail``."""
    rows = deliveries(logins.select("seq", "user_id", "login_state", "epoch_s"))
    return rows.select(
        "seq",
        "user_id",
        "epoch_s",
        F.coalesce(F.col("login_state") == F.lit("fail"), F.lit(False)).alias("is_fail"),
    )


def _alerts(df: DataFrame, first_seq, last_seq, first_s, last_s, count) -> DataFrame:
    return df.select(
        "user_id",
        first_seq.alias("first_seq"),
        last_seq.alias("last_seq"),
        F.timestamp_seconds(first_s).alias("first_fail_ts"),
        F.timestamp_seconds(last_s).alias("last_fail_ts"),
        F.lit(count).cast("int").alias("fail_count") if isinstance(count, int) else count.cast("int").alias("fail_count"),
    )


def login_fail_pairs(logins: DataFrame, within_s: int = 2, bucket_s: int = BUCKET_S) -> DataFrame:
    """Every failure whose previous row is a failure at most ``within_s`` earlier (inclusive)."""
    rows = with_context(login_rows(logins), "epoch_s", max(bucket_s, within_s), back_s=within_s)
    w = Window.partitionBy("user_id", BUCKET).orderBy("epoch_s", "seq")
    scanned = rows.select(
        "*",
        F.lag("is_fail").over(w).alias("p_fail"),
        F.lag("epoch_s").over(w).alias("p_s"),
        F.lag("seq").over(w).alias("p_seq"),
    )
    hits = scanned.filter(
        ~F.col(CONTEXT) & F.col("is_fail") & F.col("p_fail") & (F.col("epoch_s") - F.col("p_s") <= within_s)
    )
    return _alerts(hits, F.col("p_seq"), F.col("seq"), F.col("p_s"), F.col("epoch_s"), 2)


def login_fail_pairs_by_arrival(logins: DataFrame, within_s: int = 2, seqs_per_bucket: int = SEQ_BUCKET) -> DataFrame:
    """The pair detector over each user's rows in arrival (``seq``) order.

    A later-arriving older failure gives a negative difference and alerts.
    The predecessor in arrival order can be arbitrarily old, so it is found in
    two levels over seq buckets (see ``sequences.neighbour_across_buckets``).
    """
    rows = login_rows(logins).withColumn("_sb", F.floor(F.col("seq") / seqs_per_bucket).cast("long"))
    linked = neighbour_across_buckets(rows, ["user_id"], "_sb", ["seq"], ["is_fail", "epoch_s", "seq"], "_p")
    scanned = linked.select(
        "*",
        F.col("_p.is_fail").alias("p_fail"),
        F.col("_p.epoch_s").alias("p_s"),
        F.col("_p.seq").alias("p_seq"),
    )
    hits = scanned.filter(
        F.col("is_fail") & F.col("p_fail") & (F.col("epoch_s") - F.col("p_s") <= within_s)
    )
    return _alerts(hits, F.col("p_seq"), F.col("seq"), F.col("p_s"), F.col("epoch_s"), 2)


def consecutive_failures(
    logins: DataFrame, times: int = 3, within_s: int = 5, bucket_s: int = BUCKET_S
) -> DataFrame:
    """Every run of ``times`` adjacent failures with ``last - first < within_s``; runs overlap."""
    if times < 2:
        raise ValueError("times must be at least 2")
    rows = with_context(login_rows(logins), "epoch_s", max(bucket_s, within_s), back_s=within_s)
    w = Window.partitionBy("user_id", BUCKET).orderBy("epoch_s", "seq")
    frame = w.rowsBetween(-(times - 1), Window.currentRow)
    scanned = rows.select(
        "*",
        F.sum(F.col("is_fail").cast("int")).over(frame).alias("fails"),
        F.lag("epoch_s", times - 1).over(w).alias("f_s"),
        F.lag("seq", times - 1).over(w).alias("f_seq"),
    )
    hits = scanned.filter(
        ~F.col(CONTEXT)
        & (F.col("fails") == times)
        & F.col("f_s").isNotNull()
        & (F.col("epoch_s") - F.col("f_s") < within_s)
    )
    return _alerts(hits, F.col("f_seq"), F.col("seq"), F.col("f_s"), F.col("epoch_s"), times)


_BURST_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("first_seq", T.LongType()),
        T.StructField("last_seq", T.LongType()),
        T.StructField("first_s", T.LongType()),
        T.StructField("last_s", T.LongType()),
        T.StructField("fail_count", T.IntegerType()),
    ]
)


class _BurstScan:
    """The burst state machine over rows sorted by (user, piece, ts, seq), across Arrow batches."""

    def __init__(self, within_s: int, min_fails: int):
        self.within_s = within_s
        self.min_fails = min_fails
        self.group = None
        self.open = False
        self.deadline = self.count = 0
        self.first = self.last = (0, 0)
        self.out: list[tuple] = []

    def _close(self) -> None:
        if self.open and self.count >= self.min_fails:
            self.out.append((self.group[0], self.first[0], self.last[0], self.first[1], self.last[1], self.count))
        self.open = False

    def feed(self, users, pieces, ts, seq, fail) -> None:
        for i in range(len(ts)):
            g = (int(users[i]), int(pieces[i]))
            if g != self.group:
                self._close()
                self.group = g
            t, q = int(ts[i]), int(seq[i])
            if self.open and t > self.deadline:
                self._close()
            if self.open:
                if fail[i]:
                    self.count += 1
                    self.last = (q, t)
                else:
                    self.open = False
            elif fail[i]:
                self.open, self.first, self.last, self.count = True, (q, t), (q, t), 1
                self.deadline = t + self.within_s

    def drain(self) -> pd.DataFrame:
        out, self.out = self.out, []
        return pd.DataFrame(out, columns=[f.name for f in _BURST_SCHEMA.fields])


def _scan_partitions(within_s: int, min_fails: int):
    def scan(batches):
        state = _BurstScan(within_s, min_fails)
        for pdf in batches:
            state.feed(
                pdf["user_id"].to_numpy(np.int64),
                pdf["_piece"].to_numpy(np.int64),
                pdf["epoch_s"].to_numpy(np.int64),
                pdf["seq"].to_numpy(np.int64),
                pdf["is_fail"].to_numpy(bool),
            )
            yield state.drain()
        state._close()
        yield state.drain()

    return scan


def login_fail_bursts(logins: DataFrame, within_s: int = 2, min_fails: int = 2) -> DataFrame:
    """Bursts opened by a failure that collect ``min_fails`` failures by the deadline.

    A failure with no open burst opens one with deadline ``ts + within_s``;
    failures at or before the deadline join it, a non-failure at or before it
    cancels it, and the first row past it closes it and is scanned afresh.

    A gap longer than ``within_s`` always resets the machine, so each user's
    rows are cut into pieces at such gaps: gaps are found per (user, time
    bucket) with context rows, and piece numbers are running sums across
    buckets. Pieces are hash-partitioned, sorted within partitions, and
    scanned one partition at a time in Arrow batches.
    """
    rows = with_context(login_rows(logins), "epoch_s", max(BUCKET_S, within_s), back_s=within_s)
    w = Window.partitionBy("user_id", BUCKET).orderBy("epoch_s", "seq")
    gap = (F.col("epoch_s") - F.lag("epoch_s").over(w)) > within_s
    flagged = rows.withColumn("_new", F.coalesce(gap, F.lit(True)).cast("int")).filter(~F.col(CONTEXT))
    flagged = write_table(flagged, new_run_dir(flagged.sparkSession, "login-gaps"))
    pieces = prefix_across_buckets(flagged, ["user_id"], BUCKET, ["epoch_s", "seq"], "_new", "sum", "_piece")
    ordered = (
        pieces.select("user_id", "_piece", "epoch_s", "seq", "is_fail")
        .repartition("user_id", "_piece")
        .sortWithinPartitions("user_id", "_piece", "epoch_s", "seq")
    )
    found = ordered.mapInPandas(_scan_partitions(within_s, min_fails), _BURST_SCHEMA)
    return _alerts(found, F.col("first_seq"), F.col("last_seq"), F.col("first_s"), F.col("last_s"), F.col("fail_count"))


def burst_messages(bursts: DataFrame, within_s: int = 2) -> DataFrame:
    """Warning text for each burst alert: ``user_id, first_seq, fail_count, message``."""
    return bursts.select(
        "user_id",
        "first_seq",
        "fail_count",
        F.format_string(BURST_TEXT, F.lit(within_s), F.col("fail_count")).alias("message"),
    )


def attack_sources(logins: DataFrame, n: int = 10, size_s: int = 3600) -> DataFrame:
    """Addresses with the most failed logins per tumbling window, across all accounts.

    Output: ``window_end, rank, ip, failures, accounts`` for the top ``n``
    addresses, by failures descending, then address.
    """
    rows = deliveries(logins.select("seq", "user_id", "ip", "login_state", "epoch_s")).filter(
        F.col("login_state") == "fail"
    )
    end = (F.floor(F.col("epoch_s") / F.lit(size_s)).cast("long") + 1) * F.lit(size_s)
    per_ip = rows.groupBy(F.timestamp_seconds(end).alias("window_end"), "ip").agg(
        F.count(F.lit(1)).alias("failures"), F.count_distinct("user_id").alias("accounts")
    )
    order = Window.partitionBy("window_end").orderBy(F.col("failures").desc(), F.col("ip"))
    return (
        per_ip.withColumn("rank", F.row_number().over(order).cast("int"))
        .filter(F.col("rank") <= n)
        .select("window_end", "rank", "ip", "failures", "accounts")
    )
