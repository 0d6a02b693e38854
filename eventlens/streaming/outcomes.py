"""Streams on which every event gets one outcome: payments and receipts, and orders.

Both jobs take the events of a key in time order with a few events left open, and a
later event or the passing of time decides what becomes of those. Rows reach a stream
in another order, so a key's rows are held until the watermark has passed them. They
are then taken in order, and a timer wakes the key for rows that are still held
and for events whose time runs out. Only held rows and open events are kept.

Each outcome is written to its own table, once, also after restarts.
"""

from __future__ import annotations

import pickle
from abc import abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from eventlens.operators.filters import is_valid_payment
from eventlens.sources.sinks import append_batch_once, folder_names, read_batches
from eventlens.streaming.clicks import ROCKSDB, store_table, stored_table

SAFE_DELAY = "6 hours"


class Event(NamedTuple):
    """An event of one key; events are scanned by time, then ``rank``, then ``seq``."""

    s: int
    rank: int
    seq: int
    kind: str
    tx_id: str | None


#: Groups that the keys are dealt into. A call of a processor costs far more than an event, so each scans all keys of a group.
KEY_GROUPS = 64


class InTimeOrder(StatefulProcessor):
    """Scans the events of each key of a group in order once the watermark has passed them."""

    #: Seconds after an event in which a later one can decide it.
    reach_s: int
    #: Names of the output columns.
    columns: Sequence[str]

    @abstractmethod
    def meet(self, key: str, waiting: list[Event], event: Event) -> tuple[list[tuple], list[Event]]:
        """Outcomes that an event brings about, and the events that are open after it."""

    @abstractmethod
    def expire(self, key: str, event: Event) -> tuple:
        """The outcome of an open event whose time has run out."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        # By key: events that the watermark hasn't passed, and open ones.
        self.events = handle.getValueState("events", "by_key binary")

    def _scan(self, watermark_ms: int, new: Iterable[tuple[str, Event]]) -> Iterator[pd.DataFrame]:
        events = pickle.loads(self.events.get()[0]) if self.events.exists() else {}
        for key, event in new:
            events.setdefault(key, (set(), []))[0].add(event)
        outcomes, left, wake_s = [], {}, []
        for key, (held, waiting) in events.items():
            for event in sorted(e for e in held if e.s * 1000 <= watermark_ms):
                found, waiting = self.meet(key, waiting, event)
                outcomes += found
            outcomes += [self.expire(key, e) for e in waiting if (e.s + self.reach_s) * 1000 <= watermark_ms]
            waiting = [e for e in waiting if (e.s + self.reach_s) * 1000 > watermark_ms]
            held = {e for e in held if e.s * 1000 > watermark_ms}
            if held or waiting:
                left[key] = held, waiting
                wake_s.append(min([e.s for e in held] + [e.s + self.reach_s for e in waiting]))
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        if left:
            self.events.update((pickle.dumps(left),))
            self.handle.registerTimer(1000 * min(wake_s))
        else:
            self.events.clear()
        if outcomes:
            yield pd.DataFrame(outcomes, columns=self.columns, dtype=object)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        fields = (zip(*(batch[name].tolist() for name in ("key", *Event._fields)), strict=True) for batch in rows)
        new = ((name, Event(*values)) for batch in fields for name, *values in batch)
        yield from self._scan(timerValues.getCurrentWatermarkInMs(), new)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self._scan(timerValues.getCurrentWatermarkInMs(), ())

    def close(self) -> None:
        pass


def _outcomes(events: DataFrame, processor: StatefulProcessor, schema: str) -> DataFrame:
    groups = events.withColumn("key_group", F.pmod(F.xxhash64("key"), F.lit(KEY_GROUPS))).groupBy("key_group")
    return groups.transformWithStateInPandas(processor, schema, "Append", "EventTime")


class Reconciliation(InTimeOrder):
    """Matches payments and receipts of one transaction one to one; at most one event waits."""

    columns = ("status", "tx_id", "pay_seq", "receipt_seq", "pay_s", "receipt_s")

    def __init__(self, wait_s: int):
        self.reach_s = wait_s

    def expire(self, key, event):
        if event.kind == "pay":
            return "unmatched_pay", key, event.seq, None, event.s, None
        return "unmatched_receipt", key, None, event.seq, None, event.s

    def meet(self, key, waiting, event):
        if not waiting:
            return [], [event]
        other = waiting[0]
        if other.kind == event.kind or event.s - other.s > self.reach_s:
            return [self.expire(key, other)], [event]
        pay, receipt = (event, other) if event.kind == "pay" else (other, event)
        return [("matched", key, pay.seq, receipt.seq, pay.s, receipt.s)], []


class OrderStatus(StatefulProcessor):
    """Finds the first pay after each create of an order, and whether it comes in time.

    Nothing but the first later pay matters to a create, so all orders of a group are decided at once on columns.
    """

    columns = ("order_id", "create_seq", "create_s", "status", "pay_seq", "pay_s", "tx_id")

    def __init__(self, within_s: int):
        self.reach_s = within_s - 1

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        # Events that the watermark hasn't passed, and open creates.
        self.events = handle.getValueState("events", "table binary")

    def _decide(self, watermark_ms: int, new: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fresh = [batch[["key", "s", "seq", "kind", "tx_id"]].astype({"key": "int64"}) for batch in new]
        events = pd.concat([*stored_table(self.events), *fresh], ignore_index=True).drop_duplicates("seq")
        events = events.sort_values(["key", "s", "seq"], ignore_index=True)
        key, s, is_pay = events["key"].to_numpy(), events["s"].to_numpy(), (events["kind"] == "pay").to_numpy()
        place, n, is_past = np.arange(len(events)), len(events), s * 1000 <= watermark_ms
        next_pay = np.minimum.accumulate(np.where(is_pay, place, n)[::-1])[::-1]
        pay = np.minimum(next_pay, n - 1)
        is_met = ~is_pay & (next_pay < n) & (key[pay] == key) & is_past[pay]
        is_paid = is_met & (s[pay] - s <= self.reach_s)
        is_decided = is_met | (~is_pay & ((s + self.reach_s) * 1000 <= watermark_ms))
        is_kept = np.where(is_pay, ~is_past, ~is_decided)
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        store_table(self.events, events[is_kept])
        if is_kept.any():
            self.handle.registerTimer(1000 * int(np.where(is_past, s + self.reach_s, s)[is_kept].min()))
        if is_decided.any():
            creates, pays = events[is_decided], events.iloc[pay[is_decided]].reset_index(drop=True)
            paid = is_paid[is_decided]
            found = [creates["key"], creates["seq"], creates["s"], np.where(paid, "paid", "timeout")]
            found += [pays[name].astype(object).where(paid, None) for name in ("seq", "s", "tx_id")]
            yield pd.DataFrame({name: np.asarray(values, dtype=object) for name, values in zip(self.columns, found, strict=True)})

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        yield from self._decide(timerValues.getCurrentWatermarkInMs(), rows)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        if self.events.exists():
            yield from self._decide(timerValues.getCurrentWatermarkInMs(), ())

    def close(self) -> None:
        pass


def reconciliation_stream(orders: DataFrame, receipts: DataFrame, wait_s: int = 5, delay: str = SAFE_DELAY) -> DataFrame:
    """Matched and unmatched payments and receipts of two streams, with the rules of the batch job ``reconcile``.

    ``status`` is ``matched``, ``unmatched_pay`` or ``unmatched_receipt``. The
    slower stream's watermark decides.
    """
    orders.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    sides = (
        (orders.filter(is_valid_payment()), 0, "pay"),
        (receipts, 1, "receipt"),
    )
    pays, recs = (
        side.select(
            "tx_id", "ts", F.unix_seconds("ts").alias("s"), F.lit(rank).alias("rank"), "seq", F.lit(kind).alias("kind")
        ).withWatermark("ts", delay)
        for side, rank, kind in sides
    )
    events = pays.unionByName(recs).select(F.col("tx_id").alias("key"), "*")
    schema = "status string, tx_id string, pay_seq long, receipt_seq long, pay_s long, receipt_s long"
    found = _outcomes(events, Reconciliation(wait_s), schema)
    return found.select(
        "status", "tx_id", "pay_seq", "receipt_seq",
        F.timestamp_seconds("pay_s").alias("pay_ts"), F.timestamp_seconds("receipt_s").alias("receipt_ts"),
    )


def order_status_stream(orders: DataFrame, within_s: int = 900, delay: str = SAFE_DELAY) -> DataFrame:
    """Paid and timed-out orders of a stream, with the rules of the batch job ``order_payment_status``."""
    orders.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    events = orders.filter(F.col("event_type").isin("create", "pay")).select(
        F.col("order_id").alias("key"), "ts", F.unix_seconds("ts").alias("s"), "seq", F.col("event_type").alias("kind"), "tx_id"
    )
    schema = "order_id long, create_seq long, create_s long, status string, pay_seq long, pay_s long, tx_id string"
    found = _outcomes(events.withWatermark("ts", delay), OrderStatus(within_s), schema)
    return found.select(
        "order_id",
        "create_seq",
        F.timestamp_seconds("create_s").alias("create_ts"),
        F.timestamp_seconds(F.col("create_s") + within_s).alias("deadline"),
        "status",
        "pay_seq",
        F.timestamp_seconds("pay_s").alias("pay_ts"),
        "tx_id",
    )


def status_tables_handler(folder: str, statuses: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """A micro-batch handler that appends the rows of each status to a table of its own, once per batch.

    A batch that stopped between two tables is tried again; the tables that have it already don't change.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for status in statuses:
                append_batch_once(batch.filter(F.col("status") == status), f"{folder}/{status}", batch_id)
        finally:
            batch.unpersist()

    return handle


def status_table(spark: SparkSession, folder: str, status: str | None = None) -> DataFrame:
    """The rows of one status, or of all."""
    if status:
        return read_batches(spark, f"{folder}/{status}")
    first, *others = (read_batches(spark, f"{folder}/{name}") for name in folder_names(spark, folder))
    for other in others:
        first = first.unionByName(other)
    return first
