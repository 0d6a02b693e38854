"""Click-fraud capping on a stream, feeding province counts per sliding hour.

Clicks are numbered by (user, ad, UTC+8 day). A stateful processor holds
clicks until the watermark passes them and releases them in
``(ts, seq)`` order, numbering them; the first ``cap`` pass, and click
``cap + 1`` raises the key's warning. An event-time timer on the earliest held
click releases quiet keys, and one at the day's end clears its keys. The
processor's output keeps ``ts`` as its event time, so passed clicks feed a
watermarked window count in the same query. Released clicks are always newer
than the previous batch's watermark, so none is late for its windows. A click that is
delivered again meets its first copy among the held ones, or comes behind the
watermark, where Spark drops it.
"""

from __future__ import annotations

import io
import os
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle, ValueState

from eventlens.functions.time import local_day
from eventlens.operators.fraud import CAP, DAY_OFFSET_S, WARNING_TEXT
from eventlens.sources.sinks import append_batch_once

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

COUNTS, WARNINGS = "province_counts", "warnings"

RELEASED = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("ad_id", T.LongType()),
        T.StructField("province", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("click_no", T.IntegerType()),
    ]
)


#: Groups that the keys are dealt into. A call of the processor costs far more than a click, so each numbers all keys of a group.
KEY_GROUPS = 64
KEY = ["user_id", "ad_id", "day"]
NO_CLICKS = pd.DataFrame({name: pd.Series(dtype="object" if name == "province" else "int64") for name in ("seq", *KEY, "province", "epoch_s")})


def stored_table(state: ValueState) -> list[pd.DataFrame]:
    """The table that a state holds, if any."""
    return [pd.read_feather(io.BytesIO(state.get()[0]))] if state.exists() else []


def store_table(state: ValueState, table: pd.DataFrame) -> None:
    """Keep a table as one value: thousands of rows then cost one call. An empty table takes no state."""
    if len(table):
        table.reset_index(drop=True).to_feather(packed := io.BytesIO())
        state.update((packed.getvalue(),))
    else:
        state.clear()


class ClickCap(StatefulProcessor):
    """Numbers the clicks of each key of a group in ``(ts, seq)`` order as the watermark passes them."""

    def __init__(self, cap: int = CAP, offset_s: int = DAY_OFFSET_S):
        self.cap = cap
        self.offset_s = offset_s

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.counts = handle.getValueState("counts", "table binary")
        self.held = handle.getValueState("held", "table binary")

    def _release(self, watermark_ms: int, fresh: list[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([*stored_table(self.held), *fresh], ignore_index=True).drop_duplicates("seq")
        is_ready = rows["epoch_s"] * 1000 <= watermark_ms
        ready, waiting = rows[is_ready].sort_values(["epoch_s", "seq"]), rows[~is_ready]
        counts = pd.concat([*stored_table(self.counts), ready[KEY].assign(n=0)]).groupby(KEY, as_index=False, dropna=False)["n"].sum()
        before = ready[KEY].merge(counts, "left", KEY)["n"].to_numpy()
        numbers = before + ready.groupby(KEY, dropna=False).cumcount().to_numpy() + 1
        added = ready.groupby(KEY, as_index=False, dropna=False).size().rename(columns={"size": "n"})
        counts = pd.concat([counts, added]).groupby(KEY, as_index=False, dropna=False)["n"].sum()
        day_end_ms = ((counts["day"] + 1) * 86400 - self.offset_s) * 1000
        counts = counts[day_end_ms > watermark_ms]
        store_table(self.held, waiting)
        store_table(self.counts, counts)
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        wake_ms = [int(waiting["epoch_s"].min()) * 1000] if len(waiting) else []
        if wake_ms or len(counts):
            self.handle.registerTimer(min([*wake_ms, *day_end_ms[counts.index].tolist()]))
        out = ready.assign(click_no=numbers.astype("int32"), ts=pd.to_datetime(ready["epoch_s"], unit="s"))
        yield out.loc[out["click_no"] <= self.cap + 1, RELEASED.names]

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        fresh = [batch[["seq", *KEY, "province", "epoch_s"]] for batch in rows]
        yield from self._release(timerValues.getCurrentWatermarkInMs(), fresh)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self._release(timerValues.getCurrentWatermarkInMs(), [NO_CLICKS])

    def close(self) -> None:
        pass


def capped_clicks_stream(
    clicks: DataFrame, cap: int = CAP, offset_s: int = DAY_OFFSET_S, delay: str = "6 hours"
) -> DataFrame:
    """Clicks numbered per (user, ad, UTC+8 day), up to ``cap + 1``, with ``ts`` as event time."""
    clicks.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    rows = (
        clicks.select("seq", "user_id", "ad_id", "province", "ts", F.unix_seconds("ts").alias("epoch_s"))
        .withWatermark("ts", delay)
        .withColumn("day", F.unix_date(local_day("epoch_s", offset_s)).cast("long"))
        .withColumn("key_group", F.pmod(F.xxhash64("user_id", "ad_id", "day"), F.lit(KEY_GROUPS)))
    )
    return rows.groupBy("key_group").transformWithStateInPandas(
        ClickCap(cap, offset_s), RELEASED, "Append", "EventTime", eventTimeColumnName="ts"
    )


def click_results_stream(capped: DataFrame, cap: int = CAP) -> DataFrame:
    """Province counts of closed windows and the warnings in one stream, for ``click_tables_handler``.

    Clicks are numbered once for both. A warning is a group of its own in the first window that holds
    it, so it comes at most five minutes of event time after its click was numbered.
    """
    warning = F.when(F.col("click_no") == cap + 1, F.struct("user_id", "ad_id", "seq", F.unix_seconds("ts").alias("s")))
    in_windows = capped.filter(F.col("click_no") <= cap + 1).select(
        F.window("ts", "1 hour", "5 minutes").alias("window"), "province", warning.alias("warning")
    )
    is_first = F.unix_seconds("window.end") <= F.col("warning.s") + 300
    return in_windows.filter(F.col("warning").isNull() | is_first).groupBy("window", "province", "warning").agg(F.count(F.lit(1)).alias("cnt"))


def province_counts(results: DataFrame) -> DataFrame:
    """Passed clicks per province per sliding hour (5 minute slide): ``window_end, province, cnt``."""
    return results.filter(F.col("warning").isNull()).select(F.col("window.end").alias("window_end"), "province", "cnt")


def warnings(results: DataFrame, cap: int = CAP) -> DataFrame:
    """The side output: one warning per key and day, at click ``cap + 1``."""
    return results.filter(F.col("warning").isNotNull()).select("warning.*").select(
        "user_id",
        "ad_id",
        F.to_date(F.timestamp_seconds(F.col("s") + F.lit(DAY_OFFSET_S))).alias("local_day"),
        F.timestamp_seconds("s").alias("warn_ts"),
        F.col("seq").alias("warn_seq"),
        F.format_string(WARNING_TEXT, F.lit(cap)).alias("message"),
    )


def click_tables_handler(folder: str, cap: int = CAP) -> Callable[[DataFrame, int], None]:
    """A micro-batch handler that appends counts and warnings to tables of their own, once per batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            append_batch_once(province_counts(batch), os.path.join(folder, COUNTS), batch_id)
            append_batch_once(warnings(batch, cap), os.path.join(folder, WARNINGS), batch_id)
        finally:
            batch.unpersist()

    return handle
