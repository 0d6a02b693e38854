"""Structured Streaming forms of the jobs.

Each ``*_stream`` function takes a streaming DataFrame of a feed (see
``read_feed_stream``) and returns the streaming result; ``start_*`` functions
attach an exactly-once sink with a checkpoint. A replayed delivery is dropped
with ``dropDuplicatesWithinWatermark`` on ``seq``, whose state expires with
the watermark. The login and order detectors need no such memory: a copy meets its row among
those that they hold, or comes behind the watermark, where Spark drops it.

Ordering inside stateful detectors: Spark does not order rows within or
across micro-batches, so the login and order detectors buffer rows and release
them per key in ``(ts, seq)`` order once the watermark has passed them; a
timer on the earliest buffered time releases quiet keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventlens.operators.filters import is_behavior, is_page_request, is_valid_payment
from eventlens.operators.ranking import top_n_per_window
from eventlens.sources import access_log
from eventlens.sources.feeds import SCHEMAS, with_event_time
from eventlens.sources.sinks import append_batch_once
from eventlens.streaming.sliding import sliding_counts_stream

SAFE_DELAY = "6 hours"


def read_feed_stream(
    spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A feed's parquet files as a stream, with ``ts`` added."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    df = reader.parquet(source_dir)
    return with_event_time(df, name) if name != "access_log" else df


#: Partitions of a stream's state for each core of the cluster. More would only start more Python workers in every micro-batch.
STATES_PER_CORE = 1


def _start(writer: DataStreamWriter, spark: SparkSession) -> StreamingQuery:
    """Start a stream with as many state partitions as cores.

    Every micro-batch loads and saves a store for each partition of each stateful step, also
    when hardly any rows arrive. With the 200 shuffle partitions of a plain session, that takes
    far longer than the work itself. A query takes its settings when it starts, and its
    checkpoint keeps the number, so the session's own number is put back.
    """
    name = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(name)
    spark.conf.set(name, str(min(int(usual), STATES_PER_CORE * max(4, spark.sparkContext.defaultParallelism))))
    try:
        return writer.start()
    finally:
        spark.conf.set(name, usual)


def start_append(
    df: DataFrame, sink_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Append a stream to a parquet folder; the file sink's log makes it exactly-once."""
    w = df.writeStream.format("parquet").outputMode("append").option("path", sink_dir).option(
        "checkpointLocation", checkpoint_dir
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return _start(w, df.sparkSession)


def start_batches(
    df: DataFrame, handle, checkpoint_dir: str, available_now: bool = True, output_mode: str = "append", has_state: bool = True
) -> StreamingQuery:
    """Run ``handle(batch_df, batch_id)`` per micro-batch with a checkpoint.

    Without state in the stream, only the handler shuffles. It then does so with the session's
    own number of partitions, so that a task doesn't hold more as micro-batches grow.
    """
    w = df.writeStream.outputMode(output_mode).foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return _start(w, df.sparkSession) if has_state else w.start()


# Traffic ---------------------------------------------------------------


def hourly_page_views_stream(behavior: DataFrame, delay: str = "1 millisecond") -> DataFrame:
    """Page views per tumbling hour with a watermark ``delay`` behind the newest time.

    Replays are dropped inside the first aggregation, by hour and ``seq``:
    a row is late only when its own hour has closed, never for trailing the
    newest time within an open hour. As ``seq`` is the arrival position, the rows of an hour are
    close together, and a bitmap remembers 32,768 positions in one row of state. The
    counts per hour follow in a second, chained window aggregation. Output: ``window_end, pv``.
    """
    pv = behavior.filter(is_behavior("pv")).select("seq", "ts").withWatermark("ts", delay)
    seen = pv.groupBy(F.window("ts", "1 hour").alias("window"), F.bitmap_bucket_number("seq").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("seq")).alias("seqs")
    )
    # Rows without a position are copies of one.
    n = F.when(F.col("bucket").isNull(), 1).otherwise(F.bitmap_count("seqs"))
    hours = seen.groupBy("window").agg(F.sum(n).alias("pv"))
    return hours.select(F.col("window.end").alias("window_end"), "pv")


def hourly_visitors_stream(behavior: DataFrame, delay: str = SAFE_DELAY) -> DataFrame:
    """Exact distinct page-viewing users per tumbling hour: ``window_end, uv``.

    Distinct (hour, user) pairs first, counted per hour in a chained
    aggregation; replays cannot change a distinct count.
    """
    pv = behavior.filter(is_behavior("pv")).select("user_id", "ts").withWatermark("ts", delay)
    pairs = pv.groupBy(F.window("ts", "1 hour").alias("window"), "user_id").agg(F.count(F.lit(1)).alias("n"))
    hours = pairs.groupBy("window").agg(F.count(F.lit(1)).alias("uv"))
    return hours.select(F.col("window.end").alias("window_end"), "uv")


def item_counts_stream(behavior: DataFrame, delay: str = SAFE_DELAY) -> DataFrame:
    """Page views per item per sliding hour (5 minute slide): ``window_end, item_id, cnt``.

    Views are counted per 5 minutes first, so that counts and not views are copied into
    the twelve hours that hold them.
    """
    pv = (
        behavior.filter(is_behavior("pv"))
        .select("seq", "item_id", "ts")
        .withWatermark("ts", delay)
        .dropDuplicatesWithinWatermark(["seq"])
    )
    slides = pv.groupBy(F.window("ts", "5 minutes").alias("slide"), "item_id").agg(F.count(F.lit(1)).alias("n"))
    counts = slides.groupBy(F.window("slide", "1 hour", "5 minutes").alias("window"), "item_id").agg(F.sum("n").alias("cnt"))
    return counts.select(F.col("window.end").alias("window_end"), "item_id", "cnt")


def rank_batches(sink_dir: str, key: str, n: int):
    """A micro-batch handler ranking the closed windows of each batch and appending once per batch.

    In append mode a window's counts for all keys arrive in one batch, so the
    ranking of a batch is final.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_batch_once(top_n_per_window(batch, key, n), sink_dir, batch_id)

    return handle


# Web log ---------------------------------------------------------------


def page_counts_stream(log: DataFrame, delay_ms: int = 1000, size_s: int = 600, slide_s: int = 5) -> DataFrame:
    """Page requests per URL and sliding window once it closes, to be written by ``totals_handler``."""
    requests = access_log.parsed_requests(log, dedupe=False).filter(is_page_request())
    return sliding_counts_stream(requests, ["url"], size_s * 1000, slide_s * 1000, delay_ms)


# Marketing -------------------------------------------------------------


def channel_counts_stream(marketing: DataFrame, delay_ms: int = 1, size_s: int = 3600, slide_s: int = 5) -> DataFrame:
    """Actions but uninstalls per channel, behaviour and sliding window, to be written by ``totals_handler``."""
    rows = marketing.filter(~F.col("behavior").eqNullSafe(F.lit("UNINSTALL")))
    return sliding_counts_stream(rows, ["channel", "behavior"], size_s * 1000, slide_s * 1000, delay_ms)


def marketing_totals_stream(marketing: DataFrame, delay_ms: int = 1, size_s: int = 3600, slide_s: int = 5) -> DataFrame:
    """All actions but uninstalls per sliding window, to be written by ``totals_handler``."""
    rows = marketing.filter(~F.col("behavior").eqNullSafe(F.lit("UNINSTALL"))).withColumns(
        {"channel": F.lit("total"), "behavior": F.lit("total")}
    )
    return sliding_counts_stream(rows, ["channel", "behavior"], size_s * 1000, slide_s * 1000, delay_ms)


# Payments --------------------------------------------------------------


def payment_match_stream(
    orders: DataFrame, receipts: DataFrame, lower_s: int = -3, upper_s: int = 5, delay: str = SAFE_DELAY
) -> DataFrame:
    """Stream-to-stream interval join of valid payments and receipts.

    Both sides carry a watermark; with the time bound in the join condition
    Spark drops join state once neither side can match it.
    """
    pays = (
        orders.filter(is_valid_payment())
        .select(F.col("seq").alias("pay_seq"), "order_id", F.col("tx_id").alias("pay_tx"), F.col("ts").alias("pay_ts"))
        .withWatermark("pay_ts", delay)
        .dropDuplicatesWithinWatermark(["pay_seq"])
    )
    recs = (
        receipts.select(
            F.col("seq").alias("receipt_seq"), "tx_id", "pay_channel", F.col("ts").alias("receipt_ts")
        )
        .withWatermark("receipt_ts", delay)
        .dropDuplicatesWithinWatermark(["receipt_seq"])
    )
    cond = (
        (F.col("pay_tx") == F.col("tx_id"))
        & (F.col("receipt_ts") >= F.col("pay_ts") + F.expr(f"INTERVAL {lower_s} SECONDS"))
        & (F.col("receipt_ts") <= F.col("pay_ts") + F.expr(f"INTERVAL {upper_s} SECONDS"))
    )
    return pays.join(recs, cond, "inner").select(
        "tx_id", "pay_seq", "receipt_seq", "order_id", "pay_ts", "receipt_ts", "pay_channel"
    )


# Keyed, ordered detectors ----------------------------------------------

#: Groups that the users or orders are dealt into. A call of a detector costs far more than a row,
#: so each handles all keys of a group at once.
KEY_GROUPS = 64

_ALERT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("first_seq", T.LongType()),
        T.StructField("last_seq", T.LongType()),
        T.StructField("first_s", T.LongType()),
        T.StructField("last_s", T.LongType()),
        T.StructField("fail_count", T.IntegerType()),
    ]
)
_LOGIN_STATE = T.StructType(
    [
        T.StructField("user_id", T.ArrayType(T.LongType())),
        T.StructField("seq", T.ArrayType(T.LongType())),
        T.StructField("epoch_s", T.ArrayType(T.LongType())),
        T.StructField("is_fail", T.ArrayType(T.BooleanType())),
        T.StructField("released", T.ArrayType(T.BooleanType())),
    ]
)


def _in_time_order(held: T.StructType, key: str, batches: Iterator[pd.DataFrame], state: GroupState) -> pd.DataFrame:
    """The held and the new rows of a group, each ``seq`` once, by key and then in ``(epoch_s, seq)`` order."""
    kinds = {f.name: "bool" if f.dataType.elementType == T.BooleanType() else "int64" for f in held}
    parts = [pd.DataFrame(dict(zip(kinds, map(list, state.get), strict=True)))] if state.exists else []
    parts += [batch.reindex(columns=[*kinds], fill_value=False) for batch in batches]
    rows = pd.concat([part.astype(kinds) for part in parts or [pd.DataFrame(columns=[*kinds])]], ignore_index=True)
    return rows.drop_duplicates("seq").sort_values([key, "epoch_s", "seq"], ignore_index=True)


def _hold(held: T.StructType, rows: pd.DataFrame, wake_s: int, state: GroupState) -> None:
    """Keep rows until the watermark reaches ``wake_s`` or new rows come."""
    state.update(tuple(rows[name].tolist() for name in held.names))
    state.setTimeoutTimestamp(wake_s * 1000)


def _login_detector(times: int, within_s: int, inclusive: bool = False):
    def detect(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = _in_time_order(_LOGIN_STATE, "user_id", batches, state)
        wm_s = state.getCurrentWatermarkMs() // 1000
        is_final = rows["released"] | (rows["epoch_s"] <= wm_s)
        final = rows[is_final].reset_index(drop=True)
        start = final.shift(times - 1)
        failures = final["is_fail"].rolling(times).sum()
        span = final["epoch_s"] - start["epoch_s"]
        found = (
            ~final["released"] & (final["user_id"] == start["user_id"]) & (failures == times)
            & (span <= within_s if inclusive else span < within_s)
        ).to_numpy()
        last = np.flatnonzero(found)
        first, alerts = last - (times - 1), final[found]
        # Only the last rows of a user can be part of a later run, and only for a while.
        is_recent = (final.groupby("user_id").cumcount(ascending=False) < times - 1) & (final["epoch_s"] + within_s > wm_s)
        context, pending = final[is_recent].assign(released=True), rows[~is_final]
        if len(context) or len(pending):
            wake_s = pending["epoch_s"].min() if len(pending) else context["epoch_s"].max() + within_s
            _hold(_LOGIN_STATE, pd.concat([context, pending]), int(wake_s), state)
        elif state.exists:
            state.remove()
        yield pd.DataFrame(
            {
                "user_id": alerts["user_id"].to_numpy(),
                "first_seq": final["seq"].to_numpy()[first],
                "last_seq": alerts["seq"].to_numpy(),
                "first_s": final["epoch_s"].to_numpy()[first],
                "last_s": alerts["epoch_s"].to_numpy(),
                "fail_count": np.full(len(last), times, "int32"),
            }
        )

    return detect


def _login_rows(logins: DataFrame, delay: str) -> DataFrame:
    return logins.select(
        "seq",
        "user_id",
        F.unix_seconds("ts").alias("epoch_s"),
        F.coalesce(F.col("login_state") == "fail", F.lit(False)).alias("is_fail"),
        "ts",
    ).withWatermark("ts", delay)


def _by_key_group(rows: DataFrame, key: str) -> GroupedData:
    return rows.withColumn("key_group", F.pmod(F.xxhash64(key), F.lit(KEY_GROUPS))).groupBy("key_group")


def _alerts(logins: DataFrame, delay: str, detect) -> DataFrame:
    found = _by_key_group(_login_rows(logins, delay), "user_id").applyInPandasWithState(
        detect, _ALERT_SCHEMA, _LOGIN_STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
    return found.select(
        "user_id",
        "first_seq",
        "last_seq",
        F.timestamp_seconds("first_s").alias("first_fail_ts"),
        F.timestamp_seconds("last_s").alias("last_fail_ts"),
        "fail_count",
    )


def login_pairs_stream(logins: DataFrame, within_s: int = 2, delay: str = SAFE_DELAY) -> DataFrame:
    """Two adjacent failures at most ``within_s`` apart (inclusive), per user, on a stream."""
    return _alerts(logins, delay, _login_detector(2, within_s, inclusive=True))


def _burst_detector(within_s: int, min_fails: int):
    def detect(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = _in_time_order(_LOGIN_STATE, "user_id", batches, state)
        wm_s = state.getCurrentWatermarkMs() // 1000
        is_ready = rows["epoch_s"] <= wm_s
        ready, pending = rows[is_ready], rows[~is_ready]
        users, seqs, times, fails = (ready[name].tolist() for name in ("user_id", "seq", "epoch_s", "is_fail"))
        out, still_open, wake = [], [], pending["epoch_s"].tolist()
        at, n = 0, len(users)
        while at < n:
            first, deadline = at, times[at] + within_s
            at += 1
            if not fails[first]:
                continue
            while at < n and users[at] == users[first] and fails[at] and times[at] <= deadline:
                at += 1
            has_next = at < n and users[at] == users[first]
            if has_next and times[at] <= deadline:
                continue  # a success in time cancels the burst
            if has_next or deadline <= wm_s:
                if at - first >= min_fails:
                    out.append((users[first], seqs[first], seqs[at - 1], times[first], times[at - 1], at - first))
            else:
                still_open += range(first, at)
                wake.append(deadline)
        if wake:
            # An open burst is scanned again from its first failure.
            _hold(_LOGIN_STATE, pd.concat([ready.iloc[still_open], pending]), min(wake), state)
        elif state.exists:
            state.remove()
        yield pd.DataFrame(out, columns=_ALERT_SCHEMA.names)

    return detect


def login_bursts_stream(logins: DataFrame, within_s: int = 2, min_fails: int = 2, delay: str = SAFE_DELAY) -> DataFrame:
    """Failure bursts per user on a stream, with the batch burst rules.

    Rows are released in ``(ts, seq)`` order once the watermark passes them; an
    open burst is closed by the first released row past its deadline, or when
    the watermark passes the deadline.
    """
    return _alerts(logins, delay, _burst_detector(within_s, min_fails))


def login_alerts_stream(logins: DataFrame, times: int = 3, within_s: int = 5, delay: str = SAFE_DELAY) -> DataFrame:
    """Runs of ``times`` adjacent failures spanning under ``within_s``, per user, on a stream.

    Rows are held until the watermark passes them, then scanned per user in
    ``(ts, seq)`` order with the last ``times - 1`` released rows as context.
    Output: the batch detector's alert columns.
    """
    return _alerts(logins, delay, _login_detector(times, within_s))


_TIMEOUT_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("create_seq", T.LongType()),
        T.StructField("create_s", T.LongType()),
    ]
)
_ORDER_STATE = T.StructType(
    [
        T.StructField("order_id", T.ArrayType(T.LongType())),
        T.StructField("seq", T.ArrayType(T.LongType())),
        T.StructField("epoch_s", T.ArrayType(T.LongType())),
        T.StructField("is_pay", T.ArrayType(T.BooleanType())),
    ]
)


def _order_detector(within_s: int):
    def detect(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        # Rows that don't name their order belong to the order that is the key.
        named = (batch if "order_id" in batch else batch.assign(order_id=key[0]) for batch in batches)
        rows = _in_time_order(_ORDER_STATE, "order_id", named, state)
        wm_s = state.getCurrentWatermarkMs() // 1000
        order, s, pay = (rows[name].to_numpy() for name in ("order_id", "epoch_s", "is_pay"))
        place = np.arange(len(rows))
        next_pay = np.minimum.accumulate(np.where(pay, place, len(rows))[::-1])[::-1]
        at = np.minimum(next_pay, len(rows) - 1)
        has_pay = (next_pay < len(rows)) & (order[at] == order)
        in_time = has_pay & (s[at] - s < within_s)
        decided = (has_pay & (s[at] <= wm_s)) | (s + within_s - 1 <= wm_s)
        late, undecided = ~pay & decided & ~in_time, ~pay & ~decided
        # A create that is older than all of these may still arrive, but not from behind the watermark.
        before = np.maximum.accumulate(np.where(undecided, place, -1))
        may_pay = pay & ((s > wm_s) | ((before >= 0) & (order[before] == order)))
        if undecided.any():
            _hold(_ORDER_STATE, rows[undecided | may_pay], int(s[undecided].min()) + within_s - 1, state)
        elif may_pay.any():
            _hold(_ORDER_STATE, rows[may_pay], int(s[may_pay].max()), state)
        elif state.exists:
            state.remove()
        yield rows.loc[late, ["order_id", "seq", "epoch_s"]].set_axis(_TIMEOUT_SCHEMA.names, axis=1)

    return detect


def order_timeouts_stream(orders: DataFrame, within_s: int = 900, delay: str = SAFE_DELAY) -> DataFrame:
    """Creates whose first later pay does not come within ``within_s``, once that is certain.

    A create is decided when its first later pay has passed the watermark, or
    when the watermark passes ``create + within_s`` without one. Output:
    ``order_id, create_seq, create_ts, deadline``.
    """
    rows = (
        orders.filter(F.col("event_type").isin("create", "pay"))
        .select("seq", "order_id", F.unix_seconds("ts").alias("epoch_s"), (F.col("event_type") == "pay").alias("is_pay"), "ts")
        .withWatermark("ts", delay)
    )
    found = _by_key_group(rows, "order_id").applyInPandasWithState(
        _order_detector(within_s), _TIMEOUT_SCHEMA, _ORDER_STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
    return found.select(
        "order_id",
        "create_seq",
        F.timestamp_seconds("create_s").alias("create_ts"),
        F.timestamp_seconds(F.col("create_s") + within_s).alias("deadline"),
    )
