"""Sliding window counts on a stream, from panes, under a watermark as short as the job wants.

A row counts in many windows: an hour that slides by five seconds has 720. Instead
of a copy of the row for each, a key keeps one count per pane (the time between two
window ends), and a window's count is the sum of its panes once the watermark
has passed its end.

A row that is late for its first windows can still count in its last ones. So the
event time given to Spark is when the row's last window ends, and the delay is
longer by the same amount. The watermark stays where the delay puts it, but only
rows that are late for all their windows are dropped. The same holds for the
memory of replays, which outlives a short delay.

Keys are dealt into groups, and one call counts all keys of a group. Between two steps
a key's count stays the same, so windows leave the processor as runs of ends with
one count, and Spark makes rows of them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from eventlens.sources.sinks import append_batch_once
from eventlens.streaming.clicks import KEY_GROUPS, ROCKSDB, store_table, stored_table


class PaneCounts(StatefulProcessor):
    """Counts rows per key and pane, and writes window counts when the watermark reaches their ends.

    For ``lateness_ms`` more, rows still count, and each micro-batch that has some writes
    the windows they changed again. The column ``is_late`` then tells these from first counts.
    """

    def __init__(self, keys: Sequence[str], size_ms: int, slide_ms: int, lateness_ms: int):
        self.keys, self.slide_ms = list(keys), slide_ms
        self.panes_per_window, self.late_panes = size_ms // slide_ms, -(-lateness_ms // slide_ms)
        self.lateness_ms = lateness_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.panes = handle.getValueState("panes", "table binary")
        self.closed = handle.getValueState("closed", "last_end long")

    def _counts(self, panes: pd.DataFrame, having: str, first: int, last: int) -> pd.DataFrame:
        """Window counts from one end to another, where the column ``having`` counts any rows."""
        leaving = panes.assign(end=panes["pane"] + self.panes_per_window + 1, n=-panes["n"], new=-panes["new"])
        steps = pd.concat([panes.assign(end=panes["pane"] + 1), leaving])
        steps = steps.groupby([*self.keys, "end"], as_index=False, dropna=False)[["n", "new"]].sum()
        steps[["n", "new"]] = steps[["n", "new"]].cumsum()  # the steps of each key add up to 0
        steps["last_end"] = (steps["end"].shift(-1, fill_value=0) - 1).clip(upper=last)
        steps["first_end"] = steps["end"].clip(lower=first)
        found = steps[(steps[having] > 0) & (steps["first_end"] <= steps["last_end"])]
        return found[["first_end", "last_end", "n", *self.keys]]

    def _marked(self, counts: pd.DataFrame, is_late: bool) -> pd.DataFrame:
        return counts.assign(is_late=is_late) if self.lateness_ms else counts

    def _advance(self, watermark_ms: int, rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Write the windows that the watermark has reached the end of, then count new rows for the others."""
        k, last, by = self.panes_per_window, watermark_ms // self.slide_ms, [*self.keys, "pane"]
        held = [panes.assign(new=0) for panes in stored_table(self.panes)]
        if held:
            yield self._marked(self._counts(held[0], "n", self.closed.get()[0] + 1, last), False)
        added = [
            batch.assign(pane=batch["epoch_ms"] // self.slide_ms, n=1, new=1).groupby(by, as_index=False, dropna=False)[["n", "new"]].sum()
            for batch in rows
        ]
        panes = pd.concat([*held, *added]).groupby(by, as_index=False, dropna=False)[["n", "new"]].sum()
        # Closed windows take late rows as long as their end is at most the lateness behind.
        still = -(-(watermark_ms + 1 - self.lateness_ms) // self.slide_ms)
        if added and still <= last:
            yield self._marked(self._counts(panes, "new", still, last), True)
        panes = panes[panes["pane"] + k + self.late_panes > last]
        store_table(self.panes, panes.drop(columns="new"))
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        if len(panes):
            self.closed.update((last,))
            # Timers up to the watermark go off in this batch; this one has to be later.
            oldest, is_open = int(panes["pane"].min()), int(panes["pane"].max()) + k > last
            self.handle.registerTimer((max(last, oldest) + 1 if is_open else oldest + k + self.late_panes) * self.slide_ms)
        else:
            self.closed.clear()

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        yield from self._advance(timerValues.getCurrentWatermarkInMs(), rows)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        if self.panes.exists():
            yield from self._advance(timerValues.getCurrentWatermarkInMs(), iter(()))

    def close(self) -> None:
        pass


def sliding_runs_stream(
    rows: DataFrame,
    keys: Sequence[str],
    size_ms: int,
    slide_ms: int,
    delay_ms: int,
    lateness_ms: int = 0,
) -> DataFrame:
    """Window counts as runs of windows with the same count, for ``counts_of_runs``.

    ``rows`` is a stream with ``seq``, ``ts`` and the text columns ``keys``. The watermark
    trails the largest ``ts`` by ``delay_ms``. Replays count once. With lateness,
    ``is_late`` marks the runs of closed windows that late rows have changed.
    """
    rows.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    useful_ms = size_ms + lateness_ms
    timed = (
        rows.select("seq", *keys, F.unix_millis("ts").alias("epoch_ms"), F.timestamp_millis(F.unix_millis("ts") + useful_ms).alias("useful_until"))
        .withWatermark("useful_until", f"{useful_ms + delay_ms} milliseconds")
        .dropDuplicatesWithinWatermark(["seq"])
        .withColumn("key_group", F.pmod(F.xxhash64(*keys), F.lit(KEY_GROUPS)))
    )
    schema = "first_end long, last_end long, n long" + "".join(f", {key} string" for key in keys)
    schema += ", is_late boolean" if lateness_ms else ""
    runs = timed.groupBy("key_group").transformWithStateInPandas(
        PaneCounts(keys, size_ms, slide_ms, lateness_ms), schema, "Append", "EventTime"
    )
    return runs.withColumn("slide_ms", F.lit(slide_ms).cast("long"))


def counts_of_runs(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """A row for each window of each run: ``window_end, n`` and the keys."""
    ends = runs.select(F.explode(F.sequence("first_end", "last_end")).alias("end"), "slide_ms", "n", *keys)
    return ends.select(F.timestamp_millis(F.col("end") * F.col("slide_ms")).alias("window_end"), "n", *keys)


def sliding_counts_stream(rows: DataFrame, keys: Sequence[str], size_ms: int, slide_ms: int, delay_ms: int) -> DataFrame:
    """Final window counts, to be written by ``totals_handler``: ``window_end, n`` and the text columns ``keys``.

    See ``sliding_runs_stream`` for ``rows``.
    """
    return counts_of_runs(sliding_runs_stream(rows, keys, size_ms, slide_ms, delay_ms), keys)


def totals_handler(sink_dir: str):
    """A micro-batch handler that appends the counts of closed windows as ``cnt``, once per batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_batch_once(batch.withColumnRenamed("n", "cnt"), sink_dir, batch_id)

    return handle
