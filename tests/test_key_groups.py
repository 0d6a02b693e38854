"""Stream processors on groups of keys: one call handles all keys of a group. All rows are made up."""

from __future__ import annotations

import sys

import pandas as pd

from eventlens.streaming.clicks import ClickCap
from eventlens.streaming.jobs import item_counts_stream, read_feed_stream
from eventlens.streaming.outcomes import OrderStatus
from eventlens.streaming.sliding import PaneCounts


class Value:
    """A value state as the processors use it."""

    def __init__(self):
        self.row = None

    def exists(self):
        return self.row is not None

    def get(self):
        return self.row

    def update(self, row):
        self.row = row

    def clear(self):
        self.row = None


class Handle:
    """The state and the timers of one group."""

    def __init__(self):
        self.timers = set()

    def getValueState(self, name, schema):
        return Value()

    def listTimers(self):
        return iter(set(self.timers))

    def deleteTimer(self, at):
        self.timers.remove(at)

    def registerTimer(self, at):
        self.timers.add(at)


class Watermark:
    def __init__(self, ms):
        self.ms = ms

    def getCurrentWatermarkInMs(self):
        return self.ms


def outputs(processor, columns: list[str], batches: list[tuple[int, list[tuple]]]) -> list[tuple]:
    """All rows that a group gives for batches, each with its watermark; a batch without rows is a timer."""
    handle, found = Handle(), []
    processor.init(handle)
    for ms, rows in batches:
        if rows:
            parts = processor.handleInputRows((0,), iter([pd.DataFrame(rows, columns=columns)]), Watermark(ms))
        else:
            parts = processor.handleExpiredTimer((0,), Watermark(ms), None)
        found += [tuple(row) for part in parts for row in part.itertuples(index=False)]
        assert all(timer > ms for timer in handle.timers)
    return found


def test_orders_of_a_group_are_decided_apart():
    columns = ["key", "s", "rank", "seq", "kind", "tx_id"]
    rows = [("1", 100, 0, 1, "create", ""), ("2", 100, 0, 2, "create", ""), ("2", 160, 0, 3, "pay", "t2")]
    found = outputs(OrderStatus(900), columns, [(0, rows), (200_000, []), (5_000_000, [])])
    assert found == [(2, 2, 100, "paid", 3, 160, "t2"), (1, 1, 100, "timeout", None, None, None)]


def test_more_orders_take_no_more_calls():
    """A group's orders are decided on columns, not one after another."""

    def calls(n: int) -> int:
        made = []
        rows = [(str(i), 100 + pay, 0, 2 * i + pay, "pay" if pay else "create", "t") for i in range(n) for pay in (0, 1)]
        sys.setprofile(lambda frame, event, arg: made.append(1) if event == "call" else None)
        try:
            found = outputs(OrderStatus(900), ["key", "s", "rank", "seq", "kind", "tx_id"], [(50_000, rows), (200_000, [])])
        finally:
            sys.setprofile(None)
        assert [row[3] for row in found] == ["paid"] * n
        return len(made)

    calls(10)
    assert calls(2000) < 2 * calls(10) + 2000  # the test itself takes a call per row or less


def test_clicks_of_a_group_are_numbered_per_key():
    columns = ["seq", "user_id", "ad_id", "day", "province", "epoch_s"]
    first = [(1, 7, 1, 0, "north", 50), (2, 8, 1, 0, None, 40), (3, 7, 1, 0, "north", 30)]
    second = [(4, 7, 1, 0, "north", 60), (5, 8, 1, 0, "north", 70), (6, 7, 1, 0, "north", 80)]
    found = outputs(ClickCap(cap=2), columns, [(0, first), (55_000, second), (10**9, [])])
    assert [(seq, number) for seq, *_, number in found] == [(3, 1), (2, 1), (1, 2), (4, 3), (5, 2)]


def test_windows_of_a_group_are_counted_per_key():
    columns = ["url", "epoch_ms"]
    rows = [("/a", 1_000), ("/b", 2_000), ("/a", 12_000), (None, 12_000)]
    found = outputs(PaneCounts(["url"], 10_000, 5_000, 0), columns, [(0, rows), (12_000, [("/b", 14_000)]), (10**6, [])])
    counts = {(url, end): n for first, last, n, url in found for end in range(first, last + 1)}
    assert {(url if isinstance(url, str) else None, end): n for (url, end), n in counts.items()} == {
        ("/a", 1): 1, ("/a", 2): 1, ("/b", 1): 1, ("/b", 2): 1,
        ("/a", 3): 1, ("/a", 4): 1, ("/b", 3): 1, ("/b", 4): 1, (None, 3): 1, (None, 4): 1,
    }


def test_views_are_counted_before_they_are_copied_into_hours(spark, tmp_path):
    counts = item_counts_stream(read_feed_stream(spark, str(tmp_path), "user_behavior"))
    assert counts._jdf.queryExecution().analyzed().toString().count("Aggregate [") == 2
