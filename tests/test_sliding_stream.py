"""Sliding counts on a stream under short watermarks. The feed is made up."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate

from eventlens.sources.sinks import read_batches
from eventlens.streaming.jobs import marketing_totals_stream
from eventlens.streaming.sliding import totals_handler
from tests.streams import play

END_MS = 10**12


def rows(first_seq: int, times_ms: list[int], behavior: str | None = None) -> list[tuple]:
    return [(first_seq + i, 1, behavior, "app store", t) for i, t in enumerate(times_ms)]


def counted(feed: list[tuple], size_ms: int, slide_ms: int, on_time: bool) -> Counter:
    """Rows per window end; with ``on_time``, only those before which no later time than the end was seen."""
    distinct = sorted({row[0]: row for row in feed}.values())
    seen = [-1, *accumulate((row[4] for row in distinct), max)]
    return Counter(
        end * slide_ms
        for row, newest in zip(distinct, seen, strict=False) if row[2] != "UNINSTALL"
        for end in range(row[4] // slide_ms + 1, (row[4] + size_ms) // slide_ms + 1)
        if not on_time or newest < end * slide_ms
    )


def test_late_rows_count_in_the_windows_still_open(spark):
    """Windows of 60 s sliding by 5 s; the watermark trails by 1 ms."""
    parts = [
        rows(1, [1_000, 61_000, 59_000]),
        # 2_000 is late for all its windows, 58_000 for some; seq 2 is delivered again.
        [*rows(10, [58_000, 2_000, 130_000]), *rows(2, [61_000])],
        [*rows(20, [131_000]), *rows(21, [131_500], "UNINSTALL"), *rows(10, [58_000])],
        rows(30, [END_MS]),
    ]
    sink = play(spark, {"marketing_events": parts}, lambda feed: marketing_totals_stream(feed, size_s=60), totals_handler)
    found = read_batches(spark, sink).selectExpr("unix_millis(window_end) AS end", "channel", "behavior", "cnt").collect()
    counts = {r.end: r.cnt for r in found}
    assert len(counts) == len(found) and {(r.channel, r.behavior) for r in found} == {("total", "total")}
    feed = [row for part in parts[:-1] for row in part]
    low, high = counted(feed, 60_000, 5_000, True), counted(feed, 60_000, 5_000, False)
    assert {*low} <= {*counts} <= {*high}
    assert all(low[end] <= n <= high[end] for end, n in counts.items())
    # Once a part is over, windows that ended before its newest time are closed.
    assert counts[60_000] == 2 and counts[65_000] == 3 and counts[115_000] == 3


def test_a_longer_delay_waits_for_late_rows(spark):
    parts = [rows(1, [1_000, 61_000]), rows(3, [2_000]), rows(4, [END_MS])]
    ends = {}
    for delay_ms in (1, 60_000):
        build = lambda feed, delay_ms=delay_ms: marketing_totals_stream(feed, delay_ms, size_s=60)
        sink = play(spark, {"marketing_events": parts}, build, totals_handler)
        ends[delay_ms] = {r[0]: r[1] for r in read_batches(spark, sink).selectExpr("unix_millis(window_end)", "cnt").collect()}
    assert (ends[1][5_000], ends[60_000][5_000]) == (1, 2)
