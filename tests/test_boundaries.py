"""Boundary cases on small rows built here, checked against plain-Python versions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eventlens.functions.hashing import bitmap_offset
from eventlens.functions.text import split_tokens
from eventlens.functions.time import log_time
from eventlens.operators import filters, fraud, logins, orders, payments, ranking, traffic, windows
from eventlens.sources.feeds import BEHAVIOR, with_event_time

T0 = 1_793_577_600  # 2026-11-02 00:00:00 UTC


def utc(s: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s)


def behavior_rows(spark, rows):
    df = spark.createDataFrame(rows, "seq long, user_id long, item_id long, category_id int, behavior string, epoch_s long")
    return with_event_time(df, BEHAVIOR)


def offset_py(user_id: int, bits: int = 1 << 18) -> int:
    h = 0
    for ch in str(user_id):
        h = h * 61 + ord(ch)
    return h % bits


def test_window_edges(spark):
    # A row exactly on a window start is in it; on its end it is in the next one.
    df = behavior_rows(spark, [(1, 1, 7, 1, "pv", T0), (2, 1, 7, 1, "pv", T0 + 3599), (3, 1, 7, 1, "pv", T0 + 3600)])
    got = {(r.window_end, r.pv) for r in traffic.page_views(df).collect()}
    assert got == {(utc(T0 + 3600), 2), (utc(T0 + 7200), 1)}
    counts = {r.window_end: r.cnt for r in traffic.item_view_counts(df).collect()}
    assert counts[utc(T0 + 300)] == 1
    assert counts[utc(T0 + 3600)] == 2
    assert counts[utc(T0 + 3900)] == 2
    assert utc(T0) not in counts
    assert max(counts) == utc(T0 + 3600 + 3600)


def test_sliding_sweep_equals_copying_rows(spark):
    rows = [(i, i % 3, i % 4, 1, "pv", T0 + (i * 137) % 9000) for i in range(200)]
    df = behavior_rows(spark, rows)
    swept = {(r.window_end, r.item_id, r.cnt) for r in traffic.item_view_counts(df).collect()}
    copied = (
        windows.assign_sliding(df.select("seq", "item_id", "epoch_s"), "epoch_s", 3600, 300)
        .groupBy("window_end", "item_id")
        .count()
    )
    assert swept == {(r.window_end, r.item_id, r["count"]) for r in copied.collect()}


def test_top_n_ties_and_short_windows(spark):
    counts = spark.createDataFrame(
        [(utc(T0), 1, 5), (utc(T0), 2, 5), (utc(T0), 3, 5), (utc(T0), 4, 1), (utc(T0 + 300), 9, 2)],
        "window_end timestamp, item_id long, cnt long",
    )
    got = sorted((r.window_end, r.rank, r.item_id) for r in ranking.top_n_per_window(counts, "item_id", 2).collect())
    assert got == [(utc(T0), 1, 1), (utc(T0), 2, 2), (utc(T0 + 300), 1, 9)]


def test_filters_exact(spark):
    df = spark.createDataFrame(
        [(1, "UNINSTALL"), (2, None), (3, "install"), (4, "CLICK"), (4, "CLICK")], "seq long, behavior string"
    )
    assert sorted(r.seq for r in filters.drop_behavior(df).collect()) == [2, 3, 4]
    urls = spark.createDataFrame(
        [("GET", "/a.css"), ("GET", "/a.css?v=1"), ("GET", "/a.CSS"), ("GET", "/a.jpg"), ("get", "/"), ("GET", "/x.js")],
        "method string, url string",
    )
    kept = sorted(r.url for r in urls.filter(filters.is_page_request()).collect())
    assert kept == ["/a.CSS", "/a.css?v=1", "/a.jpg"]
    pays = spark.createDataFrame(
        [("pay", ""), ("pay", None), ("pay", " "), ("create", "x"), ("pay", "t1")], "event_type string, tx_id string"
    )
    assert sorted(r.tx_id for r in pays.filter(filters.is_valid_payment()).collect()) == [" ", "t1"]


def test_tokens_and_times(spark):
    # Made-up log lines for the test: doubled blank, trailing blanks, impossible date.
    df = spark.createDataFrame(
        [("a b  c  ",), ("",), ("   ",), ("x",)], "line string"
    ).select(split_tokens("line").alias("t"))
    assert [r.t for r in df.collect()] == [["a", "b", "", "c"], [], [], ["x"]]
    times = spark.createDataFrame(
        [("02/11/2026:00:04:04",), ("31/11/2026:00:00:00",), ("02/11/2026:24:00:00",), ("2026-11-02T00:00:00",), ("2/11/2026:00:04:04",)],
        "t string",
    ).select(log_time("t").alias("ts"))
    assert [r.ts for r in times.collect()] == [utc(T0 + 244), None, None, None, None]


def test_bitmap_offsets(spark):
    ids = [12, -5, 9_223_372_036_854_775_807, -9_223_372_036_854_775_808, 0]
    df = spark.createDataFrame([(i,) for i in ids], "u long").select("u", bitmap_offset("u").alias("o"))
    assert {r.u: r.o for r in df.collect()} == {i: offset_py(i) for i in ids}
    assert offset_py(12) == 3039
    # Two ids sharing an offset count once in the bitmap count but twice in the exact count.
    a = 1
    b = next(u for u in range(2, 10_000_000) if offset_py(u, 16) == offset_py(a, 16))
    rows = behavior_rows(spark, [(1, a, 1, 1, "pv", T0), (2, b, 1, 1, "pv", T0 + 1)])
    assert traffic.bitmap_unique_visitors(rows, bits=16).first().uv == 1
    assert traffic.unique_visitors(rows).first().uv == 2


def click_rows(spark, rows):
    df = spark.createDataFrame(rows, "seq long, user_id long, ad_id long, province string, city string, epoch_s long")
    return df.withColumn("ts", F.timestamp_seconds("epoch_s"))


def test_click_cap_counts_and_day_reset(spark):
    day_start = T0 - 8 * 3600  # 16:00 UTC the day before
    rows = []
    seq = 0
    for user, n in ((1, 100), (2, 101), (3, 102)):
        for i in range(n):
            seq += 1
            rows.append((seq, user, 7, "p", None, day_start + 3600 + i))
    # Key 4: 100 clicks before 16:00 UTC and 5 after, so the count starts again.
    for i in range(100):
        seq += 1
        rows.append((seq, 4, 7, "p", "c", T0 + 16 * 3600 - 200 + i))
    for i in range(5):
        seq += 1
        rows.append((seq, 4, 7, "p", "c", T0 + 16 * 3600 + i))
    rows.append(rows[0])  # a replayed delivery
    df = click_rows(spark, rows)
    passed = fraud.cap_clicks(df).groupBy("user_id").count().collect()
    assert {r.user_id: r["count"] for r in passed} == {1: 100, 2: 100, 3: 100, 4: 105}
    warn = fraud.blacklist_warnings(df).collect()
    assert sorted((r.user_id, r.warn_seq) for r in warn) == [(2, 201), (3, 302)]
    summary = fraud.click_cap_summary(df).collect()
    assert sum(r.dropped for r in summary) == 3
    assert sum(r.warned_pairs for r in summary) == 2


def login_rows(spark, rows):
    return spark.createDataFrame(rows, "seq long, user_id long, ip string, login_state string, epoch_s long")


def test_login_pairs_and_runs(spark):
    rows = [
        (1, 1, "i", "fail", T0), (2, 1, "i", "fail", T0 + 2),  # gap of exactly 2 s alerts
        (3, 1, "i", "fail", T0 + 5),  # gap 3 s: no pair
        (4, 2, "i", "fail", T0), (5, 2, "i", "success", T0 + 1), (6, 2, "i", "fail", T0 + 1),  # success between
        (7, 3, "i", "fail", T0), (8, 3, "i", "fail", T0 + 1), (9, 3, "i", "fail", T0 + 2), (10, 3, "i", "fail", T0 + 3),
        (11, 4, "i", "fail", T0), (12, 4, "i", "fail", T0 + 2), (13, 4, "i", "fail", T0 + 5),  # span exactly 5 s
        (14, 5, "i", "FAIL", T0), (15, 5, "i", None, T0 + 1), (16, 5, "i", "fail", T0 + 1),
        (17, 6, "i", "fail", T0 + 899), (18, 6, "i", "fail", T0 + 900), (19, 6, "i", "fail", T0 + 901),  # bucket edge
    ]
    df = login_rows(spark, rows)
    pairs = sorted((r.user_id, r.first_seq, r.last_seq) for r in logins.login_fail_pairs(df, 2).collect())
    assert pairs == [(1, 1, 2), (3, 7, 8), (3, 8, 9), (3, 9, 10), (4, 11, 12), (6, 17, 18), (6, 18, 19)]
    runs = sorted((r.user_id, r.first_seq, r.last_seq) for r in logins.consecutive_failures(df, 3, 5).collect())
    assert runs == [(3, 7, 9), (3, 8, 10), (6, 17, 19)]


def burst_py(rows, within=2, min_fails=2):
    out = []
    by_user = {}
    for seq, user, _, state, s in sorted(rows, key=lambda r: (r[1], r[4], r[0])):
        by_user.setdefault(user, []).append((seq, s, state == "fail"))
    for user, evs in by_user.items():
        is_open, first, last, n, deadline = False, None, None, 0, 0
        for seq, s, fail in evs:
            if is_open and s > deadline:
                if n >= min_fails:
                    out.append((user, first, last, n))
                is_open = False
            if is_open:
                if fail:
                    n, last = n + 1, seq
                else:
                    is_open = False
            elif fail:
                is_open, first, last, n, deadline = True, seq, seq, 1, s + within
        if is_open and n >= min_fails:
            out.append((user, first, last, n))
    return sorted(out)


def test_login_bursts(spark):
    rows = [
        (1, 1, "i", "fail", T0), (2, 1, "i", "fail", T0 + 2), (3, 1, "i", "fail", T0 + 3),  # at the deadline counts
        (4, 2, "i", "fail", T0), (5, 2, "i", "success", T0 + 2), (6, 2, "i", "fail", T0 + 2),  # cancelled, reopened
        (7, 3, "i", "fail", T0), (8, 3, "i", "fail", T0 + 1), (9, 3, "i", "fail", T0 + 3), (10, 3, "i", "fail", T0 + 4),
    ]
    got = sorted((r.user_id, r.first_seq, r.last_seq, r.fail_count) for r in logins.login_fail_bursts(login_rows(spark, rows)).collect())
    assert got == burst_py(rows)
    assert (1, 1, 2, 2) in got and (3, 9, 10, 2) in got


def order_rows(spark, rows):
    df = spark.createDataFrame(rows, "seq long, order_id long, event_type string, tx_id string, epoch_s long")
    return df.withColumn("ts", F.timestamp_seconds("epoch_s"))


def test_order_status(spark):
    rows = [
        (1, 1, "create", "", T0), (2, 1, "pay", "a", T0 + 899),  # paid at 899 s
        (3, 2, "create", "", T0), (4, 2, "pay", "b", T0 + 900),  # 900 s is too late
        (5, 3, "pay", "c", T0), (6, 3, "create", "", T0 + 10),  # pay before create is ignored
        (7, 4, "create", "", T0), (8, 4, "create", "", T0 + 5), (9, 4, "pay", "d", T0 + 20),  # two creates, one pay
        (10, 5, "create", "", T0 + 3000), (11, 5, "pay", "", T0 + 3590), (12, 5, "pay", "e", T0 + 3600),  # empty tx pay counts
        (13, 6, "create", "", T0 + 3599), (14, 6, "pay", "f", T0 + 3601),  # across an hour bucket
    ]
    got = {r.create_seq: (r.status, r.pay_seq) for r in orders.order_payment_status(order_rows(spark, rows)).collect()}
    assert got == {
        1: ("paid", 2), 3: ("timeout", None), 6: ("timeout", None), 7: ("paid", 9), 8: ("paid", 9),
        10: ("paid", 11), 13: ("paid", 14),
    }


def test_interval_join_bounds_and_reconcile(spark):
    pays = spark.createDataFrame(
        [(1, 10, "t", T0 + 100), (2, 11, "u", T0 + 100), (3, 12, "u", T0 + 101)], "pay_seq long, order_id long, tx_id string, pay_s long"
    )
    recs = spark.createDataFrame(
        [(20 + d, "t", "card", T0 + 100 + d) for d in (-6, -5, -4, -3, 5, 6)] + [(40, "u", None, T0 + 102)],
        "receipt_seq long, tx_id string, pay_channel string, receipt_s long",
    )
    pairs = sorted((r.pay_seq, r.receipt_seq) for r in payments.interval_join(pays, recs, -3, 5).collect())
    assert pairs == [(1, 17), (1, 25), (2, 40), (3, 40)]
    rec = payments.reconcile(pays, recs, 5).collect()
    seen_pays = [r.pay_seq for r in rec if r.pay_seq is not None]
    seen_recs = [r.receipt_seq for r in rec if r.receipt_seq is not None]
    assert sorted(seen_pays) == [1, 2, 3]
    assert sorted(seen_recs) == [14, 15, 16, 17, 25, 26, 40]
    matched = sorted((r.pay_seq, r.receipt_seq) for r in rec if r.status == "matched")
    # t: each early receipt displaces the one before; the -3 s receipt is waiting when the
    # pay arrives, so they match; the +5 s and +6 s receipts are left over.
    # u: pay 2 waits, pay 3 displaces it, then the receipt matches pay 3.
    assert matched == [(1, 17), (3, 40)]
