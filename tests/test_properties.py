"""Properties that hold whatever the data: bounds between counts, and independence of partitioning."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from eventlens.operators import fraud, logins, orders, payments, traffic
from eventlens.sources.feeds import AD_CLICKS, BEHAVIOR, LOGINS, ORDERS, RECEIPTS, load_feed

T0 = 1_793_577_600


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_visitor_counts_are_ordered(spark, sf001):
    b = load_feed(spark, sf001, BEHAVIOR)
    summary = traffic.hourly_traffic_summary(b).collect()
    assert summary
    for r in summary:
        assert r.uv_bitmap <= r.uv <= r.pv


@pytest.mark.parametrize("parts", [1, 13])
def test_results_ignore_partitioning(spark, sf001, parts):
    def feed(name):
        return load_feed(spark, sf001, name).repartition(parts)

    base = {
        "hot": traffic.hot_items(load_feed(spark, sf001, BEHAVIOR)),
        "runs": logins.consecutive_failures(load_feed(spark, sf001, LOGINS)),
        "status": orders.order_payment_status(load_feed(spark, sf001, ORDERS)),
        "cap": fraud.cap_clicks(load_feed(spark, sf001, AD_CLICKS)),
    }
    shuffled = {
        "hot": traffic.hot_items(feed(BEHAVIOR)),
        "runs": logins.consecutive_failures(feed(LOGINS)),
        "status": orders.order_payment_status(feed(ORDERS)),
        "cap": fraud.cap_clicks(feed(AD_CLICKS)),
    }
    for key in base:
        assert rows_of(base[key]) == rows_of(shuffled[key]), key


def test_reconcile_random_against_scan(spark):
    # Random payments and receipts on a few transaction ids, checked against a direct scan.
    rnd = random.Random(7)
    pays, recs = [], []
    for seq in range(300):
        tx = f"t{rnd.randrange(12)}"
        s = T0 + rnd.randrange(120)
        (pays if rnd.random() < 0.5 else recs).append((seq, tx, s))
    events = sorted([(tx, s, 0, seq) for seq, tx, s in pays] + [(tx, s, 1, seq) for seq, tx, s in recs])
    want = set()
    by_tx = {}
    for tx, s, side, seq in events:
        by_tx.setdefault(tx, []).append((s, side, seq))
    for tx, evs in by_tx.items():
        waiting = None
        for s, side, seq in evs:
            if waiting and s - waiting[0] > 5:
                want.add(("unmatched", waiting[1], waiting[2]))
                waiting = None
            if waiting and waiting[1] != side:
                p, r = (seq, waiting[2]) if side == 0 else (waiting[2], seq)
                want.add(("matched", p, r))
                waiting = None
            elif waiting:
                want.add(("unmatched", waiting[1], waiting[2]))
                waiting = (s, side, seq)
            else:
                waiting = (s, side, seq)
        if waiting:
            want.add(("unmatched", waiting[1], waiting[2]))
    p_df = spark.createDataFrame([(seq, 1, tx, s) for seq, tx, s in pays], "pay_seq long, order_id long, tx_id string, pay_s long")
    r_df = spark.createDataFrame([(seq, tx, "card", s) for seq, tx, s in recs], "receipt_seq long, tx_id string, pay_channel string, receipt_s long")
    got = set()
    for r in payments.reconcile(p_df, r_df, 5).collect():
        if r.status == "matched":
            got.add(("matched", r.pay_seq, r.receipt_seq))
        elif r.status == "unmatched_pay":
            got.add(("unmatched", 0, r.pay_seq))
        else:
            got.add(("unmatched", 1, r.receipt_seq))
    assert got == want


def test_salted_equals_plain_page_views(spark, sf001):
    b = load_feed(spark, sf001, BEHAVIOR)
    assert rows_of(traffic.salted_page_views(b)) == rows_of(traffic.page_views(b))


def test_interval_join_matches_plain_join(spark, sf001):
    pays = payments.payment_rows(load_feed(spark, sf001, ORDERS))
    recs = payments.receipt_rows(load_feed(spark, sf001, RECEIPTS))
    bucketed = payments.interval_join(pays, recs, -3, 5).select("pay_seq", "receipt_seq")
    plain = pays.join(recs, "tx_id").filter(
        F.col("receipt_s").between(F.col("pay_s") - 3, F.col("pay_s") + 5)
    ).select("pay_seq", "receipt_seq")
    assert rows_of(bucketed) == rows_of(plain)
