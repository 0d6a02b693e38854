"""The login detectors on a group of users: one call finds the alerts of all of them. The logins are made up."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F

from eventlens.sources.sinks import folder_names, read_batches
from eventlens.streaming.jobs import STATES_PER_CORE, _burst_detector, _login_detector, login_bursts_stream
from eventlens.streaming.sliding import totals_handler
from tests.streams import play
from tests.test_order_stream import State


def alerts(detect, batches: list[tuple[int, list[tuple]]]) -> list[tuple]:
    """Alerts after batches of ``user_id, seq, epoch_s, is_fail``, each under its watermark."""
    state, found = State(), []
    for watermark_s, rows in batches:
        state.watermark = watermark_s * 1000
        batch = pd.DataFrame(rows, columns=["user_id", "seq", "epoch_s", "is_fail"])
        found += [tuple(r) for part in detect((0,), iter([batch]), state) for r in part.itertuples(index=False)]
    return found


def test_runs_of_failures_end_with_their_user():
    first = [(1, 1, 100, True), (2, 2, 100, True), (1, 3, 101, True), (2, 4, 103, True), (1, 5, 110, True)]
    second = [(1, 6, 104, True), (2, 7, 104, True), (1, 8, 111, False)]
    batches = [(0, first), (102, second), (999, [])]
    assert alerts(_login_detector(3, 5), batches) == [(1, 1, 6, 100, 104, 3), (2, 2, 7, 100, 104, 3)]


def test_pairs_of_failures_are_found_per_user():
    batches = [(0, [(1, 1, 100, True), (2, 2, 101, True), (1, 3, 102, True)]), (101, [(2, 4, 103, True), (2, 5, 106, True)]), (999, [])]
    assert alerts(_login_detector(2, 2, inclusive=True), batches) == [(1, 1, 3, 100, 102, 2), (2, 2, 4, 101, 103, 2)]


def test_open_bursts_go_on_per_user():
    first = [(1, 1, 100, True), (2, 2, 100, True), (3, 3, 100, True), (3, 4, 101, False)]
    second = [(1, 5, 102, True), (2, 6, 103, True), (1, 7, 103, True)]
    batches = [(0, first), (101, second), (999, [])]
    assert alerts(_burst_detector(2, 2), batches) == [(1, 1, 5, 100, 102, 2)]


def test_state_takes_few_partitions_and_replays_count_once(spark):
    """Copies of a row come with it, in the next part, and after the watermark has passed the row."""
    first = [(1, 7, "192.0.2.1", "fail", 100_000), (2, 7, "192.0.2.1", "fail", 100_001)]
    parts = [[*first, first[1]], [first[0], (3, 8, "192.0.2.1", "fail", 200_000)], first, [(4, 8, "192.0.2.1", "fail", 300_000)]]
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        sink = play(spark, {"login_events": parts}, lambda rows: login_bursts_stream(rows).withColumn("n", F.lit(1)), totals_handler)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "200"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert [(r.user_id, r.first_seq, r.last_seq, r.fail_count) for r in read_batches(spark, sink).collect()] == [(7, 1, 2, 2)]
    stores = folder_names(spark, os.path.join(os.path.dirname(sink), "checkpoint", "state", "0"))
    assert len([name for name in stores if name.isdigit()]) <= STATES_PER_CORE * spark.sparkContext.defaultParallelism
