"""The order timeout detector over batches that arrive late."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from eventlens.sources.sinks import read_batches
from eventlens.streaming.jobs import _order_detector, order_timeouts_stream, read_feed_stream
from eventlens.streaming.sliding import totals_handler
from tests.streams import play


class State:
    """Keyed state as the detector uses it."""

    def __init__(self):
        self.get, self.exists, self.watermark = None, False, 0

    def getCurrentWatermarkMs(self):
        return self.watermark

    def update(self, value):
        self.get, self.exists = value, True

    def remove(self):
        self.get, self.exists = None, False

    def setTimeoutTimestamp(self, _):
        pass


def test_a_late_create_is_paid_by_an_earlier_pay():
    detect, state, found = _order_detector(900), State(), []
    batches = [[(1, 1100, True), (2, 1200, False)], [(3, 1050, False)], []]
    for watermark, rows in zip((1000, 1040, 9000), batches, strict=True):
        state.watermark = watermark * 1000
        batch = pd.DataFrame(rows, columns=["seq", "epoch_s", "is_pay"])
        found += [tuple(r) for part in detect((7,), iter([batch]), state) for r in part.itertuples(index=False)]
    assert found == [(7, 2, 1200)]


def test_one_call_decides_many_orders():
    rows = [(1, 1, 100, False), (2, 2, 100, False), (2, 3, 999, True), (3, 4, 100, False), (1, 5, 1000, True)]
    state, found = State(), []
    for watermark in (50, 2000):
        state.watermark = watermark * 1000
        batch = pd.DataFrame(rows if watermark == 50 else [], columns=["order_id", "seq", "epoch_s", "is_pay"])
        found += [tuple(r) for part in _order_detector(900)((0,), iter([batch]), state) for r in part.itertuples(index=False)]
    assert found == [(1, 1, 100), (3, 4, 100)]


def test_only_the_detector_keeps_state(spark, tmp_path):
    """It holds the rows that a replay could repeat, so a second memory of them would only take time."""
    found = order_timeouts_stream(read_feed_stream(spark, str(tmp_path), "order_events"))
    plan = found._jdf.queryExecution().analyzed().toString()
    assert "FlatMapGroupsInPandasWithState" in plan and "Deduplicate" not in plan


def test_a_replay_after_its_row_was_decided_changes_nothing(spark):
    """The create is delivered again with the next part and once the watermark has passed its deadline."""
    create = (1, 7, "create", "", 100_000)
    parts = [[create, create], [create, (2, 8, "create", "", 200_000)], [create, (3, 8, "pay", "t", 200_100)], [(4, 9, "pay", "u", 400_000)]]
    sink = play(spark, {"order_events": parts}, lambda rows: order_timeouts_stream(rows).withColumn("n", F.lit(1)), totals_handler)
    assert [(r.order_id, r.create_seq) for r in read_batches(spark, sink).collect()] == [(7, 1)]
