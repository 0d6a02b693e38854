"""Reconciliation and order status on streams, against the batch jobs. The feeds are made up."""

from __future__ import annotations

import random

import pytest

from eventlens.operators.orders import order_payment_status
from eventlens.operators.payments import payment_rows, receipt_rows, reconcile
from eventlens.sources import sinks
from eventlens.streaming import outcomes
from tests.streams import play, table

DAY = 86_400


def shuffled(rows: list[tuple], rnd: random.Random, parts: int = 3) -> list[list[tuple]]:
    """Rows up to an hour late in some parts, some of them delivered again, and then a row far ahead."""
    rows = sorted(rows, key=lambda r: r[-1] + rnd.choice([0, 0, 0, 3600]))
    cut = [rows[len(rows) * i // parts : len(rows) * (i + 1) // parts] for i in range(parts)]
    return [part + rnd.sample(part + before, 5) for part, before in zip(cut, [[], *cut], strict=False)]


@pytest.fixture(scope="module")
def feeds():
    rnd = random.Random(11)
    orders, receipts = [], []
    for seq in range(400):
        s = rnd.randrange(0, 2 * DAY, 2)
        key = rnd.randrange(40)
        kind = rnd.choice(["create", "pay", "pay"])
        orders.append((2 * seq, key, kind, f"t{key}" if kind == "pay" and rnd.random() < 0.9 else "", s))
        if kind == "pay":
            receipts += [(2 * seq + i, f"t{key}", "card", s + rnd.choice([-6, -5, -1, 0, 3, 5, 6])) for i in range(rnd.randint(0, 2))]
            orders.append((2 * seq + 1, key, rnd.choice(["create", "pay"]), f"t{key}", s + rnd.choice([0, 1, 4, 899, 900])))
    ahead = 40 * DAY
    return {
        "order_events": [*shuffled(orders, rnd), [(10_000, -1, "pay", "last-pay", ahead)]],
        "receipts": [*shuffled(receipts, rnd), [(10_000, "last-receipt", "card", ahead)]],
    }


def same(stream, batch) -> None:
    columns = batch.columns
    got, want = (sorted(map(tuple, df.select(*columns).collect()), key=repr) for df in (stream, batch))
    assert got == want and len(want) > 100


def test_reconciliation_equals_the_batch_job(spark, feeds):
    statuses = ("matched", "unmatched_pay", "unmatched_receipt")
    sink = play(spark, feeds, outcomes.reconciliation_stream, lambda folder: outcomes.status_tables_handler(folder, statuses))
    tables = {name: table(spark, name, parts[:-1]) for name, parts in feeds.items()}
    batch = reconcile(payment_rows(tables["order_events"]), receipt_rows(tables["receipts"]))
    same(outcomes.status_table(spark, sink), batch)
    for status in statuses:
        assert outcomes.status_table(spark, sink, status).count() == batch.where(f"status = '{status}'").count() > 0


def test_order_status_equals_the_batch_job(spark, feeds):
    sink = play(
        spark, {"order_events": feeds["order_events"]}, outcomes.order_status_stream,
        lambda folder: outcomes.status_tables_handler(folder, ("paid", "timeout")),
    )
    same(outcomes.status_table(spark, sink), order_payment_status(table(spark, "order_events", feeds["order_events"][:-1])))


def test_a_stop_between_two_tables_repeats_nothing(spark, tmp_path, monkeypatch):
    rows = spark.createDataFrame([("paid", 1), ("timeout", 2)], "status string, n int")
    handle = outcomes.status_tables_handler(str(tmp_path), ("paid", "timeout"))
    whole = sinks.append_batch_once

    def fail_at_second(df, folder, batch_id):
        if folder.endswith("timeout"):
            raise OSError("stopped")
        return whole(df, folder, batch_id)

    monkeypatch.setattr(outcomes, "append_batch_once", fail_at_second)
    with pytest.raises(OSError, match="stopped"):
        handle(rows, 0)
    monkeypatch.setattr(outcomes, "append_batch_once", whole)
    handle(rows, 0)
    handle(rows, 0)
    assert sorted(map(tuple, outcomes.status_table(spark, str(tmp_path)).collect())) == [("paid", 1), ("timeout", 2)]
