"""Takeovers, refunds, page paths, lateness and the traffic forecast: against reference SQL and on small made-up rows."""

from __future__ import annotations

import pytest

from eventlens.operators import accounts, lateness, orders as order_ops, page_paths, view_forecast
from eventlens.plans import forecast, orders, shoppers, weblog
from eventlens.plans.lateness import feed_lateness
from eventlens.plans.reference import reference_sql
from eventlens.sources.feeds import SCHEMAS
from tests.compare import assert_same

JOBS = {
    "account_takeovers": shoppers.account_takeovers,
    "refund_candidates": orders.refund_candidates,
    "page_paths": weblog.page_paths,
    "feed_lateness": feed_lateness,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_reference(spark, request, name, tables):
    folder = request.getfixturevalue(tables)
    assert assert_same(JOBS[name](spark, folder), folder, reference_sql(name)) > 0


def test_a_run_over_several_hours_is_one_takeover(spark):
    """Made-up logins: the alert is in the first hour, at its edge, and the success three hours later."""
    states = [(3598, "fail"), (3599, "fail"), (3602, "fail"), (8000, "fail"), (12_000, "success"), (12_001, "success"),
              (20_000, "fail"), (20_001, "fail"), (20_002, None), (20_003, "fail"), (20_004, "success"),
              (30_000, "fail"), (30_001, "fail"), (30_005, "fail"), (30_006, "success")]
    logins = spark.createDataFrame([(i, 1, "a", state, s) for i, (s, state) in enumerate(states)], SCHEMAS["login_events"])
    times = [11_999, 12_000, 12_000 + 86_400, 12_001 + 86_400]
    bought = spark.createDataFrame([(i, 1, 5, 1, "buy", s) for i, s in enumerate(times)] * 2, SCHEMAS["user_behavior"])
    found = accounts.account_takeovers(logins, bought).collect()
    assert [(r.login_seq, r.fail_count, r.buys) for r in found] == [(4, 4, 2)]


def test_reasons_to_return_a_payment(spark):
    rows = [(1, "pay", "a", 10), (1, "create", "", 20), (1, "pay", "", 919), (1, "pay", "b", 920),
            (2, "create", "", 3000), (2, "pay", "c", 3900), (3, "create", "", 3599), (3, "pay", "d", 3601)]
    feed = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], SCHEMAS["order_events"])
    receipts = spark.createDataFrame([(1, "b", "x", 5), (2, "b", "x", 6)], SCHEMAS["receipts"])
    found = order_ops.refund_candidates(feed, receipts).collect()
    assert {r.tx_id: (r.reason, r.confirmed) for r in found} == {"a": ("no_create", False), "b": ("repeated", True), "c": ("late", False)}


def test_steps_between_pages(spark):
    rows = [("/a?x=1", 10_700), ("/b", 12_500), ("/b?y", 12_501), ("/a", 14_301), ("/b", 16_102)]
    requests = spark.createDataFrame([(i, "ip", url, s) for i, (url, s) in enumerate(rows)], "seq long, ip string, url string, s long")
    steps = page_paths.page_steps(requests.selectExpr("seq", "ip", "timestamp_seconds(s) AS ts", "url"))
    assert sorted(map(tuple, steps.collect())) == [("/a", "/b", 1), ("/b", "/a", 1)]


def test_delays_are_values_on_record(spark):
    """99 of 100 rows are in time, the last is two minutes late."""
    counts = spark.createDataFrame([("f", 0, 99), ("f", 120_000, 1)], "feed string, late_ms long, rows long")
    assert tuple(lateness.watermark_delays(counts).first()) == ("f", 100, 1, 0, 120_000, 120_000)


def test_forecast_beats_the_day_before(spark, sf001):
    found = forecast.traffic_forecast(spark, sf001).persist()
    assert found.count() == 24 * found.select("category_id").distinct().count()
    assert found.filter("predicted IS NULL OR predicted < 0 OR isnan(predicted)").isEmpty()


def test_forecast_error_and_its_independence_of_the_last_day(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/user_behavior.parquet")
    found = view_forecast.view_forecast(feed)
    errors = view_forecast.forecast_errors(found).first()
    assert errors.rmse <= 0.8 * errors.plain_rmse
    last = feed.filter("behavior = 'pv'").selectExpr("max(epoch_s) DIV 86400 * 86400").first()[0]
    other = view_forecast.view_forecast(feed.filter(f"epoch_s < {last} OR epoch_s % 7 = 0"))
    keys = ["category_id", "window_end"]
    both = found.join(other.withColumnRenamed("predicted", "other"), keys)
    assert both.count() == found.count() and both.filter("predicted <> other").isEmpty()


def test_forecast_without_an_earlier_day(spark):
    assert view_forecast.view_forecast(spark.createDataFrame([], SCHEMAS["user_behavior"])).isEmpty()
    one_day = spark.createDataFrame([(1, 1, 1, 1, "pv", 5)], SCHEMAS["user_behavior"])
    assert view_forecast.view_forecast(one_day).isEmpty()
