"""Jobs beyond the feeds' classic reports: funnel, per-category trends, attack sources, shoppers, latencies."""

from __future__ import annotations

import pytest

from eventlens.plans import logins, marketing, orders, shoppers, traffic
from eventlens.plans.reference import reference_sql
from tests.compare import assert_same

JOBS = {
    "conversion_funnel_hourly": traffic.conversion_funnel_hourly,
    "hot_items_by_category": traffic.hot_items_by_category,
    "login_attack_sources": logins.login_attack_sources,
    "user_sessions": shoppers.user_sessions,
    "purchase_attribution": shoppers.purchase_attribution,
    "bought_together": shoppers.bought_together,
    "linked_accounts": shoppers.linked_accounts,
    "channel_conversion": marketing.channel_conversion,
    "order_payment_latency": orders.order_payment_latency,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference(spark, sf001, name):
    assert_same(JOBS[name](spark, sf001), sf001, reference_sql(name))


@pytest.mark.parametrize("name", sorted(JOBS))
def test_odd_rows(spark, odd, name):
    assert_same(JOBS[name](spark, odd), odd, reference_sql(name))
