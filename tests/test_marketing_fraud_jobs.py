"""Marketing and ad-click jobs against their reference SQL."""

from __future__ import annotations

import pytest

from eventlens.plans import fraud, marketing
from eventlens.plans.reference import reference_sql
from tests.compare import assert_same, spark_rows

JOBS = {
    "drop_behavior": marketing.drop_behavior,
    "event_time": marketing.event_time,
    "channel_counts": marketing.channel_counts,
    "marketing_totals": marketing.marketing_totals,
    "cap_clicks": fraud.cap_clicks,
    "blacklist_warnings": fraud.blacklist_warnings,
    "province_click_counts": fraud.province_click_counts,
    "click_cap_summary": fraud.click_cap_summary,
    "local_day": fraud.local_day,
    "sliding_window": fraud.sliding_window,
    "window_end_label": fraud.window_end_label,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference(spark, sf001, name):
    assert_same(JOBS[name](spark, sf001), sf001, reference_sql(name))


@pytest.mark.parametrize("name", ["cap_clicks", "blacklist_warnings", "click_cap_summary", "channel_counts"])
def test_odd_rows(spark, odd, name):
    assert_same(JOBS[name](spark, odd), odd, reference_sql(name))


def test_cap_laws(spark, sf001):
    summary = spark_rows(fraud.click_cap_summary(spark, sf001))
    assert ((summary.passed + summary.dropped) == summary.clicks).all()
    assert ((summary.dropped == 0) == (summary.warned_pairs == 0)).all()
    assert summary.warned_pairs.sum() > 0
