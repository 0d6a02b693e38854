"""Behaviour-feed jobs against their reference SQL."""

from __future__ import annotations

import pytest

from eventlens.plans import traffic
from eventlens.plans.reference import reference_sql
from tests.compare import assert_same, duck, spark_rows

JOBS = {
    "keep_behavior": traffic.keep_behavior,
    "project_events": traffic.project_events,
    "register_events": traffic.register_events,
    "tumbling_window": traffic.tumbling_window,
    "item_view_counts": traffic.item_view_counts,
    "hot_items": traffic.hot_items,
    "hot_items_sql": traffic.hot_items_sql,
    "hot_items_table": traffic.hot_items_table,
    "hot_items_changelog": traffic.hot_items_changelog,
    "leaderboard_report": traffic.leaderboard_report,
    "top_n_per_window": traffic.top_n_per_window,
    "page_views_hourly": traffic.page_views_hourly,
    "salted_page_views": traffic.salted_page_views,
    "unique_visitors_hourly": traffic.unique_visitors_hourly,
    "bitmap_offset": traffic.bitmap_offset_job,
    "bitmap_unique_visitors": traffic.bitmap_unique_visitors,
    "running_unique_visitors": traffic.running_unique_visitors,
    "hourly_traffic_summary": traffic.hourly_traffic_summary,
}


@pytest.mark.parametrize("name", ["hot_items", "running_unique_visitors", "hourly_traffic_summary", "bitmap_offset"])
def test_odd_rows(spark, odd, name):
    assert_same(JOBS[name](spark, odd), odd, reference_sql(name))


def test_approx_visitors_within_bound(spark, sf001):
    got = spark_rows(traffic.approx_unique_visitors(spark, sf001)).set_index("window_end")
    exact = duck(sf001, reference_sql("unique_visitors_hourly")).set_index("window_end")
    assert len(got) == len(exact)
    for end, row in exact.iterrows():
        est = got.loc[end, "uv_approx"]
        allowed = max(0.05 * row.uv, 3 if row.uv < 1000 else 0)
        assert abs(est - row.uv) <= allowed, (end, est, row.uv)


def test_statement_copies_no_view_into_each_of_its_windows(spark, sf0001):
    """Spark expands a row into twelve for a sliding hour; the views are counted per slide instead."""
    plan = traffic.hot_items_sql(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan
