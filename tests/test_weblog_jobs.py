"""Access-log jobs against their reference SQL."""

from __future__ import annotations

import pytest

from eventlens.plans import weblog
from tests.compare import spark_rows

JOBS = {
    "split_fields": weblog.split_fields,
    "log_time": weblog.log_time,
    "read_access_log": weblog.read_access_log,
    "quarantine_bad_lines": weblog.quarantine_bad_lines,
    "page_requests": weblog.page_requests,
    "page_view_counts": weblog.page_view_counts,
    "late_revisions": weblog.late_revisions,
    "late_events": weblog.late_events,
    "hot_pages": weblog.hot_pages,
}


def test_parsed_and_quarantined_partition_the_lines(spark, sf001):
    good = set(spark_rows(weblog.read_access_log(spark, sf001)).seq)
    bad = set(spark_rows(weblog.quarantine_bad_lines(spark, sf001)).seq)
    assert bad and good and not (good & bad)
