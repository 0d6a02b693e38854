"""Landing the feeds: counts per day, and reruns that change nothing."""

from __future__ import annotations

import os

from eventlens.plans import ingest
from eventlens.plans.reference import reference_sql
from eventlens.session import new_run_dir
from tests.compare import assert_same


def test_ingest_report_matches_reference(spark, sf001):
    assert_same(ingest.ingest_event_tables(spark, sf001), sf001, reference_sql("ingest_event_tables"))


def test_rerun_keeps_tables(spark, sf0001):
    target = new_run_dir(spark, "ingest_test")
    first = sorted(map(tuple, ingest.land_feeds(spark, sf0001, target).collect()))
    again = sorted(map(tuple, ingest.land_feeds(spark, sf0001, target).collect()))
    assert first == again
    landed = spark.read.parquet(os.path.join(target, "user_behavior"))
    assert landed.count() == landed.select("seq").distinct().count()


def test_a_stopped_attempt_leaves_no_copies(spark, sf0001, tmp_path):
    """Deliberately broken: a first attempt whose files are there but never committed."""
    path = ingest.land_feed(spark, sf0001, "receipts", str(tmp_path))
    rows = spark.read.parquet(path).count()
    os.remove(os.path.join(path, "_SUCCESS"))
    again = ingest.land_feed(spark, sf0001, "receipts", str(tmp_path))
    assert again != path and spark.read.parquet(again).count() == rows
    assert ingest.land_feed(spark, sf0001, "receipts", str(tmp_path)) == again
