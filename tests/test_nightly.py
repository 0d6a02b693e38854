"""The nightly run: every report's table, and what readers see when runs repeat or fail."""

from __future__ import annotations

import os

import pytest

from eventlens.plans import nightly, traffic


def test_readers_keep_the_last_finished_run(spark, sf0001, tmp_path):
    folder = str(tmp_path)
    assert nightly.published_run(spark, folder) is None
    reports = {"page_views_hourly": (traffic.page_views_hourly, "pv")}
    first = nightly.publish_reports(spark, sf0001, folder, reports)

    def fails(spark, base_dir):
        raise RuntimeError("made up for the test")

    with pytest.raises(RuntimeError):
        nightly.publish_reports(spark, sf0001, folder, {**reports, "hot_items": (fails, "cnt")})
    assert nightly.published_run(spark, folder) == first
    second = nightly.publish_reports(spark, sf0001, folder, reports)
    assert nightly.published_run(spark, folder) == second
    tables = [spark.read.parquet(os.path.join(run, "page_views_hourly")) for run in (first, second)]
    assert tables[0].exceptAll(tables[1]).isEmpty() and tables[1].exceptAll(tables[0]).isEmpty()
