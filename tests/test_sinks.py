"""Sinks after a job stopped in the middle of a write."""

from __future__ import annotations

import glob
import os

from eventlens.sources.sinks import append_batch_once, read_batches
from eventlens.streaming import pages, visitors


def _unfinish(pattern: str) -> None:
    """Leave a write as a job does that stops before its commit ends: data files, no marker."""
    for marker in glob.glob(os.path.join(pattern, "_SUCCESS")):
        os.remove(marker)


def test_half_written_batch_is_written_again_once(spark, tmp_path):
    folder, rows = str(tmp_path / "results"), spark.range(10)
    assert append_batch_once(rows, folder, 0)
    _unfinish(f"{folder}/*/0/*")
    assert append_batch_once(rows, folder, 0)
    assert not append_batch_once(rows, folder, 0)
    assert sorted(r.id for r in read_batches(spark, folder).collect()) == list(range(10))


def test_batch_numbers_of_two_jobs_do_not_meet(spark, tmp_path):
    folder, context = str(tmp_path / "results"), spark.sparkContext
    try:
        for job in ("first", "second"):
            context.setLocalProperty("sql.streaming.queryId", job)
            assert append_batch_once(spark.range(3), folder, 0)
    finally:
        context.setLocalProperty("sql.streaming.queryId", None)
    assert read_batches(spark, folder).count() == 6


def test_visitor_merge_resumes_after_a_stop(spark, sf0001, tmp_path):
    table = str(tmp_path / "visitors")
    rows = spark.read.parquet(f"{sf0001}/user_behavior.parquet")
    visitors.merge_visitor_batch(rows, table, 0)
    whole = sorted(visitors.visitor_counts(spark, table).collect())
    _unfinish(f"{table}/*/0/*")
    assert visitors.merge_visitor_batch(rows, table, 0)
    assert not visitors.merge_visitor_batch(rows, table, 0)
    assert sorted(visitors.visitor_counts(spark, table).collect()) == whole


def _bytes(folder: str) -> int:
    return sum(os.path.getsize(path) for path in glob.glob(f"{folder}/**/*.parquet", recursive=True))


def test_a_batch_writes_its_own_hours_only(spark, tmp_path):
    """Ten hours of 1,000 made-up visitors each; the last batch adds to one hour what is mostly there."""
    table = str(tmp_path / "visitors")
    hours = [spark.range(1000).selectExpr("id AS seq", "id AS user_id", "'pv' AS behavior", f"{h * 3600}L AS epoch_s") for h in range(10)]
    sizes = []
    for number, rows in enumerate([*hours, hours[3].unionByName(hours[3].selectExpr("seq", "user_id + 1 AS user_id", "behavior", "epoch_s"))]):
        before = _bytes(table)
        visitors.merge_visitor_batch(rows, table, number)
        sizes.append(_bytes(table) - before)
    assert max(sizes) < 1.5 * min(sizes)
    counts = sorted(map(tuple, visitors.visitor_counts(spark, table).collect()))
    assert len(counts) == 10 and counts[3][1] >= counts[2][1]
    merged = visitors.merge_history(spark, table)
    assert sorted(map(tuple, visitors.visitor_counts(spark, merged).collect())) == counts
    assert _bytes(merged) < _bytes(table)


def test_page_rankings_resume_after_a_stop(spark, tmp_path):
    folder, handle = str(tmp_path), pages.rankings_handler(str(tmp_path))
    batch = "SELECT timestamp'2015-05-17 10:05:00' window_end, n, share, url FROM VALUES (2L, 0, '/a'), (3L, 0, '/b'), (2L, 1, '/b') t(n, share, url)"
    handle(spark.sql(batch), 0)
    _unfinish(f"{folder}/rankings/*/0/*")
    handle(spark.sql(batch), 0)
    handle(spark.sql(batch.replace("(2L, 0, '/a')", "(6L, 0, '/a')")), 1)
    now = pages.current_rankings(spark, folder).orderBy("rank").collect()
    assert [(r.rank, r.url, r.cnt) for r in now] == [(1, "/a", 6), (2, "/b", 5)]
    assert pages.ranking_revisions(spark, folder).count() == 4
