"""The click cap on a stream: counts and warnings from one numbering of the clicks. The clicks are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventlens.operators import fraud
from eventlens.sources.sinks import read_batches
from eventlens.streaming import clicks
from eventlens.streaming.jobs import read_feed_stream
from tests.streams import play, table


def results(feed, cap: int = 3):
    return clicks.click_results_stream(clicks.capped_clicks_stream(feed, cap), cap)


def test_counts_and_warnings_come_from_one_stream(spark):
    """Clicks come late and again; user 7 is over the cap on one day, and its count starts again on the next."""
    day = 57_600  # 16:00 UTC, when a day ends
    parts = [
        [(1, 7, 1, "north", "a", day - 500), (2, 7, 1, "north", "a", day - 400), (3, 8, 1, None, None, day - 300), (1, 7, 1, "north", "a", day - 500)],
        [(4, 7, 1, "south", "a", day - 450), (5, 7, 1, "north", "a", day - 100), (6, 7, 1, "north", "a", day + 10), (2, 7, 1, "north", "a", day - 400)],
        [(7, 7, 1, "north", "a", day - 50), (8, 8, 1, "north", "a", day + 40_000)],
        [(9, 8, 1, "north", "a", day + 30_000), (5, 7, 1, "north", "a", day - 100)],
        [(99, -1, -1, "last", "last", day + 30 * 86_400)],
    ]
    sink = play(spark, {"ad_clicks": parts}, results, lambda folder: clicks.click_tables_handler(folder, 3))
    feed = table(spark, "ad_clicks", parts[:-1])
    warned = read_batches(spark, f"{sink}/{clicks.WARNINGS}").select("user_id", "ad_id", "warn_seq", F.unix_seconds("warn_ts"), F.col("local_day").cast("string"))
    assert [tuple(row) for row in warned.collect()] == [(7, 1, 5, day - 100, "1970-01-01")]
    counts = read_batches(spark, f"{sink}/{clicks.COUNTS}")
    expected = fraud.province_click_counts(feed, 3).select(*counts.columns)
    assert sorted(map(tuple, counts.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr) != []


def test_clicks_are_numbered_once_and_remembered_once(spark, tmp_path):
    plan = results(read_feed_stream(spark, str(tmp_path), "ad_clicks"))._jdf.queryExecution().analyzed().toString()
    assert plan.count("TransformWithState") == 1 and "Deduplicate" not in plan
