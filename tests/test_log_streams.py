"""Log files as a stream, and late requests in arrival order. All lines are made up."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from eventlens.operators.lateness import hot_pages, late_events, late_revision_counts
from eventlens.session import new_run_dir
from eventlens.sources.sinks import read_batches
from eventlens.streaming import log_files, pages
from tests.streams import play


def line(minute: int, second: int = 0, url: str = "/home") -> str:
    return f"192.0.2.1 u7 - 02/11/2026:10:{minute:02}:{second:02} +0000 GET {url} HTTP/1.1 200"


def land(spark, run: str) -> None:
    log_files.follow_log_files(spark, f"{run}/in", f"{run}/tables", f"{run}/checkpoint").awaitTermination()


def landed(spark, run: str) -> tuple[list, list]:
    requests = read_batches(spark, f"{run}/tables/requests").selectExpr("ip", "date_format(ts, 'HH:mm:ss')", "url")
    return sorted(map(tuple, requests.collect())), sorted(r.line for r in read_batches(spark, f"{run}/tables/quarantine").collect())


@pytest.fixture
def run(spark):
    folder = new_run_dir(spark, "test-log-files")
    os.makedirs(f"{folder}/in")
    return folder


def test_each_line_lands_once(spark, run):
    """The last file doesn't end with a newline; a carriage return is part of its line."""
    Path(run, "in/a.log").write_bytes("\n".join([line(1), "", "broken\r", line(1), ""]).encode())
    land(spark, run)
    land(spark, run)
    Path(run, "in/b.log").write_bytes(line(2, url="/café x").encode())
    land(spark, run)
    requests, bad = landed(spark, run)
    assert requests == [("192.0.2.1", "10:01:00", "/home")] * 2 + [("192.0.2.1", "10:02:00", "/café x")]
    assert bad == ["", "broken\r"]


def test_a_stop_between_the_tables(spark, run, monkeypatch):
    Path(run, "in/a.log").write_text(f"{line(1)}\nbroken\n")
    whole = log_files.append_batch_once

    def stop_at_quarantine(df, folder, batch_id):
        if folder.endswith("quarantine"):
            raise OSError("stopped")
        whole(df, folder, batch_id)

    monkeypatch.setattr(log_files, "append_batch_once", stop_at_quarantine)
    with pytest.raises(Exception, match="stopped"):
        land(spark, run)
    monkeypatch.setattr(log_files, "append_batch_once", whole)
    land(spark, run)
    assert landed(spark, run) == ([("192.0.2.1", "10:01:00", "/home")], ["broken"])


def test_late_requests_do_not_depend_on_the_parts(spark):
    """A request is diverted from 660 s after the start of its five seconds on; seq 2 is delivered again."""
    lines = [(1, line(0, 4, "/a")), (2, line(11, 0)), (3, line(0, 0, "/just")), (4, line(11, 1)), (5, line(0, 4, "/late")),
             (6, line(0, 5, "/next")), (7, line(30, 0, "/x.css")), (8, line(0, 5, "/again")), (9, line(20, 0)), (10, line(1, 0, "/last"))]
    whole = spark.createDataFrame([*lines, lines[1]], "seq long, line string")
    expected = sorted(map(tuple, late_events(whole).collect()))
    assert [row[1] for row in expected] == ["/late", "/last"]
    for cuts in ([10], [2, 5, 10], [*range(1, 11)]):
        parts = [lines[start:end] for start, end in zip([0, *cuts], cuts, strict=False)]
        parts[-1] = [*parts[-1], lines[1]]
        sink = play(spark, {"access_log": parts}, log_files.page_requests_stream, log_files.late_requests_handler)
        assert sorted(map(tuple, read_batches(spark, f"{sink}/late").collect())) == expected


def test_late_requests_revise_closed_windows(spark):
    """Request by request, the stream judges lateness as the batch jobs do; one comes late for its first windows only."""
    lines = [line(0, 30, "/a"), line(0, 31, "/b"), line(11, 1, "/a"), line(1, 0, "/b"), line(0, 1, "/b"), line(12, 30, "/c"), line(1, 20, "/a")]
    parts = [[(seq, text)] for seq, text in enumerate(lines)]
    last = [(99, line(0).replace("02/11/2026", "02/11/2030").replace("/home", "/last"))]
    sink = play(spark, {"access_log": [*parts, last]}, pages.revised_page_counts_stream, pages.rankings_handler)
    log = spark.createDataFrame([row for part in parts for row in part], "seq long, line string")

    def rows(df):
        return sorted(map(tuple, df.where("url <> '/last'").collect()))

    assert rows(pages.page_counts(spark, sink)) == rows(late_revision_counts(log).select("window_end", "url", "cnt"))
    assert rows(pages.current_rankings(spark, sink)) == rows(hot_pages(log).select("window_end", "rank", "url", "cnt"))
    revised = pages.ranking_revisions(spark, sink).selectExpr("window_end", "revision").distinct().groupBy("window_end").count()
    assert {r["count"] for r in revised.collect()} >= {1, 2}
