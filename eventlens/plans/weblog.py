"""Jobs over the raw access log: parsing, page requests, page counts and late data."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators import lateness
from eventlens.operators import page_paths as paths
from eventlens.session import new_run_dir, use_utc
from eventlens.sources import access_log
from eventlens.sources.feeds import ACCESS_LOG, load_feed
from eventlens.sources.sinks import write_table


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return load_feed(spark, base_dir, ACCESS_LOG)


def split_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each line's blank-separated tokens and its user token as a number."""
    return access_log.split_fields(_log(spark, base_dir))


def log_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each line's time token read strictly in UTC."""
    return access_log.log_times(_log(spark, base_dir))


def read_access_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed requests written as a table; bad lines written to a quarantine table."""
    log = _log(spark, base_dir)
    run = new_run_dir(spark, "read_access_log")
    write_table(access_log.quarantine(log), os.path.join(run, "quarantine"))
    return write_table(access_log.parsed_requests(log), os.path.join(run, "requests"))


def quarantine_bad_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines the strict reader rejects, with the reason, written as their own table."""
    bad = access_log.quarantine(_log(spark, base_dir))
    return write_table(bad, new_run_dir(spark, "quarantine_bad_lines"))


def page_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page GET requests, static assets dropped."""
    return lateness.page_requests(_log(spark, base_dir))


def page_view_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per page per 10-minute window sliding by 5 s."""
    return lateness.page_view_counts(_log(spark, base_dir))


def late_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final page counts when closed windows accept rows for one more minute."""
    return lateness.late_revision_counts(_log(spark, base_dir))


def late_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests late for all their windows, written to a side table."""
    late = lateness.late_events(_log(spark, base_dir))
    return write_table(late, new_run_dir(spark, "late_events"))


def hot_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top three pages per window with lateness; quarantine and late rows go to side tables.

    The requests, judged against the newest earlier time, are written once and
    both outputs read that table, which also cuts the lineage.
    """
    log = _log(spark, base_dir)
    run = new_run_dir(spark, "hot_pages")
    write_table(access_log.quarantine(log), os.path.join(run, "quarantine"))
    judged = write_table(lateness.judged_requests(log), os.path.join(run, "judged_requests"))
    write_table(lateness.late_events(log, judged=judged), os.path.join(run, "late_events"))
    return write_table(lateness.hot_pages(log, 3, judged=judged), os.path.join(run, "ranking"))


def page_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each page, the five pages that its visitors most often open next."""
    return paths.page_paths(lateness.page_requests(_log(spark, base_dir)))
