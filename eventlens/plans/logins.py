"""Jobs over the login feed: failed-login alerts and a per-user risk overview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import fraud, logins
from eventlens.session import new_run_dir, use_utc
from eventlens.sources.feeds import AD_CLICKS, LOGINS, load_feed
from eventlens.sources.sinks import write_table


def _logins(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return load_feed(spark, base_dir, LOGINS)


def login_fail_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two adjacent failures at most 2 s apart, written as an alert table."""
    alerts = logins.login_fail_pairs(_logins(spark, base_dir), 2)
    return write_table(alerts, new_run_dir(spark, "login_fail_pairs"))


def login_fail_pairs_by_arrival(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two-failure alert over arrival order."""
    return logins.login_fail_pairs_by_arrival(_logins(spark, base_dir), 2)


def login_fail_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bursts of at least two failures before a 2 s deadline."""
    return logins.login_fail_bursts(_logins(spark, base_dir), 2, 2)


def consecutive_login_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three adjacent failures spanning less than 5 s."""
    return logins.consecutive_failures(_logins(spark, base_dir), 3, 5)


def alert_message(spark: SparkSession, base_dir: str) -> DataFrame:
    """Warning text of each burst alert."""
    return logins.burst_messages(logins.login_fail_bursts(_logins(spark, base_dir), 2, 2), 2)


def user_risk_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: burst alerts, failure triples and click-fraud warnings."""
    feed = _logins(spark, base_dir)
    clicks = load_feed(spark, base_dir, AD_CLICKS)
    parts = [
        logins.login_fail_bursts(feed, 2, 2).select("user_id", F.lit(1).alias("b"), F.lit(0).alias("t"), F.lit(0).alias("c")),
        logins.consecutive_failures(feed, 3, 5).select("user_id", F.lit(0).alias("b"), F.lit(1).alias("t"), F.lit(0).alias("c")),
        fraud.blacklist_warnings(clicks).select("user_id", F.lit(0).alias("b"), F.lit(0).alias("t"), F.lit(1).alias("c")),
    ]
    stacked = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return stacked.groupBy("user_id").agg(
        F.sum("b").cast("long").alias("login_bursts"),
        F.sum("t").cast("long").alias("fail_triples"),
        F.sum("c").cast("long").alias("click_warnings"),
    )


def login_attack_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten addresses with the most failed logins per hour, with the accounts they hit."""
    return logins.attack_sources(_logins(spark, base_dir), 10)
