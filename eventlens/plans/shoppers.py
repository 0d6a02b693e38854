"""Jobs about shoppers: visits, credited purchases, items bought together, linked accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators import accounts, shoppers
from eventlens.session import use_utc
from eventlens.sources.feeds import AD_CLICKS, BEHAVIOR, LOGINS, read_table


def user_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's visits, separated by more than 30 idle minutes."""
    return shoppers.user_sessions(read_table(use_utc(spark), base_dir, BEHAVIOR))


def purchase_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each purchase with the last ad its buyer clicked in the 24 hours before."""
    use_utc(spark)
    return shoppers.purchase_attribution(read_table(spark, base_dir, BEHAVIOR), read_table(spark, base_dir, AD_CLICKS))


def bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each item, the five others that most of its buyers bought."""
    return shoppers.bought_together(read_table(spark, base_dir, BEHAVIOR))


def linked_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of accounts that share login addresses."""
    return accounts.linked_accounts(read_table(spark, base_dir, LOGINS))


def account_takeovers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logins that ended an alerted run of failures, with what the account bought in the next 24 hours."""
    use_utc(spark)
    return accounts.account_takeovers(read_table(spark, base_dir, LOGINS), read_table(spark, base_dir, BEHAVIOR))
