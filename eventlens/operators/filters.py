"""Row filters and projections on the feeds.

All comparisons are exact: case and blanks matter. Filters run before replays
are dropped, so they reach the parquet scan as pushed predicates.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.sources.feeds import deliveries

# URL endings of static assets that are not page requests.
ASSET_SUFFIXES = ("css", "js", "png", "ico")


def is_behavior(value: str = "pv", col: str = "behavior") -> Column:
    """Exact match; NULL never matches."""
    return F.col(col) == F.lit(value)


def keep_behavior(df: DataFrame, value: str = "pv", col: str = "behavior") -> DataFrame:
    """Rows whose behaviour is exactly ``value``, each delivery once."""
    return deliveries(df.filter(is_behavior(value, col)))


def drop_behavior(df: DataFrame, value: str = "UNINSTALL", col: str = "behavior") -> DataFrame:
    """Rows whose behaviour is not exactly ``value``; NULL behaviour is kept."""
    return deliveries(df.filter(~F.col(col).eqNullSafe(F.lit(value))))


def not_asset(url: str = "url", suffixes: Sequence[str] = ASSET_SUFFIXES) -> Column:
    """True unless the URL ends, at the very end of the text, in an asset extension."""
    pattern = r"\.(" + "|".join(suffixes) + r")$"
    return ~F.col(url).rlike(pattern)


def is_page_request(method: str = "method", url: str = "url", verb: str = "GET") -> Column:
    """A request for a page: exact method and a URL that is not a static asset."""
    return (F.col(method) == F.lit(verb)) & not_asset(url)


def is_valid_payment(event_type: str = "event_type", tx_id: str = "tx_id") -> Column:
    """A pay event carrying a transaction id (not empty, not NULL)."""
    return (F.col(event_type) == F.lit("pay")) & (F.col(tx_id) != F.lit(""))


def valid_payments(orders: DataFrame) -> DataFrame:
    """Pay events with a transaction id, each delivery once: ``seq, order_id, tx_id, ts``."""
    return deliveries(
        orders.filter(is_valid_payment()).select("seq", "order_id", "tx_id", "ts")
    )


def project_events(
    df: DataFrame, columns: Sequence[str], constants: Mapping[str, object] | None = None
) -> DataFrame:
    """Select and rename columns and add constant columns.

    ``columns`` entries are names or ``"source as target"``.
    """
    cols = []
    for c in columns:
        parts = c.split(" as ")
        cols.append(F.col(parts[0].strip()).alias(parts[-1].strip()))
    for name, value in (constants or {}).items():
        cols.append(F.lit(value).alias(name))
    return df.select(*cols)
