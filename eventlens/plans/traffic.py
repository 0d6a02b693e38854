"""Jobs over the behaviour feed: trending items, page views and visitors.

Every job takes a session and the folder holding the feed tables, and returns
a DataFrame. Jobs that publish a table write it into a fresh folder below the
session's shared work folder and return the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.functions.time import HOUR, MINUTE
from eventlens.operators import filters, ranking, traffic, windows
from eventlens.session import new_run_dir, use_utc
from eventlens.sources.feeds import BEHAVIOR, deliveries, load_feed
from eventlens.sources.sinks import write_table


def _behavior(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return load_feed(spark, base_dir, BEHAVIOR)


def keep_behavior(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page-view rows of the behaviour feed, each delivery once, with ``ts``."""
    return filters.keep_behavior(_behavior(spark, base_dir), "pv")


def project_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feed as a narrow table of item, behaviour and time, labelled ``behavior``."""
    b = _behavior(spark, base_dir)
    narrow = filters.project_events(
        b, ["seq", "item_id", "behavior", "ts"], {"source": "behavior"}
    )
    return deliveries(narrow)


def register_events(spark: SparkSession, base_dir: str, view: str = "behavior_events") -> DataFrame:
    """Register the feed as a view with an event-time column and read it back by name."""
    b = _behavior(spark, base_dir)
    narrow = deliveries(b.select("seq", "user_id", "item_id", "behavior", "ts"))
    register_view(narrow, view)
    return spark.table(view)


def register_view(df: DataFrame, name: str, event_time: str = "ts", delay: str | None = None) -> None:
    """Expose ``df`` as a temporary view; on a stream, mark ``event_time`` with a watermark."""
    if df.isStreaming:
        df = df.withWatermark(event_time, delay or "1 millisecond")
    df.createOrReplaceTempView(name)


def tumbling_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each row with its one-hour tumbling window."""
    b = deliveries(_behavior(spark, base_dir).select("seq", "ts", "epoch_s"))
    return windows.assign_tumbling(b, "epoch_s", HOUR).select("seq", "ts", "window_start", "window_end")


def item_view_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views per item in one-hour windows sliding every five minutes."""
    return traffic.item_view_counts(_behavior(spark, base_dir), HOUR, 5 * MINUTE)


def hot_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five most viewed items per sliding hour, written as a ranking table."""
    ranked = traffic.hot_items(_behavior(spark, base_dir), 5, HOUR, 5 * MINUTE)
    return write_table(ranked, new_run_dir(spark, "hot_items"))


# A view adds one to the window ends from the next slide on, and takes it back after the last window that
# holds it. A running sum of these changes is the count of every end, without a copy of a view for each window.
HOT_ITEMS_STATEMENT = """
WITH slides AS (
  SELECT item_id, unix_seconds(window(ts, '{slide} seconds').end) AS end_s, count(*) AS n
  FROM {view}
  WHERE behavior = 'pv'
  GROUP BY item_id, window(ts, '{slide} seconds')
), changes AS (
  SELECT item_id, change.end_s, sum(change.n) AS n
  FROM slides LATERAL VIEW explode(array(
    named_struct('end_s', end_s, 'n', n), named_struct('end_s', end_s + {size}, 'n', -n))) AS change
  GROUP BY item_id, change.end_s
), runs AS (
  SELECT item_id, end_s, sum(n) OVER by_time AS cnt, lead(end_s) OVER by_time AS next_s
  FROM changes
  WINDOW by_time AS (PARTITION BY item_id ORDER BY end_s)
), counts AS (
  SELECT timestamp_seconds(at_s) AS window_end, item_id, cnt
  FROM runs LATERAL VIEW explode(sequence(end_s, next_s - {slide}, {slide})) AS at_s
  WHERE cnt > 0
), ranked AS (
  SELECT window_end, item_id, cnt,
         row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id ASC) AS rank
  FROM counts
)
SELECT window_end, CAST(rank AS INT) AS rank, item_id, cnt FROM ranked WHERE rank <= {n}
"""


def hot_items_sql(spark: SparkSession, base_dir: str, view: str = "behavior_events", n: int = 5) -> DataFrame:
    """Hot items as one SQL statement over a registered view of the feed."""
    b = _behavior(spark, base_dir)
    register_view(deliveries(b.select("seq", "item_id", "behavior", "ts")), view)
    return spark.sql(HOT_ITEMS_STATEMENT.format(view=view, size=HOUR, slide=5 * MINUTE, n=n))


def hot_items_table(spark: SparkSession, base_dir: str, view: str = "item_window_counts", n: int = 5) -> DataFrame:
    """Hot items with counts from DataFrame expressions, registered as a view, ranked in SQL."""
    counts = traffic.item_view_counts(_behavior(spark, base_dir), HOUR, 5 * MINUTE)
    counts.createOrReplaceTempView(view)
    return spark.sql(
        f"""
        SELECT window_end, CAST(rank AS INT) AS rank, item_id, cnt FROM (
          SELECT window_end, item_id, cnt,
                 row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS rank
          FROM {view})
        WHERE rank <= {int(n)}
        """
    )


def hot_items_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Insert and retract records as the hot-items ranking moves from one end to the next."""
    ranked = traffic.hot_items(_behavior(spark, base_dir), 5, HOUR, 5 * MINUTE)
    return ranking.ranking_changelog(ranked, "item_id", 5 * MINUTE)


def leaderboard_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One text block per window end listing the hot-items ranking."""
    ranked = traffic.hot_items(_behavior(spark, base_dir), 5, HOUR, 5 * MINUTE)
    return ranking.leaderboard_report(ranked, "item_id")


def top_n_per_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three most viewed categories per tumbling hour."""
    return traffic.top_categories(_behavior(spark, base_dir), 3, HOUR)


def page_views_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views per tumbling hour."""
    return traffic.page_views(_behavior(spark, base_dir), HOUR)


def salted_page_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views per hour through ten seq-hashed buckets."""
    return traffic.salted_page_views(_behavior(spark, base_dir), HOUR, 10)


def unique_visitors_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct page-viewing users per hour."""
    return traffic.unique_visitors(_behavior(spark, base_dir), HOUR)


def approx_unique_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct page-viewing users per hour (HyperLogLog++)."""
    return traffic.approx_unique_visitors(_behavior(spark, base_dir), HOUR)


def bitmap_offset_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The bitmap offset of every page-viewing user."""
    return traffic.visitor_offsets(_behavior(spark, base_dir))


def bitmap_unique_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct bitmap offsets of page-viewing users per hour."""
    return traffic.bitmap_unique_visitors(_behavior(spark, base_dir), HOUR)


def running_unique_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The running bitmap visitor count per hour, one row per new offset."""
    return traffic.running_unique_visitors(_behavior(spark, base_dir), HOUR)


def hourly_traffic_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views, exact visitors and bitmap visitors per hour."""
    return traffic.hourly_traffic_summary(_behavior(spark, base_dir), HOUR)



def conversion_funnel_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour, distinct users who viewed, carted, favourited and bought."""
    return traffic.conversion_funnel(_behavior(spark, base_dir), HOUR)


def hot_items_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five most viewed items of each category per sliding hour."""
    return traffic.hot_items_by_category(_behavior(spark, base_dir), 5, HOUR, 5 * MINUTE)
