"""What shoppers do over time: visits, purchases after ad clicks, and items bought by the same people."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import HOUR, MINUTE
from eventlens.operators.sequences import bucket_of, prefix_across_buckets
from eventlens.session import new_run_dir
from eventlens.sources.feeds import deliveries
from eventlens.sources.sinks import write_table

#: Hours of one user that a task scans at once.
BUCKET_S = HOUR
#: Items of a buyer from which pairs aren't written out.
MANY_ITEMS = 1000


def _kept(df: DataFrame, job: str) -> DataFrame:
    """Written and read back, as the next steps read it more than once."""
    return write_table(df, new_run_dir(df.sparkSession, job))


def user_sessions(behavior: DataFrame, idle_s: int = 30 * MINUTE) -> DataFrame:
    """Visits of each user, cut where more than ``idle_s`` pass between two actions.

    Returns ``user_id, session_start, session_end, events, items, views, buys``.

    Actions are first cut within each hour of a user. These pieces, a few for each
    hour at most, are then joined to visits of any length. So a busy user's
    actions are spread over tasks, and only their pieces are seen together.
    """
    rows = deliveries(behavior.select("seq", "user_id", "item_id", "behavior", "epoch_s"))
    rows = rows.withColumn("hour", bucket_of("epoch_s", BUCKET_S))
    in_hour = Window.partitionBy("user_id", "hour").orderBy("epoch_s")
    cut = F.coalesce(F.col("epoch_s") - F.lag("epoch_s").over(in_hour) > idle_s, F.lit(False)).cast("int")
    pieces = (
        rows.withColumn("cut", cut)
        .withColumn("piece", F.sum("cut").over(in_hour))
        .groupBy("user_id", "hour", "piece", "item_id")
        .agg(
            F.min("epoch_s").alias("first_s"),
            F.max("epoch_s").alias("last_s"),
            F.count("*").alias("events"),
            F.count_if(F.col("behavior") == "pv").alias("views"),
            F.count_if(F.col("behavior") == "buy").alias("buys"),
        )
    )
    pieces = _kept(pieces, "session-pieces")

    of_user = Window.partitionBy("user_id").orderBy("hour", "piece")
    before = F.lag("last_s").over(of_user)
    starts = F.when(before.isNull() | (F.col("first_s") - before > idle_s), F.col("first_s"))
    sessions = (
        pieces.groupBy("user_id", "hour", "piece")
        .agg(F.min("first_s").alias("first_s"), F.max("last_s").alias("last_s"))
        .withColumn("starts", starts)
        .select("user_id", "hour", "piece", F.max("starts").over(of_user).alias("start_s"))
    )
    by_item = (
        pieces.join(sessions, ["user_id", "hour", "piece"])
        .groupBy("user_id", "start_s", "item_id")
        .agg(F.max("last_s").alias("last_s"), *[F.sum(c).alias(c) for c in ("events", "views", "buys")])
    )
    return by_item.groupBy("user_id", "start_s").agg(
        F.timestamp_seconds(F.max("last_s")).alias("session_end"),
        F.sum("events").alias("events"),
        F.count("*").alias("items"),
        F.sum("views").alias("views"),
        F.sum("buys").alias("buys"),
    ).select(
        "user_id", F.timestamp_seconds("start_s").alias("session_start"), "session_end", "events", "items", "views", "buys"
    )


def purchase_attribution(behavior: DataFrame, clicks: DataFrame, within_s: int = 24 * HOUR) -> DataFrame:
    """Each purchase with the last ad that its buyer clicked at most ``within_s`` before it.

    Returns ``buy_seq, user_id, item_id, buy_ts, click_seq, ad_id, click_ts``. A click
    in the second of the purchase counts; of several in one second, the last to arrive does.

    Purchases and clicks of a user are scanned hour by hour, in different tasks. What comes in
    from earlier hours is only the last click of each.
    """
    buys = deliveries(behavior.filter(F.col("behavior") == "buy").select("seq", "user_id", "item_id", "epoch_s"))
    ads = deliveries(clicks.select("seq", "user_id", "ad_id", "epoch_s"))
    click = F.struct(F.col("epoch_s").alias("s"), "seq", "ad_id")
    events = buys.select("*", F.lit(1).alias("is_buy"), F.lit(None).cast("struct<s: long, seq: long, ad_id: long>").alias("click"))
    events = events.unionByName(ads.select("*", F.lit(0).alias("is_buy"), click.alias("click")), allowMissingColumns=True)
    events = _kept(events.drop("ad_id").withColumn("hour", bucket_of("epoch_s", BUCKET_S)), "buys-and-clicks")
    last = prefix_across_buckets(events, ["user_id"], "hour", ["epoch_s", "is_buy", "seq"], "click", "max", "last")
    counts = F.col("epoch_s") - F.col("last.s") <= within_s
    return last.filter("is_buy = 1").select(
        F.col("seq").alias("buy_seq"),
        "user_id",
        "item_id",
        F.timestamp_seconds("epoch_s").alias("buy_ts"),
        F.when(counts, F.col("last.seq")).alias("click_seq"),
        F.when(counts, F.col("last.ad_id")).alias("ad_id"),
        F.when(counts, F.timestamp_seconds("last.s")).alias("click_ts"),
    )


def bought_together(behavior: DataFrame, n: int = 5, many: int = MANY_ITEMS) -> DataFrame:
    """For each item, the ``n`` others with the most common buyers: ``item_id, rank, other_item_id, buyers``.

    Pairs are written out for buyers of up to ``many`` items. A buyer of more, such as a
    reseller with 100,000 items, would give billions. These few buyers are treated the other way
    round. Items bought by the same ones of them are a class, and two classes have a
    fixed number of them in common. Without other common buyers, only the first ``n + 1`` items
    of a class can be among the best, as equal counts are ranked by id. So the counts stay
    exact. The work for large buyers grows with the pairs of classes that share one.
    """
    bought = deliveries(behavior.filter(F.col("behavior") == "buy").select("user_id", "item_id"))
    items = F.count("*").over(Window.partitionBy("user_id"))
    bought = _kept(bought.withColumn("is_large", items > many), "buyers")

    small = bought.filter("NOT is_large").select("user_id", "item_id")
    others = small.withColumnRenamed("item_id", "other_item_id")
    pairs = small.join(others, "user_id").filter("item_id <> other_item_id")
    pairs = pairs.groupBy("item_id", "other_item_id").agg(F.count("*").alias("few"))

    classes = _kept(
        bought.filter("is_large").groupBy("item_id").agg(F.array_sort(F.collect_set("user_id")).alias("large")), "item-classes"
    )
    in_class = Window.partitionBy("large").orderBy("item_id")
    first = classes.withColumn("place", F.row_number().over(in_class)).filter(F.col("place") <= n + 1)
    buyers = classes.select("large").distinct().withColumn("buyer", F.explode("large"))
    near = (
        buyers.join(buyers.withColumnRenamed("large", "other_large"), "buyer")
        .groupBy("large", "other_large").agg(F.count("*").alias("common"))
        .join(first.select(F.col("large").alias("other_large"), F.col("item_id").alias("other_item_id")), "other_large")
    )
    of_class = Window.partitionBy("large").orderBy(F.desc("common"), "other_item_id")
    near = near.withColumn("place", F.row_number().over(of_class)).filter(F.col("place") <= n + 1)
    by_class = classes.join(near.select("large", "other_item_id"), "large").filter("item_id <> other_item_id")

    candidates = pairs.unionByName(by_class.select("item_id", "other_item_id", F.lit(0).cast("long").alias("few")))
    candidates = candidates.groupBy("item_id", "other_item_id").agg(F.sum("few").alias("few"))
    both = candidates.join(classes, "item_id", "left").join(
        classes.select(F.col("item_id").alias("other_item_id"), F.col("large").alias("other_large")), "other_item_id", "left"
    )
    common = F.coalesce(F.size(F.array_intersect("large", "other_large")), F.lit(0))
    counted = both.select("item_id", "other_item_id", (F.col("few") + F.greatest(common, F.lit(0))).alias("buyers"))
    best = Window.partitionBy("item_id").orderBy(F.desc("buyers"), "other_item_id")
    return counted.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= n).select(
        "item_id", "rank", "other_item_id", "buyers"
    )
