"""Hourly page views of each category, forecast a day ahead."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import DAY, HOUR
from eventlens.session import new_run_dir
from eventlens.sources.feeds import deliveries
from eventlens.sources.sinks import write_table

#: Views of a category at which its own hours weigh as much as those of the whole shop.
SHOP_VIEWS = 200


def view_forecast(behavior: DataFrame, shop_views: float = SHOP_VIEWS) -> DataFrame:
    """Forecast the last day on record: ``category_id, window_end, predicted, views, plain``.

    A category's views per day, averaged over the days before, are spread over the hours. The hours follow
    the category's own history as far as it has views, and the shop's otherwise. ``views`` are the
    true numbers, ``plain`` those of the same hour a day earlier. Every category with an earlier view has 24 rows.
    Without an earlier day there are none.
    """
    views = deliveries(behavior.filter(F.col("behavior") == "pv").select("seq", "category_id", "epoch_s"))
    hourly = write_table(
        views.groupBy("category_id", F.floor(F.col("epoch_s") / HOUR).alias("hour")).agg(F.count("*").alias("views")),
        new_run_dir(behavior.sparkSession, "hourly-views"),
    )
    first, last = hourly.agg(F.min("hour"), F.max("hour")).first()
    hours = DAY // HOUR
    test_day, days = (last or 0) // hours, (last or 0) // hours - (first or 0) // hours
    in_day = hourly.withColumn("day", F.floor(F.col("hour") / hours)).withColumn("hour", F.pmod("hour", F.lit(hours)))
    history = in_day.filter(F.col("day") < test_day)
    shop = history.groupBy("hour").agg(F.sum("views").alias("shop"))
    shares = shop.select("hour", (F.col("shop") / shop.agg(F.sum("shop")).first()[0]).alias("share")) if days else shop.withColumn("share", F.lit(0.0))

    def seen(on) -> Column:
        return F.coalesce(F.sum(F.when(on, F.col("views"))), F.lit(0))

    by_hour = in_day.groupBy("category_id", "hour").agg(
        seen(F.col("day") < test_day).alias("own"),
        seen(F.col("day") == test_day).alias("views"),
        seen(F.col("day") == test_day - 1).alias("plain"),
    )
    totals = history.groupBy("category_id").agg(F.sum("views").alias("total"))
    cells = totals.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(hours - 1).cast("long"))).alias("hour"))
    cells = cells.join(by_hour, ["category_id", "hour"], "left").join(F.broadcast(shares), "hour", "left").fillna(0)
    share = (F.col("own") + shop_views * F.col("share")) / (F.col("total") + shop_views)
    return cells.select(
        "category_id",
        F.timestamp_seconds((F.col("hour") + 1 + test_day * hours) * HOUR).alias("window_end"),
        (F.col("total") / max(days, 1) * share).alias("predicted"),
        "views",
        "plain",
    )


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """One row with the root mean squared errors of the forecast and of the plain one: ``rmse, plain_rmse``."""

    def error(of: str) -> Column:
        return F.sqrt(F.avg(F.pow(F.col(of) - F.col("views"), 2)))

    return forecast.agg(error("predicted").alias("rmse"), error("plain").alias("plain_rmse"))
