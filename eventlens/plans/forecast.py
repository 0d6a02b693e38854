"""Forecasting jobs: a line through the training points, and the coming day's page views."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventlens.operators import forecast, view_forecast
from eventlens.session import new_run_dir, use_utc
from eventlens.sources.feeds import BEHAVIOR, POINTS, load_feed
from eventlens.sources.sinks import write_table

GD_SCHEMA = T.StructType(
    [
        T.StructField("iteration", T.IntegerType()),
        T.StructField("slope", T.DoubleType()),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("mse", T.DoubleType()),
        T.StructField("converged", T.BooleanType()),
    ]
)


def _points(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return load_feed(spark, base_dir, POINTS)


def linear_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit y on x with a distributed learner and write a prediction for every point with an x."""
    scored, _ = forecast.fit_and_score(_points(spark, base_dir))
    return write_table(scored, new_run_dir(spark, "linear_forecast"))


def linear_fit_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exact least-squares line with n, r2 and rmse, in one row."""
    return forecast.fit_summary(_points(spark, base_dir))


def linear_forecast_gd(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gradient descent with 10 iterations, step 0.5 and threshold 0.001: one row per step.

    ``slope`` and ``intercept`` are the coefficients after the step; ``mse`` is
    the training loss of the coefficients the step started from.
    """
    trace = forecast.gradient_descent(_points(spark, base_dir), iterations=10, step=0.5, threshold=0.001)
    rows = [(r["iteration"], r["slope"], r["intercept"], r["mse"], r["converged"]) for r in trace]
    return spark.createDataFrame(rows, GD_SCHEMA)


def traffic_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views of each category and hour of the last day, forecast from the days before.

    The forecasts are written as a table, and beside it a table with their error and that of repeating the day before.
    """
    use_utc(spark)
    run = new_run_dir(spark, "traffic_forecast")
    found = write_table(view_forecast.view_forecast(load_feed(spark, base_dir, BEHAVIOR)), os.path.join(run, "forecast"))
    write_table(view_forecast.forecast_errors(found), os.path.join(run, "errors"))
    return found.drop("plain")
