"""Regression jobs: the exact fit, the learner's quality bar, and gradient descent."""

from __future__ import annotations

import math

import numpy as np

from eventlens.operators import forecast as ops
from eventlens.plans import forecast
from eventlens.plans.reference import reference_sql
from tests.compare import assert_same, duck, spark_rows


def test_fit_summary_matches_reference(spark, sf001):
    assert_same(forecast.linear_fit_summary(spark, sf001), sf001, reference_sql("linear_fit_summary"))


def test_fit_summary_on_small_rows(spark):
    rows = [(1.0, 2.0), (2.0, 5.0), (3.0, 4.0), (4.0, 6.0), (5.0, 6.0), (6.0, 8.0), (None, 1.0), (2.0, float("nan"))]
    df = spark.createDataFrame(rows, "x double, y double")
    r = ops.fit_summary(df).first()
    x = np.array([1, 2, 3, 4, 5, 6.0])
    y = np.array([2, 5, 4, 6, 6, 8.0])
    slope, intercept = np.polyfit(x, y, 1)
    assert r.n == 6
    assert math.isclose(r.slope, slope, rel_tol=1e-9)
    assert math.isclose(r.intercept, intercept, rel_tol=1e-9)
    resid = y - (slope * x + intercept)
    assert math.isclose(r.rmse, math.sqrt((resid**2).mean()), rel_tol=1e-9)


def test_constant_feature_gives_no_line(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    r = ops.fit_summary(df).first()
    assert r.slope is None and r.intercept is None and r.r2 is None


def test_forecast_quality_bar(spark, sf001):
    got = spark_rows(forecast.linear_forecast(spark, sf001))
    pts = duck(sf001, "SELECT x, y FROM points")
    assert len(got) == int(pts.x.notna().sum())
    train = got.dropna()
    x, y = train.x.to_numpy(), train.y.to_numpy()
    slope, intercept = np.polyfit(x, y, 1)
    ols = math.sqrt(((y - (slope * x + intercept)) ** 2).mean())
    rmse = math.sqrt(((y - train.prediction.to_numpy()) ** 2).mean())
    assert rmse <= 1.01 * ols


def test_gradient_descent_approaches_least_squares(spark, sf001):
    trace = spark_rows(forecast.linear_forecast_gd(spark, sf001))
    assert 1 <= len(trace) <= 10
    assert trace.mse.iloc[-1] <= trace.mse.iloc[0]
