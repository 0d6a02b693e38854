"""Linear forecasting of a label from one feature.

Three fits over the same training rows (both values non-NULL and finite;
repeated rows count each time):

- ``fit_summary``: the exact least-squares line from Spark's regression
  aggregates, which merge partial moments map-side in one pass.
- ``fit_and_score``: a distributed ``pyspark.ml`` LinearRegression on an
  assembled feature vector, then a prediction for every row with a feature.
- ``gradient_descent``: full-batch gradient descent with a fixed number of
  iterations, a step size and a convergence threshold; each iteration is one
  distributed aggregate returning two gradient sums.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel


def finite(c: str) -> Column:
    col = F.col(c)
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))


def training_rows(points: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """Rows usable for fitting: both values non-NULL and finite."""
    return points.filter(finite(x) & finite(y))


def fit_summary(points: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """One row: ``n, slope, intercept, r2, rmse`` of the least-squares line.

    With all ``x`` equal the line is undefined: slope, intercept and r2 are
    NULL and rmse is that of the mean.
    """
    t = training_rows(points, x, y)
    agg = t.agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_r2(y, x).alias("r2"),
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_syy(y, x).alias("syy"),
        F.regr_sxy(y, x).alias("sxy"),
    )
    sse = F.when(F.col("sxx") > 0, F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx")).otherwise(F.col("syy"))
    return agg.select(
        "n",
        F.when(F.col("sxx") > 0, F.col("slope")).alias("slope"),
        F.when(F.col("sxx") > 0, F.col("intercept")).alias("intercept"),
        F.when(F.col("sxx") > 0, F.col("r2")).alias("r2"),
        F.sqrt(F.greatest(sse, F.lit(0.0)) / F.col("n")).alias("rmse"),
    )


def fit_and_score(
    points: DataFrame, x: str = "x", y: str = "y", max_iter: int = 100, tol: float = 1e-9
) -> tuple[DataFrame, object]:
    """Fit ``y ~ x`` with ``pyspark.ml`` and score every row with a finite feature.

    Returns the scored rows ``x, y, prediction`` and the fitted model.
    """
    assembler = VectorAssembler(inputCols=[x], outputCol="features")
    train = assembler.transform(training_rows(points, x, y))
    model = LinearRegression(
        featuresCol="features", labelCol=y, maxIter=max_iter, tol=tol, regParam=0.0, solver="normal"
    ).fit(train)
    scored = model.transform(assembler.transform(points.filter(finite(x))))
    return scored.select(x, y, "prediction"), model


def gradient_descent(
    points: DataFrame,
    x: str = "x",
    y: str = "y",
    iterations: int = 10,
    step: float = 0.5,
    threshold: float = 0.001,
) -> list[dict]:
    """Full-batch gradient descent on the mean squared error.

    The feature and label are standardised first (one aggregate), so the step
    size means the same whatever their scale; the coefficients are mapped back.
    Stops after ``iterations`` steps, or earlier when the relative change of
    the loss falls below ``threshold``. Returns one record per step.
    """
    t = training_rows(points, x, y).select(F.col(x).alias("x"), F.col(y).alias("y"))
    t = t.persist(StorageLevel.MEMORY_AND_DISK)
    m = t.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("x").alias("mx"),
        F.stddev_pop("x").alias("sx"),
        F.avg("y").alias("my"),
        F.stddev_pop("y").alias("sy"),
    ).first()
    n, mx, my = m["n"], m["mx"], m["my"]
    sx = m["sx"] or 1.0
    sy = m["sy"] or 1.0
    z = t.select(((F.col("x") - mx) / sx).alias("u"), ((F.col("y") - my) / sy).alias("v"))
    w, b = 0.0, 0.0
    trace = []
    prev_loss = None
    for i in range(1, iterations + 1):
        r = F.lit(w) * F.col("u") + F.lit(b) - F.col("v")
        g = z.agg(F.sum(r * F.col("u")).alias("gw"), F.sum(r).alias("gb"), F.sum(r * r).alias("sse")).first()
        loss = g["sse"] / n
        w -= step * 2.0 * g["gw"] / n
        b -= step * 2.0 * g["gb"] / n
        slope = w * sy / sx
        intercept = my + sy * b - slope * mx
        converged = prev_loss is not None and prev_loss > 0 and abs(prev_loss - loss) / prev_loss < threshold
        trace.append(
            {"iteration": i, "slope": slope, "intercept": intercept, "mse": loss * sy * sy, "converged": converged}
        )
        if converged or (loss == 0 and not math.isnan(loss)):
            break
        prev_loss = loss
    t.unpersist()
    return trace
