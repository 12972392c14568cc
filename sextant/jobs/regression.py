"""Linear regression jobs over the landed ``regression_rows`` table (``y,f1 f2`` lines).

Rows are split 80/20 by the seeded md5 position of their landing id. The gradient-descent
model takes 100 full-batch steps of size ``1e-8 / sqrt(t)`` from zero (stopping early on a
small relative move); the exact fit solves the normal equations. Both read the training rows
once (see :mod:`sextant.ml.regression`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.jobs import duck
from sextant.ml import metrics, regression, split
from sextant.plans.partitioning import spread
from sextant.plans.workspace import work_dir
from sextant.sources import vectors
from sextant.sources.tables import read_landing, read_table, table_path, write_load

TRAIN_SHARE = 0.8


def _parts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    rows = vectors.load_regression_rows(read_table(spark, data_dir, "regression_rows"))
    train, test = split.split_parts(rows, [TRAIN_SHARE])
    return train, test


def _descent(spark: SparkSession, data_dir: str):
    train, test = _parts(spark, data_dir)
    m = regression.moments(train, vectors.REGRESSION_WIDTH)
    return regression.gradient_descent(m), m, test


def _weights_row(spark: SparkSession, weights: list[float] | None) -> DataFrame:
    w = weights or [None, None]
    return spark.range(1).select(F.lit(w[0]).cast("double").alias("weight_0"),
                                 F.lit(w[1]).cast("double").alias("weight_1"))


def run_load_regression_rows(spark: SparkSession, lines_path: str, out_dir: str) -> DataFrame:
    """Load the lines at ``lines_path`` into ``out_dir``: ``typed`` rows and a ``quarantine``.

    Every line id is in exactly one of the two; the quarantine gives the reason.
    """
    lines = spread(read_landing(spark, lines_path))
    return write_load(vectors.load_regression_rows(lines), vectors.regression_rows_quarantine(lines), out_dir)


def load_regression_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, label, features`` of valid regression lines."""
    return run_load_regression_rows(spark, table_path(data_dir, "regression_rows"),
                                    work_dir(spark, "load_regression_rows"))


def linreg_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-descent weights: ``weight_0, weight_1, steps``."""
    fit, _, _ = _descent(spark, data_dir)
    return _weights_row(spark, fit.weights).withColumn("steps", F.lit(fit.steps).cast("int"))


def linreg_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows with predictions: ``line_id, label, prediction``."""
    fit, _, test = _descent(spark, data_dir)
    return regression.score(fit.weights, test)


def linreg_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """``test_rows, mse`` of the gradient-descent weights on the held-out rows."""
    fit, _, test = _descent(spark, data_dir)
    err = metrics.mean_squared_error(regression.score(fit.weights, test))
    return err.select(F.col("rows").alias("test_rows"), "mse")


def least_squares_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact weights and their held-out error: ``weight_0, weight_1, test_mse``."""
    train, test = _parts(spark, data_dir)
    w = regression.least_squares(regression.moments(train, vectors.REGRESSION_WIDTH))
    err = metrics.mean_squared_error(regression.score(w, test))
    ww = w or [None, None]
    return err.select(F.lit(ww[0]).cast("double").alias("weight_0"),
                      F.lit(ww[1]).cast("double").alias("weight_1"),
                      F.col("mse").alias("test_mse"))


def run_linear_regression(spark: SparkSession, lines_path: str, out_dir: str) -> DataFrame:
    """Load, split 80/20, fit by gradient descent; write quarantine and weights.

    Returns ``train_rows, test_rows, steps, weight_0, weight_1, test_mse``.
    """
    lines = spread(read_landing(spark, lines_path))
    parsed = vectors.parse_label_first(F.col("value"), vectors.REGRESSION_WIDTH)
    vectors.quarantine_rows(lines, parsed).write.mode("errorifexists").parquet(
        f"{out_dir}/quarantine")
    train, test = split.split_parts(vectors.typed_rows(lines, parsed), [TRAIN_SHARE])
    m = regression.moments(train, vectors.REGRESSION_WIDTH)
    fit = regression.gradient_descent(m)
    weights = _weights_row(spark, fit.weights).withColumn("steps", F.lit(fit.steps))
    weights.write.mode("errorifexists").parquet(f"{out_dir}/weights")
    err = metrics.mean_squared_error(regression.score(fit.weights, test))
    return err.select(F.lit(m.n).cast("bigint").alias("train_rows"),
                      F.col("rows").alias("test_rows"),
                      F.lit(fit.steps).cast("int").alias("steps"),
                      F.lit(fit.weights[0]).cast("double").alias("weight_0"),
                      F.lit(fit.weights[1]).cast("double").alias("weight_1"),
                      F.col("mse").alias("test_mse"))


def linear_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`run_linear_regression` on ``regression_rows`` into a fresh work folder."""
    return run_linear_regression(spark, table_path(data_dir, "regression_rows"),
                                 work_dir(spark, "linear_regression"))


# ---------------------------------------------------------------------------------------
# DuckDB reference queries. The descent is a recursive query over the training moments.

_LR_CTE = f"""
split_lines AS (SELECT line_id, value, {duck.split('value', ',')} AS f FROM regression_rows),
parsed AS (
  SELECT line_id, coalesce(len(f), 0) AS n, {duck.as_double('f[1]')} AS label,
         {duck.split('f[2]', ' ')} AS ff
  FROM split_lines),
typed AS (
  SELECT line_id, label, ff, list_transform(ff, lambda x: {duck.as_double('x')}) AS xs
  FROM parsed WHERE n >= 2),
valid AS (
  SELECT line_id, label, xs AS features, xs[1] AS x1, xs[2] AS x2,
         {duck.split_u('line_id')} AS u
  FROM typed WHERE label IS NOT NULL AND len(ff) = 2 AND list_count(xs) = 2),
train AS (SELECT * FROM valid WHERE u < 0.8),
test AS (SELECT * FROM valid WHERE u >= 0.8),
m AS (SELECT count(*) AS n, sum(x1 * x1) AS a, sum(x1 * x2) AS b, sum(x2 * x2) AS c,
             sum(x1 * label) AS p, sum(x2 * label) AS q FROM train),
gd(t, w0, w1, done) AS (
  SELECT 0, 0.0::DOUBLE, 0.0::DOUBLE, (SELECT n FROM m) = 0
  UNION ALL
  SELECT t + 1, nw0, nw1,
         (t + 1 >= 2 AND sqrt((nw0 - w0) ^ 2 + (nw1 - w1) ^ 2)
                         < 0.001 * greatest(sqrt(nw0 ^ 2 + nw1 ^ 2), 1.0)) OR t + 1 >= 100
  FROM (SELECT t, w0, w1,
               w0 - (1e-8 / sqrt(t + 1)) * ((a * w0 + b * w1 - p) / n) AS nw0,
               w1 - (1e-8 / sqrt(t + 1)) * ((b * w0 + c * w1 - q) / n) AS nw1
        FROM gd, m WHERE NOT done)),
fit AS (SELECT t AS steps, w0, w1 FROM gd ORDER BY t DESC LIMIT 1),
exact AS (
  SELECT CASE WHEN ok THEN (c * p - b * q) / (a * c - b * b) END AS w0,
         CASE WHEN ok THEN (a * q - b * p) / (a * c - b * b) END AS w1
  FROM (SELECT *, a > 0 AND c > 0
                  AND (1 + abs(b / sqrt(a * c))) / (1 - abs(b / sqrt(a * c))) <= 1e12 AS ok
        FROM m))
"""

LOAD_REGRESSION_ROWS_SQL = f"""WITH RECURSIVE {_LR_CTE}
SELECT line_id, label, features FROM valid"""

LINREG_TRAIN_SQL = f"""WITH RECURSIVE {_LR_CTE}
SELECT w0 AS weight_0, w1 AS weight_1, CAST(steps AS INTEGER) AS steps FROM fit"""

LINREG_PREDICT_SQL = f"""WITH RECURSIVE {_LR_CTE}
SELECT line_id, label, x1 * w0 + x2 * w1 AS prediction FROM test, fit"""

LINREG_MSE_SQL = f"""WITH RECURSIVE {_LR_CTE}
SELECT count(*) AS test_rows, avg((label - (x1 * w0 + x2 * w1)) ^ 2) AS mse FROM test, fit"""

LEAST_SQUARES_FIT_SQL = f"""WITH RECURSIVE {_LR_CTE}
SELECT exact.w0 AS weight_0, exact.w1 AS weight_1,
       avg((label - (x1 * exact.w0 + x2 * exact.w1)) ^ 2) AS test_mse
FROM test, exact GROUP BY exact.w0, exact.w1"""

LINEAR_REGRESSION_JOB_SQL = f"""WITH RECURSIVE {_LR_CTE}
SELECT (SELECT n FROM m) AS train_rows, count(*) AS test_rows, CAST(steps AS INTEGER) AS steps,
       w0 AS weight_0, w1 AS weight_1, avg((label - (x1 * w0 + x2 * w1)) ^ 2) AS test_mse
FROM test, fit GROUP BY steps, w0, w1"""
