"""Naive Bayes jobs over the landed ``bayes_rows`` table (``label,f1 f2 f3 f4`` lines).

Rows are split 60/40 by the seeded md5 position of their landing id; the model is fitted on
the training part (see :mod:`sextant.ml.bayes`) and scored on the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.jobs import duck
from sextant.ml import bayes, metrics, split
from sextant.plans.partitioning import spread
from sextant.plans.workspace import work_dir
from sextant.sources import vectors
from sextant.sources.tables import read_landing, read_table, table_path, write_load

TRAIN_SHARE = 0.6
# The ad-hoc count vector classified by the report.
PROBE_VECTOR = (0.0, 2.0, 0.0, 1.0)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bayes_rows")


def _parts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    rows = vectors.load_bayes_rows(_lines(spark, data_dir))
    train, test = split.split_parts(rows, [TRAIN_SHARE])
    return train, test


def _model(spark: SparkSession, data_dir: str):
    train, test = _parts(spark, data_dir)
    return bayes.fit(train, vectors.BAYES_WIDTH), test


def run_load_bayes_rows(spark: SparkSession, lines_path: str, out_dir: str) -> DataFrame:
    """Load the lines at ``lines_path`` into ``out_dir``: ``typed`` rows and a ``quarantine``.

    Every line id is in exactly one of the two; the quarantine gives the reason.
    """
    lines = spread(read_landing(spark, lines_path))
    return write_load(vectors.load_bayes_rows(lines), vectors.bayes_rows_quarantine(lines), out_dir)


def load_bayes_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, label, features`` of valid count lines."""
    return run_load_bayes_rows(spark, table_path(data_dir, "bayes_rows"),
                               work_dir(spark, "load_bayes_rows"))


def nb_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model parameters: ``label, feature, log_prior, log_theta``."""
    return _model(spark, data_dir)[0].table


def nb_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows with predictions: ``line_id, label, prediction``."""
    model, test = _model(spark, data_dir)
    return bayes.score(model, test)


def nb_predict_vector(spark: SparkSession, data_dir: str,
                      vector: tuple[float, ...] = PROBE_VECTOR) -> DataFrame:
    """Prediction for one ad-hoc count vector: ``prediction``."""
    return bayes.predict_vector(_model(spark, data_dir)[0], vector)


def nb_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """``test_rows, correct, accuracy`` on the held-out rows."""
    model, test = _model(spark, data_dir)
    acc = metrics.accuracy(bayes.score(model, test))
    return acc.select(F.col("rows").alias("test_rows"), "correct", "accuracy")


def filter_correct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows predicted right: ``line_id, label, prediction``."""
    model, test = _model(spark, data_dir)
    return metrics.correct_rows(bayes.score(model, test))


def run_naive_bayes(spark: SparkSession, lines_path: str, out_dir: str,
                    vector: tuple[float, ...] = PROBE_VECTOR) -> DataFrame:
    """Load, split 60/40, fit, score; write quarantine, parameters and scored test rows.

    Returns one row: ``train_rows, test_rows, accuracy, vector_prediction``.
    """
    lines = spread(read_landing(spark, lines_path))
    parsed = vectors.parse_label_first(F.col("value"), vectors.BAYES_WIDTH, True)
    vectors.quarantine_rows(lines, parsed).write.mode("errorifexists").parquet(
        f"{out_dir}/quarantine")
    rows = vectors.typed_rows(lines, parsed)
    train, test = split.split_parts(rows, [TRAIN_SHARE])
    model = bayes.fit(train, vectors.BAYES_WIDTH)
    model.table.write.mode("errorifexists").parquet(f"{out_dir}/model")
    bayes.score(model, test).write.mode("errorifexists").parquet(f"{out_dir}/scored")
    scored = spark.read.parquet(f"{out_dir}/scored")
    acc = metrics.accuracy(scored)
    probe = F.lit(bayes.predict_vector(model, vector).first()["prediction"]).cast("double")
    return acc.select(F.lit(model.train_rows).cast("bigint").alias("train_rows"),
                      F.col("rows").alias("test_rows"), "accuracy",
                      probe.alias("vector_prediction"))


def naive_bayes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`run_naive_bayes` on ``bayes_rows`` into a fresh work folder."""
    return run_naive_bayes(spark, table_path(data_dir, "bayes_rows"),
                           work_dir(spark, "naive_bayes"))


# ---------------------------------------------------------------------------------------
# DuckDB reference queries.

_NB_CTE = f"""
split_lines AS (SELECT line_id, value, {duck.split('value', ',')} AS f FROM bayes_rows),
parsed AS (
  SELECT line_id, coalesce(len(f), 0) AS n, {duck.as_double('f[1]')} AS label,
         {duck.split('f[2]', ' ')} AS ff
  FROM split_lines),
typed AS (
  SELECT line_id, label, ff,
         list_transform(ff, lambda x: {duck.as_double('x')}) AS xs
  FROM parsed WHERE n >= 2),
valid AS (
  SELECT line_id, label, xs AS features, {duck.split_u('line_id')} AS u FROM typed
  WHERE label IS NOT NULL AND len(ff) = 4 AND list_count(xs) = 4 AND list_min(xs) >= 0),
train AS (SELECT * FROM valid WHERE u < 0.6),
test AS (SELECT * FROM valid WHERE u >= 0.6),
stats AS (
  SELECT label, count(*) AS n, sum(features[1]) AS s1, sum(features[2]) AS s2,
         sum(features[3]) AS s3, sum(features[4]) AS s4
  FROM train GROUP BY label),
totals AS (SELECT sum(n) AS rows_, count(*) AS classes FROM stats),
model AS (
  SELECT label,
         ln((n + 1.1::DOUBLE) / (rows_ + classes * 1.1::DOUBLE)) AS lp,
         ln((s1 + 1.1::DOUBLE) / (s1 + s2 + s3 + s4 + 4.4::DOUBLE)) AS t1,
         ln((s2 + 1.1::DOUBLE) / (s1 + s2 + s3 + s4 + 4.4::DOUBLE)) AS t2,
         ln((s3 + 1.1::DOUBLE) / (s1 + s2 + s3 + s4 + 4.4::DOUBLE)) AS t3,
         ln((s4 + 1.1::DOUBLE) / (s1 + s2 + s3 + s4 + 4.4::DOUBLE)) AS t4
  FROM stats, totals),
scored AS (
  SELECT line_id, label, prediction FROM (
    SELECT test.line_id, test.label, model.label AS prediction,
           row_number() OVER (PARTITION BY test.line_id ORDER BY
             model.lp + test.features[1] * model.t1 + test.features[2] * model.t2
             + test.features[3] * model.t3 + test.features[4] * model.t4 DESC,
             model.label) AS rn
    FROM test, model) WHERE rn = 1),
probe AS (
  SELECT label AS prediction FROM model
  ORDER BY lp + 0.0 * t1 + 2.0 * t2 + 0.0 * t3 + 1.0 * t4 DESC, label LIMIT 1)
"""

LOAD_BAYES_ROWS_SQL = f"""WITH {_NB_CTE}
SELECT line_id, label, features FROM valid"""

NB_TRAIN_SQL = f"""WITH {_NB_CTE}
SELECT label, CAST(j - 1 AS INTEGER) AS feature, lp AS log_prior,
       [t1, t2, t3, t4][j] AS log_theta
FROM model, range(1, 5) AS r(j)"""

NB_PREDICT_SQL = f"""WITH {_NB_CTE}
SELECT line_id, label, prediction FROM scored"""

NB_PREDICT_VECTOR_SQL = f"""WITH {_NB_CTE}
SELECT prediction FROM probe"""

NB_ACCURACY_SQL = f"""WITH {_NB_CTE}
SELECT count(*) AS test_rows, count(*) FILTER (WHERE prediction = label) AS correct,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE prediction = label) / count(*) END
         AS accuracy
FROM scored"""

FILTER_CORRECT_SQL = f"""WITH {_NB_CTE}
SELECT line_id, label, prediction FROM scored WHERE prediction = label"""

NAIVE_BAYES_JOB_SQL = f"""WITH {_NB_CTE}
SELECT (SELECT count(*) FROM train) AS train_rows, count(*) AS test_rows,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE prediction = label) / count(*) END
         AS accuracy,
       (SELECT prediction FROM probe) AS vector_prediction
FROM scored"""
