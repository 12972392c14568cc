"""Multinomial naive Bayes with additive smoothing.

Fitting is one aggregation (row count and per-feature sums per label), so it costs one scan
and a shuffle of at most ``classes x tasks`` partial rows. With ``C`` training labels,
``N`` rows, ``d`` features and smoothing ``a``:

* ``log_prior_c = ln((n_c + a) / (N + C a))``
* ``log_theta_cj = ln((s_cj + a) / (sum_j s_cj + d a))``, ``s_cj`` the sum of feature ``j``
  over label ``c``.

The prediction is the label maximising ``log_prior_c + x . log_theta_c``, ties to the smaller
label, and is the label value itself (not an index).

The model is a stored table with a row per label and feature, however many labels there are.
With few labels, scoring is a projection with the parameters as literals, which stays in
generated code. With many, blocks of labels are compared with all rows one after another, and
each row carries its best label from block to block, so memory is bounded by one block.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from sextant.ml import kernels
from sextant.plans.workspace import work_dir

cloudpickle.register_pickle_by_value(kernels)

SMOOTHING = 1.1
#: Up to this many labels are written into the scoring expression.
LITERAL_LABELS = 50
#: Labels compared with the rows in one pass: a few megabytes of parameters per task.
BLOCK_LABELS = 50_000


@dataclass(frozen=True)
class NaiveBayesModel:
    """A fitted model: ``table`` holds ``label, feature, log_prior, log_theta``."""

    table: DataFrame
    width: int
    labels: int
    train_rows: int


def class_statistics(train: DataFrame, width: int) -> DataFrame:
    """``label, n, sums`` (array of per-feature sums) per training label."""
    return train.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.sum(F.get("features", j)) for j in range(width)]).alias("sums"))


def model_table(stats: DataFrame, rows: int, classes: int,
                smoothing: float = SMOOTHING) -> DataFrame:
    """``label, feature, log_prior, log_theta`` from :func:`class_statistics`.

    ``rows`` and ``classes`` are the training totals (sum of ``n`` and number of labels).
    """
    total = F.aggregate("sums", F.lit(0.0), lambda acc, x: acc + x)
    exploded = stats.select(
        "label", "n", F.posexplode("sums").alias("feature", "s"),
        total.alias("total"), F.size("sums").alias("width"))
    return exploded.select(
        "label", F.col("feature").cast("int").alias("feature"),
        F.log((F.col("n") + smoothing) / F.lit(rows + classes * smoothing)).alias("log_prior"),
        F.log((F.col("s") + smoothing) / (F.col("total") + F.col("width") * smoothing))
         .alias("log_theta"))


def fit(train: DataFrame, width: int, smoothing: float = SMOOTHING) -> NaiveBayesModel:
    """Fit on ``label, features``. The statistics are stored once, a row per label."""
    spark = train.sparkSession
    path = work_dir(spark, "naive_bayes_statistics")
    class_statistics(train, width).write.parquet(path)
    stats = spark.read.parquet(path)
    labels, rows = stats.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    return NaiveBayesModel(model_table(stats, rows, labels, smoothing), width, labels, rows)


def _best_label(parameters: list[Row], width: int) -> Column:
    """The best label for ``features``, from parameters ordered by label and feature."""
    best = []
    for at in range(0, len(parameters), width):
        score = F.lit(parameters[at]["log_prior"])
        for j, row in enumerate(parameters[at:at + width]):
            score = score + F.get("features", j) * F.lit(row["log_theta"])
        best.append(F.struct(score.alias("score"), F.lit(-parameters[at]["label"]).alias("minus")))
    if not best:
        return F.lit(None).cast("double")
    return -(F.greatest(*best) if len(best) > 1 else best[0])["minus"] + F.lit(0.0)


def score(model: NaiveBayesModel, rows: DataFrame, block_labels: int = BLOCK_LABELS) -> DataFrame:
    """``line_id, label, prediction`` for rows with ``features``.

    The prediction is null where the model has no labels.
    """
    ordered = model.table.orderBy("label", "feature")
    if model.labels <= min(LITERAL_LABELS, block_labels):
        best = _best_label(ordered.collect(), model.width)
        return rows.select("line_id", "label", best.alias("prediction"))
    spark = rows.sparkSession
    blocks = -(-model.labels // block_labels)
    found = rows.select("line_id", "label", "features", F.lit(None).cast("double").alias("best"),
                        F.lit(None).cast("double").alias("prediction"))
    for block in range(blocks):
        part = ordered.where(F.pmod(F.xxhash64("label"), F.lit(blocks)) == block).toPandas()
        shared = spark.sparkContext.broadcast((
            part["label"].to_numpy()[::model.width], part["log_prior"].to_numpy()[::model.width],
            part["log_theta"].to_numpy().reshape(-1, model.width)))
        path = work_dir(spark, "naive_bayes_scores")
        found.mapInArrow(kernels.better_labels(shared), found.schema).write.parquet(path)
        shared.unpersist()
        found = spark.read.parquet(path)
    return found.select("line_id", "label", "prediction")


def predict_vector(model: NaiveBayesModel, vector: tuple[float, ...]) -> DataFrame:
    """The ``prediction`` for one vector."""
    one = model.table.sparkSession.range(1).select(
        F.col("id").alias("line_id"), F.lit(None).cast("double").alias("label"),
        F.array(*[F.lit(float(v)) for v in vector]).alias("features"))
    return score(model, one).select("prediction")
