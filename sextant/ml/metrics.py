"""Classification and regression metrics as aggregations over scored rows.

Scored rows carry ``label`` and ``prediction``. Every metric is one aggregate (or one
``groupBy(label, prediction)`` of at most ``classes^2`` groups), never a collect of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def accuracy(scored: DataFrame) -> DataFrame:
    """``rows, correct, accuracy`` (accuracy null without rows)."""
    hit = (F.col("prediction") == F.col("label")).cast("long")
    agg = scored.agg(F.count(F.lit(1)).alias("rows"),
                     F.coalesce(F.sum(hit), F.lit(0)).alias("correct"))
    return agg.select("rows", "correct",
                      F.when(F.col("rows") > 0, F.col("correct") / F.col("rows"))
                       .alias("accuracy"))


def correct_rows(scored: DataFrame) -> DataFrame:
    """Rows whose prediction equals the label."""
    return scored.where(F.col("prediction") == F.col("label"))


def micro_precision_recall(scored: DataFrame) -> DataFrame:
    """``rows, precision, recall``: micro averages, both equal to accuracy."""
    acc = accuracy(scored)
    return acc.select("rows", F.col("accuracy").alias("precision"),
                      F.col("accuracy").alias("recall"))


def per_class_precision_recall(spark: SparkSession, scored: DataFrame, classes: int
                               ) -> DataFrame:
    """``class, precision, recall`` for every class ``0..classes-1``.

    Counts come from one ``groupBy(label, prediction)``; a zero denominator gives 0.0.
    """
    pairs = scored.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    per_class = pairs.select(
        F.explode(F.array(
            F.struct(F.col("label").alias("c"), F.col("n").alias("actual"),
                     F.lit(0).cast("long").alias("predicted"),
                     F.when(F.col("label") == F.col("prediction"), F.col("n"))
                      .otherwise(0).alias("hit")),
            F.struct(F.col("prediction").alias("c"), F.lit(0).cast("long").alias("actual"),
                     F.col("n").alias("predicted"), F.lit(0).cast("long").alias("hit")),
        )).alias("x")).select("x.*")
    totals = per_class.groupBy("c").agg(F.sum("actual").alias("actual"),
                                        F.sum("predicted").alias("predicted"),
                                        F.sum("hit").alias("hit"))
    all_classes = spark.range(classes).select(F.col("id").cast("double").alias("c"))
    joined = all_classes.join(F.broadcast(totals.where(F.col("c") < classes)), "c", "left")
    ratio = (lambda num, den:
             F.when(F.coalesce(F.col(den), F.lit(0)) > 0, F.col(num) / F.col(den))
              .otherwise(F.lit(0.0)))
    return joined.select(F.col("c").cast("int").alias("class"),
                         ratio("hit", "predicted").alias("precision"),
                         ratio("hit", "actual").alias("recall"))


def mean_squared_error(scored: DataFrame) -> DataFrame:
    """``rows, mse`` (mse null without rows)."""
    err = F.pow(F.col("label") - F.col("prediction"), 2)
    return scored.agg(F.count(F.lit(1)).alias("rows"), F.avg(err).alias("mse"))


def confusion(spark: SparkSession, scored: DataFrame, classes: int) -> DataFrame:
    """``label, prediction, test_rows`` for every pair of classes ``0..classes-1``."""
    counts = scored.groupBy(F.col("label").cast("int"), F.col("prediction").cast("int")).agg(
        F.count("*").alias("n"))
    pairs = spark.range(classes * classes).select(
        F.expr(f"cast(id div {classes} as int)").alias("label"), (F.col("id") % classes).cast("int").alias("prediction"))
    return pairs.join(F.broadcast(counts), ["label", "prediction"], "left").select(
        "label", "prediction", F.coalesce("n", F.lit(0)).cast("long").alias("test_rows"))
