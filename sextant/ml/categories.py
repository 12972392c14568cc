"""Classification of rows with numbers and text categories, by a stored pipeline.

Categories are numbered by how often training rows have them, and a tree splits on these numbers,
so any number of categories fits. One not seen in training gets the number after the last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sextant.plans.workspace import enable_checkpoints

MAX_DEPTH, MAX_BINS, SEED = 10, 128, 11


def fit(rows: DataFrame, categories: Sequence[str]) -> PipelineModel:
    """Fit a tree for the text ``label`` of ``rows`` to ``features array<double>`` and ``categories``."""
    enable_checkpoints(rows.sparkSession)
    labels = StringIndexer(inputCol="label", outputCol="label_number").fit(rows)
    numbered = [f"{c}_number" for c in categories]
    stages = [StringIndexer(inputCols=list(categories), outputCols=numbered, handleInvalid="keep"),
              VectorAssembler(inputCols=["numbers", *numbered], outputCol="inputs"),
              DecisionTreeClassifier(featuresCol="inputs", labelCol="label_number", maxDepth=MAX_DEPTH,
                                     maxBins=MAX_BINS, seed=SEED, predictionCol="number"),
              IndexToString(inputCol="number", outputCol="prediction", labels=labels.labels)]
    return Pipeline(stages=stages).fit(labels.transform(_prepared(rows)))


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``line_id, label, prediction`` of ``rows``."""
    return model.transform(_prepared(rows)).select("line_id", "label", "prediction")


def _prepared(rows: DataFrame) -> DataFrame:
    return rows.withColumn("numbers", array_to_vector("features"))


def per_label(train: DataFrame, scored: DataFrame) -> DataFrame:
    """``label, train_rows, test_rows, precision, recall`` of every label in either table.

    A label without predictions has precision 0, one without test rows recall 0.
    """
    is_right = (F.col("label") == F.col("prediction")).cast("long")
    zero = F.lit(0).cast("long")
    parts = [train.select("label", F.lit(1).alias("train"), zero.alias("test"), zero.alias("named"), zero.alias("hit")),
             scored.select("label", zero.alias("train"), F.lit(1).alias("test"), zero.alias("named"), is_right.alias("hit")),
             scored.select(F.col("prediction").alias("label"), zero.alias("train"), zero.alias("test"),
                           F.lit(1).alias("named"), zero.alias("hit"))]
    counts = parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy("label").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("train", "test", "named", "hit")])
    return counts.select("label", F.col("train").alias("train_rows"), F.col("test").alias("test_rows"), *[
        F.when(F.col(of) > 0, F.col("hit") / F.col(of)).otherwise(0.0).alias(name)
        for name, of in (("precision", "named"), ("recall", "test"))])
