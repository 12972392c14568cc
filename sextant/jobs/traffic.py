"""The traffic classifier over the landed ``connection_records`` table."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.functions.text import field, split_fields
from sextant.ml import categories, split
from sextant.plans.partitioning import spread
from sextant.plans.workspace import work_dir
from sextant.sources import vectors
from sextant.sources.tables import read_landing, stored, table_path

TEXT_FIELDS = ("protocol", "service", "status")
TRAIN_SHARE = 0.8


def _connections(lines: DataFrame) -> DataFrame:
    """``line_id, label, features`` and the text fields of valid connection lines."""
    parsed = vectors.parse_connection(F.col("value"))
    texts = [field(split_fields("value", ","), i).alias(name) for i, name in enumerate(TEXT_FIELDS, 1)]
    return lines.select("line_id", "value", F.inline(parsed.row)).where("reason IS NULL").select(
        "line_id", "label", "features", *texts)


def run_traffic_classifier(spark: SparkSession, lines_path: str, out_dir: str) -> DataFrame:
    """Train on four fifths of the valid lines and report how well each label of the rest is found.

    Writes ``quarantine``, the ``scored`` test lines, the ``model`` (see :func:`classify_traffic`)
    and ``labels``, which is returned: ``label, train_rows, test_rows, precision, recall``.
    """
    lines = spread(read_landing(spark, lines_path))
    stored(vectors.connection_features_quarantine(lines), f"{out_dir}/quarantine")
    train, test = split.split_parts(stored(_connections(lines), f"{out_dir}/rows"), [TRAIN_SHARE])
    if not train.head(1):
        raise ValueError(f"no valid connection lines to train on in {lines_path}")
    model = categories.fit(train, TEXT_FIELDS)
    model.write().save(f"{out_dir}/model")
    scored = stored(categories.predict(model, test), f"{out_dir}/scored")
    return stored(categories.per_label(train, scored), f"{out_dir}/labels")


def classify_traffic(spark: SparkSession, lines_path: str, model_dir: str) -> DataFrame:
    """Traffic labels of new connections by a stored model: ``line_id, label, prediction``."""
    return categories.predict(PipelineModel.load(model_dir), _connections(read_landing(spark, lines_path)))


def traffic_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each traffic label is recognised: ``label, train_rows, test_rows, precision, recall``."""
    return run_traffic_classifier(spark, table_path(data_dir, "connection_records"),
                                  work_dir(spark, "traffic_classifier"))
