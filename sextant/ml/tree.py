"""Decision-tree classification on ``label, features`` rows.

Trees are ``pyspark.ml`` decision trees over continuous features. The class count is fixed
through label metadata rather than inferred from the labels present, so a class missing from
the training rows still exists in the model. They suit shallow trees: the passes over the rows grow
with the nodes. :mod:`sextant.ml.deep_tree` fits deep trees and the tuning grid.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sextant.plans.partitioning import spread
from sextant.plans.workspace import enable_checkpoints

SEED = 11
IMPURITY = "gini"
MAX_DEPTH = 4
MAX_BINS = 100
# Grid of the tuning report, in its nested order.
GRID_IMPURITIES = ("gini", "entropy")
GRID_DEPTHS = (1, 20)
GRID_BINS = (10, 300)


def as_training(rows: DataFrame, classes: int) -> DataFrame:
    """``line_id, label`` (with nominal metadata of ``classes`` values), ``features`` vector."""
    meta = {"ml_attr": {"type": "nominal", "num_vals": classes}}
    return spread(rows).select("line_id", F.col("label").alias("label", metadata=meta),
                               array_to_vector("features").alias("features"))


@dataclass(frozen=True)
class TreeSettings:
    impurity: str = IMPURITY
    max_depth: int = MAX_DEPTH
    max_bins: int = MAX_BINS


def fit(train: DataFrame, settings: TreeSettings, seed: int = SEED
        ) -> DecisionTreeClassificationModel:
    """Fit one tree on rows prepared by :func:`as_training`."""
    enable_checkpoints(train.sparkSession)
    est = DecisionTreeClassifier(impurity=settings.impurity, maxDepth=settings.max_depth,
                                 maxBins=settings.max_bins, seed=seed, cacheNodeIds=True,
                                 checkpointInterval=10)
    return est.fit(train)


def score(model: DecisionTreeClassificationModel, rows: DataFrame) -> DataFrame:
    """``line_id, label, prediction``."""
    return model.transform(rows).select("line_id", F.col("label").cast("double"),
                                        F.col("prediction").cast("double"))


def grid(impurities: Sequence[str] = GRID_IMPURITIES, depths: Sequence[int] = GRID_DEPTHS,
         bins: Sequence[int] = GRID_BINS) -> list[TreeSettings]:
    """Settings in nested order: impurity, then depth, then bins."""
    return [TreeSettings(i, d, b) for i, d, b in product(impurities, depths, bins)]
