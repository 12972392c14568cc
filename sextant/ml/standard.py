"""Standardised features: each less its mean, divided by its population standard deviation."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sextant.ml import kernels
from sextant.ml.kmeans import Centres


@dataclass(frozen=True)
class Scale:
    """Means and deviations per feature; a deviation of 0 marks a feature that never varied."""

    means: list[float]
    deviations: list[float]

    def apply(self, features: Column) -> Column:
        """``features array<double>`` on this scale; features that never varied become 0."""
        return F.array(*[
            (F.get(features, j) - F.lit(mean)) / F.lit(deviation) if deviation else F.lit(0.0)
            for j, (mean, deviation) in enumerate(zip(self.means, self.deviations))])


def fit(rows: DataFrame) -> Scale:
    """The scale of all ``rows``, from one aggregation."""
    first = rows.select(F.size("features")).first()
    columns = [F.get("features", j) for j in range(first[0] if first else 0)]
    if not columns:
        return Scale([], [])
    found = rows.agg(F.array(*[F.avg(c) for c in columns]), F.array(*[
        F.when(F.min(c) == F.max(c), 0.0).otherwise(F.stddev_pop(c)) for c in columns])).first()
    return Scale(found[0], found[1])


def distances(rows: DataFrame, scale: Scale, centres: Centres) -> DataFrame:
    """``line_id, label, cluster, distance``: the nearest centre of each row, on ``scale``."""
    scaled = rows.select("line_id", "label", scale.apply(F.col("features")).alias("features"))
    return scaled.mapInArrow(kernels.scored(np.array(centres.centres)),
                             "line_id bigint, label string, cluster int, distance double")
