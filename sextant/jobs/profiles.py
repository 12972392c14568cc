"""The profile of the terrain measurements in ``cover_rows``, to look at before training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.jobs import duck
from sextant.ml import profile as ml
from sextant.plans.partitioning import spread
from sextant.plans.workspace import work_dir
from sextant.sources import vectors
from sextant.sources.tables import read_landing, stored, table_path


def run_feature_profile(spark: SparkSession, lines_path: str, out_dir: str) -> DataFrame:
    """Write one row per feature to ``out_dir/profile`` and return them.

    Lines without the right width or class go to ``out_dir/quarantine``. An unusable measurement
    is left out for its feature only.
    """
    lines, parsed = spread(read_landing(spark, lines_path)), vectors.parse_measurements(F.col("value"))
    stored(vectors.quarantine_rows(lines, parsed), f"{out_dir}/quarantine")
    values = ml.feature_values(stored(vectors.typed_rows(lines, parsed), f"{out_dir}/rows"))
    counted = stored(ml.value_counts(values), f"{out_dir}/value_counts")
    profile = ml.profile(ml.spreads(values), ml.quartiles(counted), vectors.COVER_WIDTH)
    return stored(profile, f"{out_dir}/profile")


def feature_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness, spread and class share of each terrain feature."""
    return run_feature_profile(spark, table_path(data_dir, "cover_rows"),
                               work_dir(spark, "feature_profile"))


FEATURE_PROFILE_SQL = f"""
WITH split_lines AS (SELECT {duck.split('value', ',')} AS f FROM cover_rows),
rows AS (SELECT f, {duck.as_double('f[13]')} AS class FROM split_lines
         WHERE len(f) = 13 AND {duck.as_double('f[13]')} IN (1, 2, 3, 4, 5, 6, 7)),
features AS (SELECT unnest(range(12)) AS feature),
texts AS (SELECT feature, class, f[feature + 1] AS text FROM rows, features),
cells AS (SELECT feature, class, {duck.as_double('text')} AS x FROM texts),
means AS (SELECT *, avg(x) OVER (PARTITION BY feature) AS mean,
                 avg(x) OVER (PARTITION BY feature, class) AS class_mean FROM cells)
SELECT CAST(feature AS INTEGER) AS feature, count(x) AS usable,
       count(class) - count(x) AS unusable, count(DISTINCT x) AS distinct_values, min(x) AS minimum,
       quantile_disc(x, 0.25) AS lower_quartile, quantile_disc(x, 0.5) AS median,
       quantile_disc(x, 0.75) AS upper_quartile, max(x) AS maximum, avg(x) AS mean,
       CASE WHEN min(x) < max(x) THEN sum(pow(class_mean - mean, 2)) FILTER (x IS NOT NULL)
                                      / sum(pow(x - mean, 2)) END AS class_share
FROM features LEFT JOIN means USING (feature) GROUP BY feature"""
