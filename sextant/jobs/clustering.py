"""k-means jobs over the landed ``point_lines`` (``x y z``) and ``connection_records`` tables.

Points are clustered with k = 3 and with the library default k = 2; connection records
(14 unscaled numeric features) with k = 22 and in a sweep over k = 1..30. Clusters are
numbered by centre in ascending lexicographic order (see :mod:`sextant.ml.kmeans`).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.jobs import duck
from sextant.ml import kmeans, standard
from sextant.plans.partitioning import spread
from sextant.plans.workspace import work_dir
from sextant.sources import vectors
from sextant.sources.tables import read_landing, read_table, stored, table_path, write_load

POINTS_K = 3
CONNECTIONS_K = 22
SWEEP_KS = tuple(range(1, 31))
ANOMALIES = 100
MODEL_SCHEMA = ("means array<double>, deviations array<double>, centres array<array<double>>, "
                "limit double")


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return vectors.load_points(read_table(spark, data_dir, "point_lines"))


def _connections(spark: SparkSession, data_dir: str) -> DataFrame:
    return vectors.load_connection_features(read_table(spark, data_dir, "connection_records"))


def point_clusters(points: DataFrame, centres: kmeans.Centres) -> DataFrame:
    """``cluster, x, y, z, size`` for 3-d points."""
    table = kmeans.centre_table(points, centres)
    return table.select("cluster", *[F.col("centre")[i].alias(c) for i, c in enumerate("xyz")],
                        "size")


def run_load_points(spark: SparkSession, lines_path: str, out_dir: str) -> DataFrame:
    """Load the lines at ``lines_path`` into ``out_dir``: ``typed`` rows and a ``quarantine``.

    Every line id is in exactly one of the two; the quarantine gives the reason.
    """
    lines = spread(read_landing(spark, lines_path))
    return write_load(vectors.load_points(lines), vectors.points_quarantine(lines), out_dir)


def load_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, features`` of valid point lines."""
    return run_load_points(spark, table_path(data_dir, "point_lines"),
                           work_dir(spark, "load_points"))


def kmeans_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three clusters: ``cluster, x, y, z, size``."""
    points = _points(spark, data_dir)
    return point_clusters(points, kmeans.fit(points, POINTS_K))


def kmeans_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Library-default clustering (two clusters): ``cluster, x, y, z, size``."""
    points = _points(spark, data_dir)
    return point_clusters(points, kmeans.fit(points, kmeans.DEFAULT_K))


def kmeans_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-set sum of squared errors of the three-cluster model: ``k, cost``."""
    points = _points(spark, data_dir)
    centres = kmeans.fit(points, POINTS_K)
    return points.agg(F.lit(POINTS_K).alias("k"), kmeans.cost(points, centres).alias("cost"))


def run_kmeans_points(spark: SparkSession, lines_path: str, out_dir: str) -> DataFrame:
    """Fit k = 3 and k = 2 on point lines; write the quarantine and the k = 3 cost.

    Returns ``k, cluster, x, y, z, size``.
    """
    lines = spread(read_landing(spark, lines_path))
    parsed = vectors.parse_points(F.col("value"))
    vectors.quarantine_rows(lines, parsed).write.mode("errorifexists").parquet(
        f"{out_dir}/quarantine")
    points = vectors.typed_rows(lines, parsed, None).persist(StorageLevel.MEMORY_AND_DISK)
    fitted = kmeans.fit_many(points, [POINTS_K, kmeans.DEFAULT_K])
    three, two = fitted[POINTS_K], fitted[kmeans.DEFAULT_K]
    points.agg(F.lit(POINTS_K).alias("k"), kmeans.cost(points, three).alias("cost")) \
          .write.mode("errorifexists").parquet(f"{out_dir}/cost")
    result = (point_clusters(points, three).select(F.lit(POINTS_K).alias("k"), "*")
              .unionByName(point_clusters(points, two)
                           .select(F.lit(kmeans.DEFAULT_K).alias("k"), "*")))
    result.write.mode("errorifexists").parquet(f"{out_dir}/clusters")
    points.unpersist()
    return spark.read.parquet(f"{out_dir}/clusters")


def kmeans_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`run_kmeans_points` on ``point_lines`` into a fresh work folder."""
    return run_kmeans_points(spark, table_path(data_dir, "point_lines"),
                             work_dir(spark, "kmeans_points"))


def run_load_connection_features(spark: SparkSession, lines_path: str, out_dir: str) -> DataFrame:
    """Load the lines at ``lines_path`` into ``out_dir``: ``typed`` rows and a ``quarantine``.

    Every line id is in exactly one of the two; the quarantine gives the reason.
    """
    lines = spread(read_landing(spark, lines_path))
    return write_load(vectors.load_connection_features(lines), vectors.connection_features_quarantine(lines), out_dir)


def load_connection_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, label, features`` of valid connection records."""
    return run_load_connection_features(spark, table_path(data_dir, "connection_records"),
                                        work_dir(spark, "load_connection_features"))


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per traffic label, valid or not: ``label, count``, most frequent first."""
    lines = read_table(spark, data_dir, "connection_records", spread_rows=False)
    labels = lines.select(vectors.connection_label(F.col("value")).alias("label"))
    return (labels.groupBy("label").agg(F.count(F.lit(1)).alias("count"))
                  .orderBy(F.desc("count"), F.asc("label")))


def run_kmeans_sweep(spark: SparkSession, lines_path: str, out_dir: str,
                     ks=SWEEP_KS) -> DataFrame:
    """Fit k-means for every k in ``ks`` on connection features; write the quarantine.

    Returns ``k, cost``; no k is chosen.
    """
    lines = spread(read_landing(spark, lines_path))
    parsed = vectors.parse_connection(F.col("value"))
    vectors.quarantine_rows(lines, parsed).write.mode("errorifexists").parquet(
        f"{out_dir}/quarantine")
    points = vectors.typed_rows(lines, parsed, "string").select("features") \
                    .persist(StorageLevel.MEMORY_AND_DISK)
    fitted = kmeans.sweep(points, list(ks))
    kmeans.sweep_costs(points, fitted).write.mode("errorifexists").parquet(f"{out_dir}/costs")
    points.unpersist()
    return spark.read.parquet(f"{out_dir}/costs")


def kmeans_sweep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`run_kmeans_sweep` on ``connection_records`` into a fresh work folder."""
    return run_kmeans_sweep(spark, table_path(data_dir, "connection_records"),
                            work_dir(spark, "kmeans_sweep"))


def run_connection_kmeans(spark: SparkSession, lines_path: str, out_dir: str,
                          k: int = CONNECTIONS_K) -> DataFrame:
    """Cluster connection features into ``k`` groups; write clusters and their cost.

    Returns ``cluster, size, centre``.
    """
    points = vectors.load_connection_features(spread(read_landing(spark, lines_path))) \
                    .select("features").persist(StorageLevel.MEMORY_AND_DISK)
    centres = kmeans.fit(points, k)
    points.agg(F.lit(k).alias("k"), kmeans.cost(points, centres).alias("cost")) \
          .write.mode("errorifexists").parquet(f"{out_dir}/cost")
    kmeans.centre_table(points, centres).write.mode("errorifexists").parquet(
        f"{out_dir}/clusters")
    points.unpersist()
    return spark.read.parquet(f"{out_dir}/clusters")


def connection_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`run_connection_kmeans` on ``connection_records`` into a fresh work folder."""
    return run_connection_kmeans(spark, table_path(data_dir, "connection_records"),
                                 work_dir(spark, "connection_kmeans"))


def run_connection_anomalies(spark: SparkSession, lines_path: str, out_dir: str,
                             k: int = CONNECTIONS_K, most: int = ANOMALIES) -> DataFrame:
    """Cluster connections on standardised features and flag the ``most`` farthest from their mean.

    Writes ``quarantine``, ``scored`` (returned: ``line_id, label, cluster, distance, anomaly``), the
    flagged rows as ``alerts``, and ``model``, with which :func:`score_connections` judges later
    records. Ties with the last flagged distance are flagged too.
    """
    lines = spread(read_landing(spark, lines_path))
    stored(vectors.connection_features_quarantine(lines), f"{out_dir}/quarantine")
    rows = stored(vectors.load_connection_features(lines), f"{out_dir}/rows")
    scale = standard.fit(rows)
    centres = kmeans.fit(rows.select(scale.apply(F.col("features")).alias("features")), k)
    if not centres.centres:
        return rows.select("line_id", "label", *[F.lit(None).cast(t).alias(c) for c, t in (
            ("cluster", "int"), ("distance", "double"), ("anomaly", "boolean"))])
    near = standard.distances(rows, scale, centres).persist(StorageLevel.MEMORY_AND_DISK)
    limit = near.select("distance").orderBy(F.desc("distance")).limit(most).agg(F.min("distance")).first()[0]
    spark.createDataFrame([(scale.means, scale.deviations, centres.centres, limit)], MODEL_SCHEMA) \
         .write.mode("errorifexists").parquet(f"{out_dir}/model")
    scored = stored(near.withColumn("anomaly", F.col("distance") >= limit), f"{out_dir}/scored")
    near.unpersist()
    stored(scored.where("anomaly"), f"{out_dir}/alerts")
    return scored


def score_connections(spark: SparkSession, lines_path: str, model_dir: str) -> DataFrame:
    """New connections by a stored model: ``line_id, label, cluster, distance, anomaly``."""
    model = spark.read.parquet(model_dir).first()
    rows = vectors.load_connection_features(read_landing(spark, lines_path))
    near = standard.distances(rows, standard.Scale(model["means"], model["deviations"]),
                              kmeans.Centres(len(model["centres"]), model["centres"]))
    return near.withColumn("anomaly", F.col("distance") >= model["limit"])


def connection_anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections and how far they lie from their cluster: ``line_id, label, cluster, distance, anomaly``."""
    return run_connection_anomalies(spark, table_path(data_dir, "connection_records"),
                                    work_dir(spark, "connection_anomalies"))


# ---------------------------------------------------------------------------------------
# DuckDB reference queries (loaders and label counts; clusterings are randomised).

_POINTS_CTE = f"""
split_lines AS (SELECT line_id, {duck.split('value', ' ')} AS f FROM point_lines),
typed AS (SELECT line_id, f, list_transform(f, lambda x: {duck.as_double('x')}) AS xs
          FROM split_lines)
"""

LOAD_POINTS_SQL = f"""WITH {_POINTS_CTE}
SELECT line_id, xs AS features FROM typed WHERE len(f) = 3 AND list_count(xs) = 3"""

_CONN_CTE = f"""
split_lines AS (SELECT line_id, value, {duck.split('value', ',')} AS f FROM connection_records),
typed AS (
  SELECT line_id, f, f[18] AS label,
         list_transform(f[1:1] || f[5:17], lambda x: {duck.as_double('x')}) AS xs
  FROM split_lines)
"""

LOAD_CONNECTION_FEATURES_SQL = f"""WITH {_CONN_CTE}
SELECT line_id, label, xs AS features FROM typed WHERE len(f) = 18 AND list_count(xs) = 14"""

LABEL_COUNTS_SQL = f"""WITH {_CONN_CTE}
SELECT coalesce(f[-1], '') AS label, count(*) AS count FROM typed GROUP BY 1"""
