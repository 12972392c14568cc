"""Decision-tree jobs over the landed ``cover_rows`` table (12 terrain features, class 1..7).

Rows are split 80/10/10 into training, validation and an unused test part by the seeded md5
position of their landing id. The main model is a 7-class gini tree of depth 4 with 100
bins; the tuning report fits eight trees over impurity, depth and bins.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.jobs import duck
from sextant.ml import deep_tree, metrics, split, tree
from sextant.plans.partitioning import spread
from sextant.plans.workspace import work_dir
from sextant.sources import vectors
from sextant.sources.tables import read_landing, read_table, stored, table_path, write_load

CUTS = (0.8, 0.9)
PART_NAMES = ("train", "validation", "test")


def _parts(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    rows = vectors.load_cover_rows(lines)
    train, validation, _ = split.split_parts(rows, list(CUTS))
    return (tree.as_training(train, vectors.COVER_CLASSES),
            tree.as_training(validation, vectors.COVER_CLASSES))


def _fitted(spark: SparkSession, data_dir: str):
    train, validation = _parts(read_table(spark, data_dir, "cover_rows"))
    model = tree.fit(train, tree.TreeSettings())
    return model, train, validation


def run_load_cover_rows(spark: SparkSession, lines_path: str, out_dir: str) -> DataFrame:
    """Load the lines at ``lines_path`` into ``out_dir``: ``typed`` rows and a ``quarantine``.

    Every line id is in exactly one of the two; the quarantine gives the reason.
    """
    lines = spread(read_landing(spark, lines_path))
    return write_load(vectors.load_cover_rows(lines), vectors.cover_rows_quarantine(lines), out_dir)


def load_cover_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, label, features`` (label 0..6) of valid terrain lines."""
    return run_load_cover_rows(spark, table_path(data_dir, "cover_rows"),
                               work_dir(spark, "load_cover_rows"))


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every terrain line's split position and part: ``line_id, u, part``."""
    lines = read_table(spark, data_dir, "cover_rows")
    return split.label_split(lines, list(CUTS), list(PART_NAMES))


def tree_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape of the fitted main tree.

    One row: ``impurity, max_depth, max_bins, depth, num_nodes, num_classes, train_rows``.
    """
    model, train, _ = _fitted(spark, data_dir)
    settings = tree.TreeSettings()
    return train.agg(F.count(F.lit(1)).alias("train_rows")).select(
        F.lit(settings.impurity).alias("impurity"),
        F.lit(settings.max_depth).alias("max_depth"),
        F.lit(settings.max_bins).alias("max_bins"),
        F.lit(model.depth).alias("depth"), F.lit(model.numNodes).alias("num_nodes"),
        F.lit(model.numClasses).alias("num_classes"), "train_rows")


def tree_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation rows with predictions: ``line_id, label, prediction``."""
    model, _, validation = _fitted(spark, data_dir)
    return tree.score(model, validation)


def multiclass_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Micro-averaged ``rows, precision, recall`` on the validation rows."""
    model, _, validation = _fitted(spark, data_dir)
    return metrics.micro_precision_recall(tree.score(model, validation))


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """``class, precision, recall`` for classes 0..6 on the validation rows."""
    model, _, validation = _fitted(spark, data_dir)
    return metrics.per_class_precision_recall(spark, tree.score(model, validation),
                                              vectors.COVER_CLASSES)


def grid_ranking(spark: SparkSession, train: DataFrame, validation: DataFrame) -> DataFrame:
    """Fit the tuning grid and rank by validation accuracy (ties: later grid entry first).

    All eight trees are fitted in shared passes and score the validation rows in one.
    """
    settings = tree.grid()
    models = deep_tree.fit_many(train, settings, vectors.COVER_CLASSES)
    accs = deep_tree.predictions(models, validation).agg(*[
        F.avg((F.col("predictions")[i] == F.col("label")).cast("double")).alias(f"a{i}")
        for i in range(len(models))]).first()
    order = sorted(range(len(settings)), key=lambda i: (-(accs[f"a{i}"] or 0.0), -i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    rows = [(s.impurity, s.max_depth, s.max_bins, accs[f"a{i}"], rank[i])
            for i, s in enumerate(settings)]
    return spark.createDataFrame(
        rows, "impurity string, max_depth int, max_bins int, accuracy double, rank int")


def tree_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight trees ranked by validation accuracy."""
    train, validation = _parts(read_table(spark, data_dir, "cover_rows"))
    return grid_ranking(spark, train, validation)


def run_decision_tree(spark: SparkSession, lines_path: str, out_dir: str) -> DataFrame:
    """Quarantine, split, fit the main tree, write its overall and per-class metrics
    and the grid ranking. Returns per-class ``class, precision, recall``."""
    lines = spread(read_landing(spark, lines_path))
    parsed = vectors.parse_label_last(F.col("value"), vectors.COVER_WIDTH,
                                      vectors.COVER_CLASSES)
    vectors.quarantine_rows(lines, parsed).write.mode("errorifexists").parquet(
        f"{out_dir}/quarantine")
    train, validation = _parts(lines)
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    validation = validation.persist(StorageLevel.MEMORY_AND_DISK)
    model = tree.fit(train, tree.TreeSettings())
    scored = tree.score(model, validation)
    metrics.micro_precision_recall(scored).write.mode("errorifexists").parquet(
        f"{out_dir}/overall")
    metrics.per_class_precision_recall(spark, scored, vectors.COVER_CLASSES) \
           .write.mode("errorifexists").parquet(f"{out_dir}/per_class")
    grid_ranking(spark, train, validation).write.mode("errorifexists").parquet(
        f"{out_dir}/grid")
    train.unpersist()
    validation.unpersist()
    return spark.read.parquet(f"{out_dir}/per_class")


def decision_tree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`run_decision_tree` on ``cover_rows`` into a fresh work folder."""
    return run_decision_tree(spark, table_path(data_dir, "cover_rows"),
                             work_dir(spark, "decision_tree"))


def run_tree_final(spark: SparkSession, lines_path: str, out_dir: str) -> DataFrame:
    """Choose a tree setting by validation accuracy, refit it and judge it once on the test rows.

    The setting is refitted to training and validation rows together. Writes ``quarantine``, the
    ``setting`` with both accuracies, the fitted ``model`` (see :func:`classify_cover_rows`) and
    ``confusion``, which is returned: ``label, prediction, test_rows`` for every pair of classes.
    """
    lines = spread(read_landing(spark, lines_path))
    stored(vectors.cover_rows_quarantine(lines), f"{out_dir}/quarantine")
    rows = stored(vectors.load_cover_rows(lines), f"{out_dir}/rows")
    train, validation, test = (tree.as_training(part, vectors.COVER_CLASSES)
                               for part in split.split_parts(rows, list(CUTS)))
    best = grid_ranking(spark, train, validation).where("rank = 1").first()
    chosen = tree.TreeSettings(best["impurity"], best["max_depth"], best["max_bins"])
    model = deep_tree.fit_many(train.unionByName(validation), [chosen], vectors.COVER_CLASSES)[0]
    model.save(spark, f"{out_dir}/model")
    scored = stored(deep_tree.score(model, test), f"{out_dir}/scored")
    stored(metrics.accuracy(scored).select(
        *[F.lit(best[c]).alias(c) for c in ("impurity", "max_depth", "max_bins")],
        F.lit(best["accuracy"]).alias("validation_accuracy"),
        F.col("accuracy").alias("test_accuracy")), f"{out_dir}/setting")
    return stored(metrics.confusion(spark, scored, vectors.COVER_CLASSES), f"{out_dir}/confusion")


def classify_cover_rows(spark: SparkSession, lines_path: str, model_dir: str) -> DataFrame:
    """Classes of new terrain lines by a stored model: ``line_id, label, prediction``."""
    rows = vectors.load_cover_rows(read_landing(spark, lines_path))
    return deep_tree.score(deep_tree.load(spark, model_dir),
                           tree.as_training(rows, vectors.COVER_CLASSES))


def tree_final_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows of the chosen tree per class and prediction: ``label, prediction, test_rows``."""
    return run_tree_final(spark, table_path(data_dir, "cover_rows"), work_dir(spark, "tree_final"))


# ---------------------------------------------------------------------------------------
# DuckDB reference queries (loader and split; fitted trees are not restated in SQL).

LOAD_COVER_ROWS_SQL = f"""
WITH split_lines AS (SELECT line_id, {duck.split('value', ',')} AS f FROM cover_rows),
typed AS (SELECT line_id, f, list_transform(f, lambda x: {duck.as_double('x')}) AS xs
          FROM split_lines)
SELECT line_id, xs[13] - 1 AS label, xs[1:12] AS features FROM typed
WHERE len(f) = 13 AND list_count(xs) = 13 AND xs[13] IN (1, 2, 3, 4, 5, 6, 7)"""

RANDOM_SPLIT_SQL = f"""
SELECT line_id, u, CASE WHEN u < 0.8 THEN 'train' WHEN u < 0.9 THEN 'validation'
                        ELSE 'test' END AS part
FROM (SELECT line_id, {duck.split_u('line_id')} AS u FROM cover_rows)"""
