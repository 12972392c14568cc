"""Profiles of numeric features: completeness, exact quartiles and how they tell classes apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUARTILES = {"lower_quartile": 1, "median": 2, "upper_quartile": 3}


def feature_values(rows: DataFrame) -> DataFrame:
    """``feature, label, value`` from ``label`` and the array ``features``; unusable values are null."""
    return rows.select("label", F.posexplode("features").alias("feature", "value"))


def spreads(values: DataFrame) -> DataFrame:
    """Per feature: ``usable, unusable, minimum, maximum, mean, class_share``.

    ``class_share`` is the part of the squared deviations that the means of the classes explain.
    Deviations are summed within classes first, so no large squares are subtracted.
    """
    classes = values.groupBy("feature", "label").agg(
        F.count("value").alias("n"), F.count("*").alias("all"), F.min("value").alias("low"),
        F.max("value").alias("high"), F.avg("value").alias("m"), F.var_pop("value").alias("v"))
    mean = F.sum(F.col("m") * F.col("n")).over(Window.partitionBy("feature")) / F.nullif(
        F.sum("n").over(Window.partitionBy("feature")), F.lit(0))
    between = F.sum(F.col("n") * F.pow(F.col("m") - F.col("mean"), 2))
    within = F.sum(F.col("n") * F.col("v"))
    return classes.withColumn("mean", mean).groupBy("feature").agg(
        F.sum("n").alias("usable"), F.sum(F.col("all") - F.col("n")).alias("unusable"),
        F.min("low").alias("minimum"), F.max("high").alias("maximum"), F.first("mean").alias("mean"),
        F.when(F.min("low") < F.max("high"), between / (between + within)).alias("class_share"))


def value_counts(values: DataFrame, parts: int | None = None) -> DataFrame:
    """``feature, value, n, part``: usable values counted, in ranges numbered in their order."""
    parts = parts or int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = values.where("value IS NOT NULL").groupBy("feature", "value").agg(F.count("*").alias("n"))
    return counted.repartitionByRange(parts, "feature", "value").withColumn("part", F.spark_partition_id())


def quartiles(counted: DataFrame) -> DataFrame:
    """Exact quartiles per feature, with ``distinct_values``, from stored :func:`value_counts`.

    A quartile is the smallest value with at least that share of all values at or below it. The
    totals of the ranges tell which range holds it, and only that one is put in order.
    """
    ordered = Window.partitionBy("feature").orderBy("part")
    whole = Window.partitionBy("feature")
    ranges = (counted.groupBy("feature", "part").agg(F.sum("n").alias("size"), F.count("*").alias("values"))
              .withColumn("upto", F.sum("size").over(ordered))
              .withColumn("total", F.sum("size").over(whole))
              .withColumn("distinct_values", F.sum("values").over(whole)))
    holds = " OR ".join(f"(4 * (upto - size) < {q} * total AND 4 * upto >= {q} * total)"
                        for q in QUARTILES.values())
    chosen = ranges.where(holds).select("feature", "part", "distinct_values", "total",
                                        (F.col("upto") - F.col("size")).alias("before"))
    running = F.sum("n").over(Window.partitionBy("feature", "part").orderBy("value"))
    ranked = counted.join(F.broadcast(chosen), ["feature", "part"]).withColumn(
        "upto", F.col("before") + running)
    return ranked.groupBy("feature").agg(F.first("distinct_values").alias("distinct_values"), *[
        F.min(F.when(4 * F.col("upto") >= q * F.col("total"), F.col("value"))).alias(name)
        for name, q in QUARTILES.items()])


def profile(found: DataFrame, middles: DataFrame, features: int) -> DataFrame:
    """One row for each of the ``features``, from :func:`spreads` and :func:`quartiles`."""
    numbers = found.sparkSession.range(features).select(F.col("id").cast("int").alias("feature"))
    joined = numbers.join(F.broadcast(found), "feature", "left").join(
        F.broadcast(middles), "feature", "left")
    return joined.fillna(0, ["usable", "unusable", "distinct_values"]).select(
        "feature", "usable", "unusable", "distinct_values", "minimum", *QUARTILES, "maximum", "mean",
        "class_share")
