"""Splits, naive Bayes, regression, k-means, trees and metrics on built and landed rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sextant.jobs import bayes as bayes_jobs
from sextant.jobs import clustering, trees
from sextant.ml import bayes, deep_tree, kernels, kmeans, metrics, regression, split, tree
from sextant.sources import vectors


def _rows(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "line_id bigint, value string")


def test_split_is_disjoint_covering_and_partition_free(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/cover_rows.parquet")
    a = split.label_split(lines, [0.8, 0.9], ["train", "validation", "test"])
    b = split.label_split(lines.repartition(7), [0.8, 0.9], ["train", "validation", "test"])
    assert sorted(a.collect()) == sorted(b.collect())
    parts = split.split_parts(lines, [0.8, 0.9])
    ids = [set(r["line_id"] for r in p.select("line_id").collect()) for p in parts]
    assert sum(len(i) for i in ids) == lines.count() == len(set.union(*ids))


def test_naive_bayes_closed_form(spark):
    rows = vectors.load_bayes_rows(_rows(spark, ["0,1 0 2 0", "0,2 0 1 0", "0,1 1 1 0",
                                                 "1,0 2 0 1", "1,0 1 0 2"]))
    model = bayes.fit(rows, 4)
    found = [tuple(r) for r in model.table.orderBy("label", "feature").collect()]
    assert [(label, feature) for label, feature, *_ in found] == [
        (label, j) for label in (0.0, 1.0) for j in range(4)]
    assert found[0][2] == pytest.approx(-0.563094, abs=1e-6)
    assert found[4][2] == pytest.approx(-0.842679, abs=1e-6)
    assert found[0][3] == pytest.approx(math.log((4 + 1.1) / (9 + 4.4)))
    assert bayes.predict_vector(model, (0.0, 2.0, 0.0, 1.0)).first()[0] == 1.0


def test_naive_bayes_returns_label_values_and_ties_to_smaller(spark):
    rows = vectors.load_bayes_rows(_rows(spark, ["7,1 1 1 1", "3,1 1 1 1"]))
    model = bayes.fit(rows, 4)
    assert bayes.predict_vector(model, (1.0, 1.0, 1.0, 1.0)).first()[0] == 3.0
    assert [r["prediction"] for r in bayes.score(model, rows, block_labels=1).collect()] == [3.0, 3.0]


def test_naive_bayes_without_training_rows_predicts_nothing(spark):
    rows = vectors.load_bayes_rows(_rows(spark, ["7,1 1 1 1"]))
    model = bayes.fit(rows.limit(0), 4)
    assert [r["prediction"] for r in bayes.score(model, rows).collect()] == [None]


def test_naive_bayes_with_very_many_labels(spark):
    """20,000 labels in three blocks give the labels that a plain comparison with all gives."""
    rows = spark.range(40_000).select(
        F.col("id").alias("line_id"), (F.col("id") % 20_000).cast("double").alias("label"),
        F.array(*[(F.abs(F.xxhash64("id", F.lit(j))) % 9).cast("double") for j in range(4)])
        .alias("features"))
    model = bayes.fit(rows, 4)
    assert (model.labels, model.train_rows) == (20_000, 40_000)
    table = model.table.toPandas().sort_values(["label", "feature"])
    theta, prior = table["log_theta"].to_numpy().reshape(-1, 4), table["log_prior"].to_numpy()[::4]
    tested = rows.where("line_id % 97 = 0")
    found = {r["line_id"]: r["prediction"]
             for r in bayes.score(model, tested, block_labels=7_000).collect()}
    assert len(found) == tested.count()
    for line_id, _, x in tested.collect():
        scores = prior + x[0] * theta[:, 0]
        for j in (1, 2, 3):
            scores = scores + x[j] * theta[:, j]
        assert found[line_id] == float(scores.argmax())


def test_bayes_loader_rejects_bad_rows(spark):
    lines = _rows(spark, ["0,1 2 3 4", "1.0,1 2 3 4", "2,2 -1 3 3", "label,1 2 3 4", "",
                          "0 1 2 3 4", "0,1 2 3", "0,1 2 3 x", "1,1 2 3 4,extra"])
    parsed = vectors.parse_label_first(F.col("value"), 4, True)
    good = {r["line_id"]: r["label"] for r in vectors.typed_rows(lines, parsed).collect()}
    assert good == {0: 0.0, 1: 1.0, 8: 1.0}
    bad = {r["line_id"]: r["reason"] for r in vectors.quarantine_rows(lines, parsed).collect()}
    assert bad == {2: "negative", 3: "bad_label", 4: "short", 5: "short", 6: "wrong_width",
                   7: "not_a_number"}


def test_gradient_descent_recurrence(spark):
    rows = vectors.load_regression_rows(_rows(spark, ["2,1 0", "3,0 1", "5,1 1", "7,2 1"]))
    m = regression.moments(rows, 2)
    slow = regression.gradient_descent(m)
    assert slow.steps == 2
    assert slow.weights == pytest.approx([8.96231e-8, 6.40165e-8], rel=1e-5)
    fast = regression.gradient_descent(m, step_size=0.5)
    assert fast.steps == 61
    assert fast.weights == pytest.approx([2.097757, 2.841825], rel=1e-6)
    exact = regression.least_squares(m)
    assert exact is not None
    collinear = vectors.load_regression_rows(_rows(spark, ["1,1 2", "2,2 4", "3,3 6"]))
    assert regression.least_squares(regression.moments(collinear, 2)) is None


def test_kmeans_on_shipped_points(spark):
    pts = [(v, v, v) for v in (0.0, 0.1, 0.2, 9.0, 9.1, 9.2, 12.0)] + [(12.0, 13.0, 11.0)]
    points = vectors.load_points(_rows(spark, [" ".join(map(str, p)) for p in pts]))
    centres = kmeans.fit(points, 3)
    assert centres.centres == [pytest.approx([0.1] * 3), pytest.approx([9.1] * 3),
                               pytest.approx([12.0, 12.5, 11.5])]
    cost = points.agg(kmeans.cost(points, centres).alias("c")).first()["c"]
    assert cost == pytest.approx(1.12, abs=1e-9)
    one = points.agg(kmeans.single_cluster_cost(points, 3).alias("c")).first()["c"]
    assert one == pytest.approx(612.79, abs=0.01)
    sizes = {r["cluster"]: r["size"] for r in kmeans.cluster_sizes(points, centres).collect()}
    assert sizes == {0: 3, 1: 3, 2: 2}


def _assert_fixed_point(points, centres):
    assigned = kmeans.assign(points, centres)
    width = len(centres.centres[0])
    means = assigned.groupBy("cluster").agg(
        *[F.avg(F.get("features", j)).alias(f"m{j}") for j in range(width)]).collect()
    for r in means:
        for j in range(width):
            assert abs(r[f"m{j}"] - centres.centres[r["cluster"]][j]) <= 1e-4


def test_point_clusters_are_fixed_points_and_numbered_by_centre(spark, sf001):
    points = clustering.load_points(spark, sf001)
    for k in (2, 3):
        centres = kmeans.fit(points, k)
        assert centres.centres == sorted(centres.centres)
        _assert_fixed_point(points, centres)
    rows = clustering.kmeans_train(spark, sf001).collect()
    assert sum(r["size"] for r in rows) == points.count()
    cost = clustering.kmeans_cost(spark, sf001).first()
    centres = kmeans.fit(points, 3)
    direct = sum(min(sum((a - b) ** 2 for a, b in zip(p["features"], c))
                     for c in centres.centres) for p in points.collect())
    assert cost["cost"] == pytest.approx(direct, rel=1e-9)


def test_connection_clusters_are_fixed_points(spark, sf001):
    points = clustering.load_connection_features(spark, sf001)
    centres = kmeans.fit(points, clustering.CONNECTIONS_K)
    _assert_fixed_point(points, centres)


def test_sweep_costs(spark, sf001, scratch):
    costs = {r["k"]: r["cost"] for r in clustering.run_kmeans_sweep(
        spark, f"{sf001}/connection_records.parquet", scratch).collect()}
    assert sorted(costs) == list(range(1, 31))
    feats = [r["features"] for r in clustering.load_connection_features(spark, sf001).collect()]
    mean = [sum(col) / len(feats) for col in zip(*feats)]
    closed = sum(sum((x - m) ** 2 for x, m in zip(f, mean)) for f in feats)
    assert costs[1] == pytest.approx(closed, rel=1e-9)
    assert all(c <= costs[1] * (1 + 1e-12) for c in costs.values())


def test_every_swept_model_is_a_fixed_point(spark, sf001):
    points = clustering.load_connection_features(spark, sf001).select("features")
    fitted = kmeans.fit_many(points, list(range(2, 31)))
    models = [np.array(fitted[k].centres) for k in range(2, 31)]
    for row in kmeans._stats(points.withColumn("weight", F.lit(1)), models, 14):
        centre = models[row["model"]][row["cluster"]]
        assert np.max(np.abs(np.array(row["sums"]) / row["n"] - centre)) <= 1e-4


def test_most_blocks_are_added_whole_and_give_the_sums_of_their_points():
    rng = np.random.default_rng(3)
    x = np.round(rng.choice([0.0, 40.0, 1000.0], (6000, 1)) + rng.normal(size=(6000, 4)), 1)
    x, weight = x[kernels.near_order(x)], rng.integers(1, 5, 6000).astype(float)
    centres = np.array([[0.0] * 4, [0.5] * 4, [0.5] * 4, [40.0] * 4, [1000.0] * 4, [5000.0] * 4])
    blocks = kernels.Blocks(x, weight)
    assert blocks.owners(centres)[1].mean() > 0.6
    n, cost, sums, far = blocks.stats(centres)
    d = kernels.sq_distances(x, centres)
    idx, best = d.argmin(axis=1), d.min(axis=1)
    for i in range(len(centres)):
        own = idx == i
        assert n[i] == weight[own].sum()
        assert cost[i] == pytest.approx((best * weight)[own].sum())
        assert sums[i] == pytest.approx((x * weight[:, None])[own].sum(axis=0))
    assert far[0] == best.max() and far[1] == idx[best.argmax()]
    assert (kernels.nearest(x, centres)[0] == idx).all()


def test_widely_spread_vectors_each_get_a_cluster(spark):
    rows = [([10.0 ** i, -(10.0 ** i)],) for i in range(12)] * 3
    fitted = kmeans.fit_many(spark.createDataFrame(rows, "features array<double>"), [8, 12, 20])
    assert {k: len(m.centres) for k, m in fitted.items()} == {8: 8, 12: 12, 20: 12}


def test_clusters_do_not_depend_on_how_the_input_is_split(spark, sf001):
    points = clustering.load_connection_features(spark, sf001).select("features")
    assert kmeans.fit(points.repartition(2), 9) == kmeans.fit(points.repartition(13), 9)


def test_metrics_with_a_never_predicted_class(spark):
    scored = spark.createDataFrame([(0.0, 0.0), (0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 2.0)],
                                   "prediction double, label double")
    acc = metrics.accuracy(scored).first()
    assert acc["accuracy"] == pytest.approx(0.6)
    per = {r["class"]: (r["precision"], r["recall"]) for r in
           metrics.per_class_precision_recall(spark, scored, 3).collect()}
    assert per[0] == pytest.approx((2 / 3, 1.0))
    assert per[1] == pytest.approx((0.5, 0.5))
    assert per[2] == (0.0, 0.0)


def test_tree_beats_majority_and_metrics_agree(spark, sf001):
    predicted = trees.tree_predict(spark, sf001)
    rows = predicted.collect()
    acc = sum(r["label"] == r["prediction"] for r in rows) / len(rows)
    train, _ = trees._parts(spark.read.parquet(f"{sf001}/cover_rows.parquet"))
    majority = train.groupBy("label").count().orderBy(F.desc("count")).first()["label"]
    share = sum(r["label"] == majority for r in rows) / len(rows)
    assert acc >= share
    overall = trees.multiclass_metrics(spark, sf001).first()
    assert overall["rows"] == len(rows)
    assert overall["precision"] == pytest.approx(acc) == overall["recall"]
    per = trees.per_class_metrics(spark, sf001).collect()
    assert [r["class"] for r in sorted(per)] == list(range(7))
    shape = trees.tree_train(spark, sf001).first()
    assert shape["depth"] <= 4 and shape["num_classes"] == 7


def test_grid_ranking(spark, sf001):
    rows = trees.tree_grid_search(spark, sf001).collect()
    assert len(rows) == 8 and sorted(r["rank"] for r in rows) == list(range(1, 9))
    grid = [(s.impurity, s.max_depth, s.max_bins) for s in trees.tree.grid()]
    by_rank = sorted(rows, key=lambda r: r["rank"])
    for a, b in zip(by_rank, by_rank[1:]):
        assert a["accuracy"] >= b["accuracy"]
        if a["accuracy"] == b["accuracy"]:
            ia = grid.index((a["impurity"], a["max_depth"], a["max_bins"]))
            ib = grid.index((b["impurity"], b["max_depth"], b["max_bins"]))
            assert ia > ib


@pytest.mark.parametrize("impurity", ["gini", "entropy"])
def test_deep_trees_equal_those_of_spark_wherever_nodes_are_finished(spark, sf001, impurity):
    train, validation = trees._parts(spark.read.parquet(f"{sf001}/cover_rows.parquet"))
    settings = [tree.TreeSettings(impurity, depth, bins) for depth in (1, 20) for bins in (10, 300)]
    whole, cut = (deep_tree.fit_many(train, settings, 7, task_rows) for task_rows in (10_000, 200))
    scored = [{r.line_id: r.predictions for r in deep_tree.predictions(models, validation).collect()}
              for models in (whole, cut)]
    assert scored[0] == scored[1]
    for i, setting in enumerate(settings):
        known = tree.score(tree.fit(train, setting), validation).collect()
        assert [scored[0][r.line_id][i] for r in known] == [r.prediction for r in known]


def test_naive_bayes_job_writes_outputs(spark, sf001, scratch):
    row = bayes_jobs.run_naive_bayes(spark, f"{sf001}/bayes_rows.parquet", scratch).first()
    assert row["train_rows"] + row["test_rows"] == \
        vectors.load_bayes_rows(spark.read.parquet(f"{sf001}/bayes_rows.parquet")).count()
    for part in ("quarantine", "model", "scored"):
        assert spark.read.parquet(f"{scratch}/{part}").count() > 0


def test_connection_clusters_output_is_a_fixed_point(spark, sf001, scratch):
    table = clustering.run_connection_kmeans(
        spark, f"{sf001}/connection_records.parquet", scratch).orderBy("cluster").collect()
    points = clustering.load_connection_features(spark, sf001)
    assert sum(r["size"] for r in table) == points.count()
    centres = kmeans.Centres(len(table), [list(r["centre"]) for r in table])
    assert [r["cluster"] for r in table] == list(range(len(table)))
    assert centres.centres == sorted(centres.centres)
    _assert_fixed_point(points, centres)
