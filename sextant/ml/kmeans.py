"""k-means clustering of ``features array<double>`` rows, for one k or many at once.

Fitting is distributed Lloyd iteration over the distinct vectors, each weighted by its number of
rows. Every pass over them serves all models being fitted: each task assigns its points to the
nearest centre of every model with numpy (``mapInArrow``) and emits one partial row per model and
cluster. Near points lie side by side in small blocks: a block that lies wholly nearest to one
centre is added by its sums, and only blocks between centres are split into points. Spark sums the
partials per ``(model, cluster)``; only those ``sum(k)`` rows reach the driver, where the new
centres are the means. A sweep over k = 1..30 therefore costs one pass per iteration, not one per
model and iteration.

Initialisation is k-means|| (Bahmani et al., 2012): a first centre, then rounds that keep each
point with probability ``min(1, l * d^2 / cost)`` and always the farthest one, until there are
enough candidates for the largest k or every distinct vector is one. The candidates are weighted
by the points closest to them, and each model is seeded by weighted k-means++ on that small
candidate set (``l`` is twice the largest k). A centre that loses all its points moves to the point
farthest from its centre, so a model has k clusters whenever there are k distinct vectors.

A start settles when its centres no longer move: they are then the means of their points. Each k is
fitted from a few differently seeded starts in the same passes, for ``max_iter`` passes. Where none
has settled by then, the cheapest one is taken up again as a new start. The result for a k is its
cheapest settled start. A sweep, which only compares costs, ends after ``max_iter`` iterations.

Vectors are dealt by hash and summed in a fixed order, and chance comes from hashes of the
vectors, so results don't depend on the number of cores or on how the input is split.

Results are renumbered in ascending lexicographic order of the centres. Membership, sizes and
cost of a fitted model are computed with column expressions (:meth:`Centres.nearest`): the
nearest centre by squared Euclidean distance, ties to the lower number. The numpy kernel adds
the per-dimension squared differences in the same order, so both agree exactly.

``k = 1`` is the mean; its cost is ``n * sum_j var_pop(x_j)`` (Spark's stable moment
aggregate).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sextant.ml import kernels

cloudpickle.register_pickle_by_value(kernels)

MAX_ITER = 20
SEED = 42
# Library default number of clusters.
DEFAULT_K = 2
# Least rounds of k-means|| sampling, and expected candidates kept per round per cluster.
INIT_ROUNDS = 5
OVERSAMPLE = 2.0
# Local Lloyd iterations of the weighted candidates after k-means++ seeding.
LOCAL_ITER = 30
# Seeded starts per k, fitted side by side.
RESTARTS = 3
# A centre whose coordinates move by at most this (relative to its size) has converged.
MOVE_TOLERANCE = 1e-12
# Distinct vectors per partition.
PARTITION_ROWS = 200_000


@dataclass(frozen=True)
class Centres:
    k: int
    centres: list[list[float]]

    def distances(self, features: Column) -> list[Column]:
        out = []
        for c in self.centres:
            d = F.lit(0.0)
            for j, v in enumerate(c):
                diff = F.get(features, j) - F.lit(v)
                d = d + diff * diff
            out.append(d)
        return out

    def nearest(self, features: Column) -> Column:
        """Struct ``(d, cluster)``: squared distance to, and number of, the nearest centre."""
        pairs = [F.struct(d.alias("d"), F.lit(i).alias("cluster"))
                 for i, d in enumerate(self.distances(features))]
        return pairs[0] if len(pairs) == 1 else F.least(*pairs)


# ---------------------------------------------------------------------------------------
# Driver-side steps (each is one distributed pass plus arithmetic on small results).

def _weighted(points: DataFrame) -> DataFrame:
    """Distinct ``features`` with their number of rows, in an order that only they decide."""
    distinct = points.groupBy("features").agg(F.count(F.lit(1)).alias("weight"))
    parts = max(8, points.count() // PARTITION_ROWS)
    return distinct.repartition(parts, "features").sortWithinPartitions("features")


def _packed(points: DataFrame, width: int) -> DataFrame:
    """``points`` of :func:`_weighted` with near ones side by side, as bytes that tasks read at once."""
    return points.select("features", "weight").mapInArrow(kernels.packed(width), "points binary")


def _stats(points: DataFrame, models: list[np.ndarray], width: int) -> list[dict]:
    """Per model and cluster: count, cost, coordinate sums and farthest point, in one pass.

    ``points`` have ``features`` and ``weight``, or come from :func:`_packed`. Tasks send one partial
    row each, and these are added in the order of the partitions.
    """
    partials = points.mapInArrow(kernels.partial_stats(models, width), kernels.STATS_SCHEMA)
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("cost"),
                    F.array_repeat(F.lit(0.0), width).alias("sums"))
    total = F.aggregate("parts", zero, lambda acc, x: F.struct(
        (acc["n"] + x["n"]).alias("n"), (acc["cost"] + x["cost"]).alias("cost"),
        F.zip_with(acc["sums"], x["sums"], lambda a, b: a + b).alias("sums")))
    rows = partials.groupBy("model", "cluster").agg(
        F.sort_array(F.collect_list(F.struct("part", "n", "cost", "sums"))).alias("parts"),
        F.max(F.struct("far", "farthest")).alias("top")).select(
        "model", "cluster", total.alias("total"), "top")
    return [{"model": r["model"], "cluster": r["cluster"], **r["total"].asDict(), **r["top"].asDict()}
            for r in sorted(rows.collect(), key=lambda r: (r["model"], r["cluster"]))]


def _kmeans_pp(cands: np.ndarray, weights: np.ndarray, k: int,
               rng: np.random.Generator) -> np.ndarray:
    """Weighted k-means++ seeding followed by weighted Lloyd on the candidate set."""
    distinct = np.unique(cands, axis=0)
    k = min(k, len(distinct))
    first = rng.choice(len(cands), p=weights / weights.sum())
    chosen = [cands[first]]
    dist = kernels.sq_distances(cands, np.array(chosen))[:, 0]
    while len(chosen) < k:
        p = weights * dist
        if p.sum() <= 0:
            break
        nxt = rng.choice(len(cands), p=p / p.sum())
        chosen.append(cands[nxt])
        dist = np.minimum(dist, kernels.sq_distances(cands, cands[nxt:nxt + 1])[:, 0])
    centres = np.array(chosen)
    for _ in range(LOCAL_ITER):
        idx = kernels.sq_distances(cands, centres).argmin(axis=1)
        moved = centres.copy()
        for i in range(len(centres)):
            w = weights[idx == i]
            if w.sum() > 0:
                moved[i] = (cands[idx == i] * w[:, None]).sum(axis=0) / w.sum()
        if np.array_equal(moved, centres):
            break
        centres = moved
    return centres


def _candidates(points: DataFrame, data: DataFrame, width: int, most: int, seed: int
                ) -> tuple[np.ndarray, np.ndarray]:
    """k-means|| candidates for up to ``most`` clusters, and the number of points nearest to each.

    ``data`` are the ``points`` packed.
    """
    def chance(turn: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), F.lit(turn), "features"), F.lit(2 ** 32)) / 2.0 ** 32

    first = points.select(F.min(F.struct(chance(0).alias("u"), "features")).alias("p")).first()["p"]
    found = np.array([first["features"]], dtype=float)
    turn = 0
    while True:
        stats = _stats(data, [found], width)
        cost = sum(row["cost"] for row in stats)
        if cost <= 0 or (turn >= INIT_ROUNDS and len(found) >= most):
            weights = np.zeros(len(found))
            for row in stats:
                weights[row["cluster"]] = row["n"]
            return found[weights > 0], weights[weights > 0]
        turn += 1
        sampled = points.select("features", "weight", chance(turn).alias("u")).mapInArrow(
            kernels.sampler(found, width, OVERSAMPLE * most / cost), "features array<double>")
        farthest = max((row["far"], row["farthest"]) for row in stats)[1]
        found = np.unique(np.vstack([found, [farthest], *[[r["features"]] for r in sampled.collect()]]),
                          axis=0)


def _width(points: DataFrame) -> int:
    first = points.select(F.size("features").alias("w")).where(F.col("w") > 0).first()
    return first["w"] if first else 0


def fit_many(points: DataFrame, ks: Sequence[int], max_iter: int = MAX_ITER,
             seed: int = SEED, restarts: int = RESTARTS, settle: bool = True) -> dict[int, Centres]:
    """Fit one model per k in ``ks`` with shared passes over ``points``.

    A model has fewer than k centres only if there are fewer distinct vectors. Without ``settle``
    every start ends after ``max_iter`` iterations, and the cheapest counts, settled or not.
    """
    vectors = _weighted(points.select("features")).persist(StorageLevel.MEMORY_AND_DISK)
    data = None
    try:
        width = _width(vectors)
        if width == 0:
            return {k: Centres(k, []) for k in ks}
        data = _packed(vectors, width).persist(StorageLevel.MEMORY_AND_DISK)
        cands, weights = _candidates(vectors, data, width, max(ks), seed)
        starts = {(k, r): _kmeans_pp(cands, weights, k, np.random.default_rng([seed, k, r]))
                  for k in ks for r in range(max(1, restarts) if k > 1 else 1)}
        settled: dict[int, list[tuple[float, np.ndarray]]] = {k: [] for k in ks}
        while starts:
            moving = _lloyd(data, starts, width, max_iter, settled)
            if not settle:
                for (k, _), model in moving.items():
                    settled[k].append(model)
            starts = {(k, 0): min((m for key, m in moving.items() if key[0] == k), key=lambda m: m[0])[1]
                      for k in ks if not settled[k]}
        best = {k: min(found, key=lambda f: f[0])[1] for k, found in settled.items()}
        return {k: Centres(k, sorted([float(v) for v in c] for c in best[k])) for k in ks}
    finally:
        vectors.unpersist()
        if data is not None:
            data.unpersist()


def _lloyd(data: DataFrame, starts: dict[tuple[int, int], np.ndarray], width: int, max_iter: int,
           settled: dict[int, list[tuple[float, np.ndarray]]]) -> dict[tuple[int, int], tuple[float, np.ndarray]]:
    """At most ``max_iter`` iterations of all ``starts``, keyed by k and number.

    Adds the cost and centres of those that settle to ``settled`` and returns the others' ones.
    """
    moving = {key: (np.inf, centres) for key, centres in starts.items()}
    for _ in range(max_iter):
        if not moving:
            break
        by_model: dict[int, list[dict]] = {}
        for row in _stats(data, [centres for _, centres in moving.values()], width):
            by_model.setdefault(row["model"], []).append(row)
        for m, (key, (_, old)) in enumerate(list(moving.items())):
            new, rows = old.copy(), by_model[m]
            for row in rows:
                new[row["cluster"]] = np.array(row["sums"]) / row["n"]
            empty = sorted(set(range(len(old))) - {row["cluster"] for row in rows})
            for i, row in zip(empty, sorted(rows, key=lambda row: -row["far"])):
                if row["far"] > 0:
                    new[i] = row["farthest"]
            cost = sum(row["cost"] for row in rows)
            if np.any(np.abs(new - old) > MOVE_TOLERANCE * np.maximum(1.0, np.abs(old))):
                moving[key] = (cost, new)
            else:
                settled[key[0]].append((cost, new))
                del moving[key]
    return moving


def fit(points: DataFrame, k: int, max_iter: int = MAX_ITER, seed: int = SEED) -> Centres:
    """Fit one k-means model; centres sorted ascending."""
    return fit_many(points, [k], max_iter, seed)[k]


# ---------------------------------------------------------------------------------------
# Membership, sizes and cost of fitted models.

def assign(points: DataFrame, centres: Centres) -> DataFrame:
    """Points with ``cluster`` and ``sq_dist`` to their nearest centre."""
    near = centres.nearest(F.col("features"))
    return points.withColumn("__near", near).select(
        "*", F.col("__near.cluster").cast("int").alias("cluster"),
        F.col("__near.d").alias("sq_dist")).drop("__near")


def cluster_sizes(points: DataFrame, centres: Centres) -> DataFrame:
    """``cluster, size`` for every centre (size 0 when a centre has no points)."""
    if not centres.centres:
        return points.sparkSession.createDataFrame([], "cluster int, size bigint")
    sizes = (assign(points, centres).groupBy("cluster")
             .agg(F.count(F.lit(1)).alias("size")))
    ids = points.sparkSession.range(len(centres.centres)).select(
        F.col("id").cast("int").alias("cluster"))
    return (ids.join(F.broadcast(sizes), "cluster", "left")
               .select("cluster", F.coalesce("size", F.lit(0)).cast("bigint").alias("size")))


def centre_table(points: DataFrame, centres: Centres) -> DataFrame:
    """``cluster, size, centre`` with ``centre`` as an array of doubles."""
    spark = points.sparkSession
    rows = [(i, [float(v) for v in c]) for i, c in enumerate(centres.centres)]
    coords = spark.createDataFrame(rows, "cluster int, centre array<double>")
    return cluster_sizes(points, centres).join(coords, "cluster").select(
        "cluster", "size", "centre")


def cost(points: DataFrame, centres: Centres) -> Column:
    """Aggregate expression: sum of squared distances to the nearest centre."""
    if not centres.centres:
        return F.lit(0.0)
    return F.coalesce(F.sum(centres.nearest(F.col("features"))["d"]), F.lit(0.0))


def single_cluster_cost(points: DataFrame, width: int) -> Column:
    """Aggregate expression: ``n * sum_j var_pop(x_j)``, the cost of one centre at the mean."""
    total = F.lit(0.0)
    for j in range(width):
        total = total + F.coalesce(F.var_pop(F.get("features", j)), F.lit(0.0))
    return total * F.count(F.lit(1))


def sweep(points: DataFrame, ks: Sequence[int], max_iter: int = MAX_ITER, seed: int = SEED
          ) -> list[tuple[int, Centres]]:
    """Fit one model per ``k`` in at most ``max_iter`` iterations; all share each pass over the data."""
    fitted = fit_many(points, ks, max_iter, seed, settle=False)
    return [(k, fitted[k]) for k in ks]


def sweep_costs(points: DataFrame, fitted: Sequence[tuple[int, Centres]]) -> DataFrame:
    """``k, cost`` for every fitted model in one pass (k = 1 by its closed form)."""
    width = _width(points)
    models = [(k, c) for k, c in fitted if k > 1 and c.centres]
    partials = points.select("features", F.lit(1).alias("weight")).mapInArrow(
        kernels.partial_stats([np.array(c.centres) for _, c in models], width), kernels.STATS_SCHEMA)
    per_model = partials.groupBy("model").agg(F.sum("cost").alias("cost"))
    index = points.sparkSession.createDataFrame([(m, k) for m, (k, _) in enumerate(models)],
                                                "model int, k int")
    costs = per_model.join(F.broadcast(index), "model").select("k", "cost")
    if any(k == 1 for k, _ in fitted):
        one = points.agg(single_cluster_cost(points, width).alias("cost")).select(
            F.lit(1).alias("k"), "cost")
        costs = one.unionByName(costs)
    return costs.select(F.col("k").cast("int"), F.col("cost").cast("double"))
