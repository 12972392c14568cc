"""Deep decision trees for classification, several at a time, in passes that don't grow with nodes.

Values are first replaced by their intervals between thresholds, which come from the counts of all
values. While a node holds many rows, tasks count its rows by feature, interval and class, and the
sums decide its split; one pass serves all such nodes of all trees. Once a node holds at most
:data:`TASK_ROWS`, its rows meet in one task, which grows everything below. There are few large
nodes, at most one per ``TASK_ROWS`` rows and level, and each row is sent once per tree.

Splits follow the rules of ``pyspark.ml`` trees: largest gain, then lowest feature and threshold.
Since a split doesn't depend on what follows, a tree of less depth is the top of a deeper one, and
settings that differ in depth only share a tree.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.ml import tree_kernels as kernels
from sextant.ml.tree import TreeSettings

cloudpickle.register_pickle_by_value(kernels)

#: A node of at most this many rows is finished within one task.
TASK_ROWS = 250_000
#: Features of more distinct values are counted between this many quantiles.
MOST_VALUES = 20_000
COLUMNS = ("feature", "cut", "left", "prediction")


@dataclass(frozen=True)
class DeepTree:
    """Nodes as in :mod:`sextant.ml.tree_kernels`, with thresholds as cuts, used down to ``depth``."""

    nodes: dict[str, np.ndarray]
    depth: int

    def save(self, spark: SparkSession, path: str) -> None:
        """Write a table of nodes; fails when ``path`` exists."""
        table = pa.table({"node": np.arange(len(self.nodes["cut"])), **self.nodes})
        spark.createDataFrame(table).withColumn("depth", F.lit(self.depth)).write.mode(
            "errorifexists").parquet(path)


def load(spark: SparkSession, path: str) -> DeepTree:
    """A tree written by :meth:`DeepTree.save`."""
    table = spark.read.parquet(path).orderBy("node").toArrow()
    return DeepTree({name: table[name].to_numpy() for name in COLUMNS}, table["depth"][0].as_py())


def _thresholds(values: Sequence[float], numbers: Sequence[float], bins: int) -> np.ndarray:
    """Values between which ``bins`` intervals hold about equally many rows."""
    middles = (np.array(values[:-1]) + np.array(values[1:])) / 2
    if len(middles) < bins:
        return middles
    stride = sum(numbers) / bins
    found, seen, wanted = [], numbers[0], stride
    for middle, n in zip(middles.tolist(), numbers[1:]):
        if abs(seen - wanted) < abs(seen + n - wanted):
            found.append(middle)
            wanted += stride
        seen += n
    return np.array(found)


def _value_counts(rows: DataFrame) -> dict[int, tuple[list[float], list[float]]]:
    """Per feature its values in ascending order and their numbers of rows."""
    values = rows.select(F.posexplode("features").alias("feature", "value"))
    counts = values.groupBy("feature", "value").agg(F.count("*").cast("double").alias("n")).persist(
        StorageLevel.MEMORY_AND_DISK)
    sizes = counts.groupBy("feature").agg(F.count("*").alias("distinct"), F.sum("n").alias("n")).collect()
    many = {row["feature"]: row["n"] for row in sizes if row["distinct"] > MOST_VALUES}
    few = counts.where(~F.col("feature").isin(list(many))).orderBy("feature", "value").toPandas()
    counts.unpersist()
    found = {f: (part["value"].tolist(), part["n"].tolist()) for f, part in few.groupby("feature")}
    if many:
        steps = [(i + 0.5) / MOST_VALUES for i in range(MOST_VALUES)]
        for f, cuts in values.where(F.col("feature").isin(list(many))).groupBy("feature").agg(
                F.percentile_approx("value", steps, 10 * MOST_VALUES)).collect():
            own, times = np.unique(cuts, return_counts=True)
            found[f] = own.tolist(), (times * many[f] / MOST_VALUES).tolist()
    return found


def fit_many(train: DataFrame, settings: Sequence[TreeSettings], classes: int,
             task_rows: int = TASK_ROWS) -> list[DeepTree]:
    """Fit a tree per setting to rows of :func:`sextant.ml.tree.as_training`, with shared passes."""
    rows = train.select(F.col("label").cast("int").alias("label"),
                        vector_to_array("features").alias("features"))
    labels = dict(rows.groupBy("label").count().collect())
    totals = np.array([labels.get(c, 0) for c in range(classes)])
    counts = _value_counts(rows)
    bins = sorted({s.max_bins for s in settings})
    limits = {b: [_thresholds(*counts[f], min(b, int(totals.sum()))) for f in sorted(counts)] for b in bins}
    kinds = sorted({(s.impurity, s.max_bins) for s in settings})
    depths = [max(s.max_depth for s in settings if (s.impurity, s.max_bins) == kind) for kind in kinds]

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x, own = kernels.matrix(batch.column(1)), batch.column(0).to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array([np.column_stack(
                    [np.searchsorted(cuts, x[:, f]) for f, cuts in enumerate(limits[b])] + [own]
                    ).astype("<u2").tobytes()], pa.binary()) for b in bins], [f"bins{b}" for b in bins])

    blocks = rows.mapInArrow(numbered, ", ".join(f"bins{b} binary" for b in bins)).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        grown = _grow(blocks, kinds, depths, len(counts), totals, task_rows)
    finally:
        blocks.unpersist()
    trees = {}
    for kind, nodes in zip(kinds, grown):
        cuts = np.zeros(len(nodes["cut"]))
        for f, limit in enumerate(limits[kind[1]]):
            own = nodes["feature"] == f
            cuts[own] = limit[nodes["cut"][own]]
        trees[kind] = {**nodes, "cut": cuts}
    return [DeepTree(trees[s.impurity, s.max_bins], s.max_depth) for s in settings]


def _grow(blocks: DataFrame, kinds: list[tuple[str, int]], depths: list[int], features: int,
          totals: np.ndarray, task_rows: int) -> list[dict[str, np.ndarray]]:
    """Nodes of a tree per impurity and number of intervals in ``kinds``, with intervals as cuts."""
    classes, sc = len(totals), blocks.sparkSession.sparkContext
    trees = [{"feature": [-1], "cut": [0], "left": [0], "prediction": [int(totals.argmax())]} for _ in kinds]
    small: dict[tuple[int, int], int] = {}
    large: dict[tuple[int, int], np.ndarray] = {}

    def sort_in(t: int, node: int, counts: np.ndarray, level: int) -> None:
        if np.count_nonzero(counts) > 1 and level < depths[t]:
            if counts.sum() > task_rows:
                large[t, node] = counts
            else:
                small[t, node] = depths[t] - level

    def rows_at(wanted: dict) -> Iterator:
        """A function for tasks: tree, node and rows for each of the ``wanted`` nodes in a block."""
        by_tree = [np.array(sorted(n for t, n in wanted if t == k), dtype=np.int64) for k in range(len(kinds))]
        shared = sc.broadcast(([{k: np.array(v) for k, v in tree.items()} for tree in trees], by_tree))

        def found(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray]]:
            tops, nodes = shared.value
            for t, (_, b) in enumerate(kinds):
                if len(nodes[t]):
                    for block in batch.column(batch.schema.get_field_index(f"bins{b}")):
                        rows = np.frombuffer(block.as_py(), "<u2").reshape(-1, features + 1)
                        at = kernels.walk(tops[t], rows, depths[t])
                        order = np.argsort(at, kind="stable")
                        ends = np.searchsorted(at[order], nodes[t], "right")
                        starts = np.searchsorted(at[order], nodes[t], "left")
                        for node, i, j in zip(nodes[t].tolist(), starts, ends):
                            if i < j:
                                yield t, node, rows[order[i:j]]

        return found

    def sums_of(found):
        def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums: dict[tuple[int, int], np.ndarray] = {}
            for batch in batches:
                for t, node, rows in found(batch):
                    b = kinds[t][1]
                    own = sums.setdefault((t, node), np.zeros((features, b * classes), dtype=np.int64))
                    for f in range(features):
                        own[f] += np.bincount(rows[:, f].astype(np.int64) * classes + rows[:, -1],
                                              minlength=b * classes)
            for (t, node), own in sums.items():
                yield pa.RecordBatch.from_pydict({"tree": pa.array([t], pa.int32()), "node": [node],
                                                  "data": [own.tobytes()]})
        return counted

    def split(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        kind, b = kinds[key[0]]
        sums = sum(np.frombuffer(x, np.int64) for x in parts["data"]).reshape(features, b * classes)
        whole = sums[0].reshape(b, classes).sum(axis=0)

        def cells_of(f: int) -> tuple[np.ndarray, np.ndarray]:
            cells = np.flatnonzero(sums[f])
            return cells, sums[f][cells]

        feature, cut = kernels.choose(cells_of, features, whole[None, :].astype(float), b, kind)
        left = sums[feature[0]].reshape(b, classes)[:cut[0] + 1].sum(axis=0)
        return pd.DataFrame({"tree": [key[0]], "node": [key[1]], "feature": feature, "cut": cut,
                             "counts": [left.tolist()]})

    for t in range(len(kinds)):
        sort_in(t, 0, totals, 0)
    level = 0
    while large:
        level += 1
        open_nodes = dict(large)
        large.clear()
        sums = blocks.mapInArrow(sums_of(rows_at(open_nodes)), "tree int, node long, data binary")
        for t, node, feature, cut, counts in sorted(sums.groupBy("tree", "node").applyInPandas(
                split, "tree int, node long, feature int, cut long, counts array<long>").collect()):
            if feature >= 0:
                tree, left = trees[t], np.array(counts)
                tree["feature"][node], tree["cut"][node], tree["left"][node] = feature, cut, len(tree["cut"])
                for own in (left, open_nodes[t, node] - left):
                    sort_in(t, len(tree["cut"]), own, level)
                    for name, value in zip(COLUMNS, (-1, 0, 0, int(own.argmax()))):
                        tree[name].append(value)
    whole = [{name: [np.array(tree[name])] for name in COLUMNS} for tree in trees]
    if small:
        found = rows_at(small)

        def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for t, node, rows in found(batch):
                    yield pa.RecordBatch.from_pydict({"tree": pa.array([t], pa.int32()), "node": [node],
                                                      "data": [rows.tobytes()]})

        def finished(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
            rows = np.frombuffer(b"".join(parts["data"]), "<u2").reshape(-1, features + 1).astype(np.int64)
            kind, b = kinds[key[0]]
            below = kernels.grow(rows, small[key[0], key[1]], classes, b, kind)
            return pd.DataFrame({"tree": [key[0]], "node": [key[1]], **{
                name: [below[name].astype(np.int32).tobytes()] for name in COLUMNS}})

        parts = min(len(small), 8 * sc.defaultParallelism)
        done = blocks.mapInArrow(sent, "tree int, node long, data binary").repartition(
            parts, "tree", "node").groupBy("tree", "node").applyInPandas(
            finished, "tree int, node long, " + ", ".join(f"{name} binary" for name in COLUMNS))
        made = [len(tree["cut"]) for tree in trees]
        for t, node, *columns in done.collect():
            below = {name: np.frombuffer(x, np.int32).astype(np.int64) for name, x in zip(COLUMNS, columns)}
            # The subtree's top is the node itself; the others follow the nodes made so far.
            below["left"][below["feature"] >= 0] += made[t] - 1
            for name in COLUMNS:
                whole[t][name][0][node] = below[name][0]
                whole[t][name].append(below[name][1:])
            made[t] += len(below["cut"]) - 1
    return [{name: np.concatenate(parts) for name, parts in tree.items()} for tree in whole]


def predictions(trees: Sequence[DeepTree], rows: DataFrame) -> DataFrame:
    """``line_id, label, predictions``: for each row the class that each of ``trees`` gives it."""
    shared = rows.sparkSession.sparkContext.broadcast([(tree.nodes, tree.depth) for tree in trees])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = kernels.matrix(batch.column(2))
                found = np.column_stack([nodes["prediction"][kernels.walk(nodes, x, depth)]
                                         for nodes, depth in shared.value]).astype(np.int32)
                ends = np.arange(len(x) + 1, dtype=np.int32) * found.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.ListArray.from_arrays(ends, found.ravel())],
                    ["line_id", "label", "predictions"])

    return rows.select("line_id", F.col("label").cast("double").alias("label"), vector_to_array(
        "features").alias("features")).mapInArrow(
        scored, "line_id long, label double, predictions array<int>")


def score(tree: DeepTree, rows: DataFrame) -> DataFrame:
    """``line_id, label, prediction``."""
    return predictions([tree], rows).select(
        "line_id", "label", F.col("predictions")[0].cast("double").alias("prediction"))
