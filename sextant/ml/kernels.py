"""numpy kernels that run inside Spark tasks over Arrow batches of ``features`` rows.

This module imports nothing from the package, and :mod:`sextant.ml.kmeans` registers it to be
pickled by value, so executors need only numpy and pyarrow, not an installed copy of the
package.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """The ``features`` list column of a batch as a ``(rows, width)`` array."""
    col = batch.column(batch.schema.get_field_index("features"))
    values = col.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(batch), width)


def sq_distances(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    """``(rows, centres)`` squared distances, summed over dimensions in index order.

    The order matches the column expression used to assign points, so ties resolve alike.
    """
    acc = np.zeros((x.shape[0], c.shape[0]))
    for j in range(x.shape[1]):
        diff = x[:, j:j + 1] - c[None, :, j]
        acc += diff * diff
    return acc


def nearest(x: np.ndarray, c: np.ndarray, rows: int = 8192) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centre of each point, ties to the lower one, and its squared distance.

    A matrix product finds it; where rounding could decide between centres, the differences do.
    """
    idx = np.zeros(len(x), dtype=np.int64)
    error = 4 * (x.shape[1] + 4) * np.finfo(float).eps
    norms = (c * c).sum(axis=1)
    for at in range(0, len(x) if len(c) > 1 else 0, rows):
        part = x[at:at + rows]
        least = (1 - error) * norms - 2 * part @ c.T
        own = least.argmin(axis=1)
        most = least[np.arange(len(own)), own] + 2 * error * (norms[own] + (part * part).sum(axis=1))
        close = np.flatnonzero((least <= most[:, None]).sum(axis=1) > 1)
        own[close] = sq_distances(part[close], c).argmin(axis=1)
        idx[at:at + rows] = own
    return idx, own_distances(x, c[idx])


def own_distances(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Squared distance of each row of ``x`` to the same row of ``c``, summed in index order."""
    acc = np.zeros(len(x))
    for j in range(x.shape[1]):
        acc += (x[:, j] - c[:, j]) ** 2
    return acc


# Points in a row that are looked at together, and most points that are put in order together.
BLOCK = 32
CHUNK_ROWS = 250_000


def near_order(x: np.ndarray) -> np.ndarray:
    """An order in which every ``BLOCK`` points in a row lie close together.

    Points are halved at the middle of their widest dimension until a block is left.
    """
    done, todo = [], [np.arange(len(x))]
    while todo:
        rows = todo.pop()
        if len(rows) <= BLOCK:
            done.append(rows)
            continue
        own = x[rows]
        widest = int(np.argmax(own.max(axis=0) - own.min(axis=0)))
        half = BLOCK * (-(-len(rows) // BLOCK) // 2)
        rows = rows[np.argpartition(own[:, widest], half)]
        todo += [rows[half:], rows[:half]]
    return np.concatenate(done)


def chunks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    """Matrices of points in near order, with their weight as last column.

    Batches hold ``features, weight``, or ``points`` as :func:`packed` makes them.
    """
    held, size = [], 0
    for batch in batches:
        if "points" in batch.schema.names:
            for value in batch.column("points"):
                yield np.frombuffer(value.as_buffer()).reshape(-1, width + 1)
        elif len(batch):
            held.append(np.column_stack([matrix(batch, width), batch.column("weight").to_numpy()]))
            size += len(batch)
            if size >= CHUNK_ROWS:
                x = np.concatenate(held)
                held, size = [], 0
                yield x[near_order(x[:, :-1])]
    if held:
        x = np.concatenate(held)
        yield x[near_order(x[:, :-1])]


def packed(width: int):
    """mapInArrow function over ``features, weight``: ``points``, the bytes of each of their chunks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x in chunks(batches, width):
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary())], ["points"])
    return run


STATS_SCHEMA = ("model int, cluster int, part int, n long, cost double, sums array<double>, "
                "far double, farthest array<double>")
_STATS = pa.schema([("model", pa.int32()), ("cluster", pa.int32()), ("part", pa.int32()),
                    ("n", pa.int64()), ("cost", pa.float64()), ("sums", pa.list_(pa.float64())),
                    ("far", pa.float64()), ("farthest", pa.list_(pa.float64()))])


def _part() -> int:
    from pyspark import TaskContext
    context = TaskContext.get()
    return context.partitionId() if context else 0


class Blocks:
    """Points in near order with the bounds, weight, mean and spread of every ``BLOCK`` of them."""

    def __init__(self, x: np.ndarray, weight: np.ndarray):
        at = np.arange(0, len(x), BLOCK)
        low, high = np.minimum.reduceat(x, at), np.maximum.reduceat(x, at)
        self.x, self.w = x, weight
        self.middle, self.half = (low + high) / 2, (high - low) / 2
        self.weight = np.add.reduceat(weight, at)
        self.sums = np.add.reduceat(x * weight[:, None], at)
        self.mean = self.sums / self.weight[:, None]
        self.spread = np.add.reduceat(
            own_distances(x, np.repeat(self.mean, BLOCK, axis=0)[:len(x)]) * weight, at)

    def rows(self, chosen: np.ndarray) -> np.ndarray:
        """Row numbers of the blocks with numbers ``chosen``."""
        rows = (chosen[:, None] * BLOCK + np.arange(BLOCK)).ravel()
        return rows[rows < len(self.x)]

    def owners(self, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The centre nearest to each block's middle, and whether it is so for the whole block.

        How much nearer it is than another centre changes linearly within the block's bounds.
        """
        d = sq_distances(self.middle, c)
        own = d.argmin(axis=1)
        change = np.zeros_like(d)
        for i in np.unique(own):
            change[own == i] = 2 * self.half[own == i] @ np.abs(c - c[i]).T
        rounding = 1e-12 * (d + change + (self.half ** 2).sum(axis=1)[:, None])
        unsure = d - d[np.arange(len(d)), own][:, None] <= change + rounding
        unsure[np.arange(len(d)), own] = False
        return own, ~unsure.any(axis=1)

    def stats(self, c: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, tuple]:
        """Weight, cost and coordinate sums per centre, and the point farthest from its centre as
        ``(squared distance, centre, point)``. Only blocks between centres are split into points."""
        own, whole = self.owners(c)
        rows = self.rows(np.flatnonzero(~whole))
        idx, d = nearest(self.x[rows], c)
        inside = np.flatnonzero(whole)
        mine = own[inside]
        apart = own_distances(self.mean[inside], c[mine])
        owner = np.concatenate([mine, idx])
        weight = np.concatenate([self.weight[inside], self.w[rows]])
        cost = np.concatenate([self.spread[inside] + self.weight[inside] * apart, d * self.w[rows]])
        sums = np.concatenate([self.sums[inside], self.x[rows] * self.w[rows][:, None]])
        # A block's farthest point is no nearer than its mean and no farther than its bounds.
        reach = ((np.abs(self.middle[inside] - c[mine]) + self.half[inside]) ** 2).sum(axis=1)
        least = max(apart.max(initial=0.0), d.max(initial=0.0)) * (1 - 1e-12)
        chosen = inside[reach * (1 + 1e-12) >= least]
        more = self.rows(chosen)
        of_more = np.repeat(own[chosen], BLOCK)[:len(more)]
        rows, idx = np.concatenate([rows, more]), np.concatenate([idx, of_more])
        d = np.concatenate([d, own_distances(self.x[more], c[of_more])])
        far, point, i = min((-d[i], self.x[rows[i]].tolist(), int(idx[i]))
                            for i in np.flatnonzero(d == d.max())[:1000])
        size = len(c)
        return (np.bincount(owner, weight, size), np.bincount(owner, cost, size),
                np.stack([np.bincount(owner, s, size) for s in sums.T], axis=1), (-float(far), i, point))


def partial_stats(models: list[np.ndarray], width: int):
    """mapInArrow function over :func:`chunks`: one row per task, model and nearest cluster.

    Gives the weight, the cost and coordinate sums. The row of the cluster with the task's point
    farthest from its centre has that point and its squared distance; other rows have -1 there.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = [np.zeros(len(c)) for c in models]
        cost = [np.zeros(len(c)) for c in models]
        sums = [np.zeros((len(c), width)) for c in models]
        far = [(-1.0, 0, []) for _ in models]
        for x in chunks(batches, width):
            blocks = Blocks(np.ascontiguousarray(x[:, :-1]), x[:, -1])
            for m, c in enumerate(models):
                own_n, own_cost, own_sums, top = blocks.stats(c)
                n[m] += own_n
                cost[m] += own_cost
                sums[m] += own_sums
                if top[0] > far[m][0]:
                    far[m] = top
        rows, part = [], _part()
        for m in range(len(models)):
            for i in np.flatnonzero(n[m]).tolist():
                holds = far[m][1] == i
                rows.append({"model": m, "cluster": i, "part": part, "n": int(n[m][i]),
                             "cost": float(cost[m][i]), "sums": sums[m][i].tolist(),
                             "far": far[m][0] if holds else -1.0, "farthest": far[m][2] if holds else []})
        yield pa.RecordBatch.from_pylist(rows, _STATS)
    return run


def scored(centres: np.ndarray):
    """mapInArrow function over ``line_id, label, features``: ``cluster`` and ``distance`` instead of the features."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                idx, d = nearest(matrix(batch, centres.shape[1]), centres)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:2], pa.array(idx.astype(np.int32)), pa.array(np.sqrt(d))],
                    names=["line_id", "label", "cluster", "distance"])
    return run


def sampler(centres: np.ndarray, width: int, scale: float):
    """mapInArrow function over ``features, weight, u``: keep each point with probability
    ``min(1, scale * weight * d^2)``, which it does when its ``u`` in [0, 1) lies below that."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch) == 0:
                continue
            _, d = nearest(matrix(batch, width), centres)
            keep = batch.column("u").to_numpy() < scale * d * batch.column("weight").to_numpy()
            yield batch.select(["features"]).filter(pa.array(keep))
    return run


def better_labels(shared, cells: int = 2_000_000):
    """mapInArrow function over ``line_id, label, features, best, prediction``: compares each row
    with one more block of naive Bayes labels.

    ``shared`` is a broadcast of ``(labels, log_prior, log_theta)``. A row's ``best`` score and
    its ``prediction`` change where a label scores higher, or equal and is smaller. At most
    ``cells`` scores are held at once.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels, prior, theta = shared.value
        size = max(1, cells // max(1, len(labels)))
        for batch in batches:
            for at in range(0, len(batch) if len(labels) else 0, size):
                part = batch.slice(at, size)
                x = matrix(part, theta.shape[1])
                scores = np.repeat(prior[None, :], len(x), axis=0)
                for j in range(theta.shape[1]):
                    scores += x[:, j:j + 1] * theta[None, :, j]
                top = scores.max(axis=1)
                label = np.where(scores == top[:, None], labels, np.inf).min(axis=1)
                best = part.column("best").to_numpy(zero_copy_only=False)
                old = part.column("prediction").to_numpy(zero_copy_only=False)
                wins = np.isnan(old) | (top > best) | ((top == best) & (label < old))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:3], pa.array(np.where(wins, top, best)),
                     pa.array(np.where(wins, label, old))], names=part.schema.names)
            if not len(labels):
                yield batch
    return run
