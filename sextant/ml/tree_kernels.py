"""numpy kernels that grow decision trees inside Spark tasks.

Rows are numbers: per feature the interval of its value, and last the class. This module imports
nothing from the package and is pickled by value, so executors need no installed copy of it.

A tree is a dict of arrays with one entry per node: ``feature`` (-1 at a leaf), ``cut``, ``left``
and ``prediction``. Rows up to the cut go to the node ``left``, others to the one after it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as a ``(rows, width)`` array."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def impurity(counts: np.ndarray, kind: str) -> np.ndarray:
    """Gini impurity or entropy of each row of class ``counts``."""
    total = np.maximum(counts.sum(axis=1), 1)
    result = np.full(len(counts), 1.0 if kind == "gini" else 0.0)
    for n in counts.T:
        share = n / total
        result -= share * (share if kind == "gini" else np.log(np.where(n > 0, share, 1)) / np.log(2))
    return result


def best_cuts(cells: np.ndarray, numbers: np.ndarray, totals: np.ndarray, bins: int, kind: str
              ) -> tuple[np.ndarray, np.ndarray]:
    """Largest gain of each node by one feature, and the lowest interval to cut after for it.

    ``cells`` are ascending ``(node * bins + interval) * classes + class`` with the ``numbers`` of
    rows there; every node has some. ``totals`` are the class counts per node.
    """
    classes = totals.shape[1]
    place = cells // classes
    new = np.diff(place, prepend=-1) != 0
    here = np.zeros((np.count_nonzero(new), classes))
    here[np.cumsum(new) - 1, cells % classes] = numbers
    node, interval = np.divmod(place[new], bins)
    starts = np.flatnonzero(np.diff(node, prepend=-1))
    left = np.cumsum(here, axis=0)
    left -= (left[starts] - here[starts])[node]
    right = totals[node] - left
    size = totals.sum(axis=1)[node]
    gain = (impurity(totals, kind)[node] - left.sum(axis=1) / size * impurity(left, kind)
            - right.sum(axis=1) / size * impurity(right, kind))
    gain[right.sum(axis=1) == 0] = -np.inf
    best = np.maximum.reduceat(gain, starts)
    hits = np.flatnonzero(gain == best[node])
    return best, interval[hits[np.diff(node[hits], prepend=-1) != 0]]


def choose(cells_of, features: int, totals: np.ndarray, bins: int, kind: str
           ) -> tuple[np.ndarray, np.ndarray]:
    """Feature (-1 without a gain) and cut of each node; ``cells_of(feature)`` gives its cells."""
    most = np.zeros(len(totals))
    feature, cut = np.full(len(totals), -1), np.zeros(len(totals), dtype=np.int64)
    for f in range(features):
        gain, at = best_cuts(*cells_of(f), totals, bins, kind)
        better = gain > most
        most[better], feature[better], cut[better] = gain[better], f, at[better]
    return feature, cut


def grow(rows: np.ndarray, levels: int, classes: int, bins: int, kind: str) -> dict[str, np.ndarray]:
    """The tree of at most ``levels`` splits in a row that fits ``rows``, all nodes of a level at once."""
    found: list[tuple[np.ndarray, ...]] = []
    node, count, made = np.zeros(len(rows), dtype=np.int64), 1, 1
    while count:
        totals = np.bincount(node * classes + rows[:, -1], minlength=count * classes
                             ).reshape(count, classes).astype(float)
        feature, cut = np.full(count, -1), np.zeros(count, dtype=np.int64)
        left = np.zeros(count, dtype=np.int64)
        mixed = (totals > 0).sum(axis=1) > 1 if len(found) < levels else np.zeros(count, dtype=bool)
        if mixed.any():
            own = mixed[node]
            rows, node = rows[own], node[own]
            head = (np.cumsum(mixed) - 1)[node] * bins

            def cells_of(f: int) -> tuple[np.ndarray, np.ndarray]:
                cells = np.sort((head + rows[:, f]) * classes + rows[:, -1])
                starts = np.flatnonzero(np.diff(cells, prepend=-1))
                return cells[starts], np.diff(np.append(starts, len(cells)))

            feature[mixed], cut[mixed] = choose(cells_of, rows.shape[1] - 1, totals[mixed], bins, kind)
        split = feature >= 0
        left[split] = made + 2 * np.arange(np.count_nonzero(split))
        found.append((feature, cut, left, totals.argmax(axis=1)))
        own = split[node]
        rows, node = rows[own], node[own]
        node = left[node] - made + (rows[np.arange(len(rows)), feature[node]] > cut[node])
        count = 2 * np.count_nonzero(split)
        made += count
    return dict(zip(("feature", "cut", "left", "prediction"), map(np.concatenate, zip(*found))))


def walk(tree: dict[str, np.ndarray], rows: np.ndarray, levels: int) -> np.ndarray:
    """Node that each of ``rows`` reaches in at most ``levels`` steps."""
    node = np.zeros(len(rows), dtype=np.int64)
    inner = np.arange(len(rows))
    for _ in range(levels):
        inner = inner[tree["feature"][node[inner]] >= 0]
        if not len(inner):
            break
        at = node[inner]
        node[inner] = tree["left"][at] + (rows[inner, tree["feature"][at]] > tree["cut"][at])
    return node
