"""Linear least squares without intercept: full-batch gradient descent and the exact fit.

Both read the training data once. For squared loss the full-batch gradient is
``(X'X w - X'y) / n``, so one aggregation collects the ``d x d`` moments ``X'X``, ``X'y`` and
``n`` and every step afterwards is arithmetic on those ``d^2 + d + 1`` numbers. Gradient
descent therefore costs one scan instead of one scan per step, with the same iterates up to
floating-point rounding.

Gradient descent starts at zero; step ``t`` (1-based) moves ``w`` by
``-(step / sqrt(t)) * gradient``. From step 2 it stops once
``|w_t - w_(t-1)| < tolerance * max(|w_t|, 1)`` (Euclidean norms).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 100
STEP_SIZE = 1e-8
TOLERANCE = 1e-3


@dataclass(frozen=True)
class Moments:
    n: int
    xtx: np.ndarray
    xty: np.ndarray


def moments(train: DataFrame, width: int) -> Moments:
    """One aggregation: ``n``, ``X'X`` and ``X'y`` of ``label, features`` rows."""
    x = [F.get("features", j) for j in range(width)]
    y = F.col("label")
    cols = [F.count(F.lit(1)).alias("n")]
    cols += [F.sum(x[i] * x[j]).alias(f"xx_{i}_{j}") for i in range(width) for j in range(i, width)]
    cols += [F.sum(x[i] * y).alias(f"xy_{i}") for i in range(width)]
    r = train.agg(*cols).first()
    xtx = np.zeros((width, width))
    for i in range(width):
        for j in range(i, width):
            xtx[i, j] = xtx[j, i] = r[f"xx_{i}_{j}"] or 0.0
    xty = np.array([r[f"xy_{i}"] or 0.0 for i in range(width)])
    return Moments(r["n"], xtx, xty)


@dataclass(frozen=True)
class DescentResult:
    weights: list[float]
    steps: int


def gradient_descent(m: Moments, steps: int = STEPS, step_size: float = STEP_SIZE,
                     tolerance: float = TOLERANCE) -> DescentResult:
    """Iterate the full-batch update on the moments (see the module docstring)."""
    w = np.zeros(len(m.xty))
    if m.n == 0:
        return DescentResult(w.tolist(), 0)
    taken = 0
    for t in range(1, steps + 1):
        grad = (m.xtx @ w - m.xty) / m.n
        new = w - (step_size / math.sqrt(t)) * grad
        taken = t
        moved = float(np.linalg.norm(new - w))
        w = new
        if t >= 2 and moved < tolerance * max(float(np.linalg.norm(w)), 1.0):
            break
    return DescentResult([float(v) for v in w], taken)


# Features count as collinear when X'X, scaled to a unit diagonal, has a condition number
# beyond this.
MAX_CONDITION = 1e12


def least_squares(m: Moments) -> list[float] | None:
    """Exact minimiser of ``|y - Xw|^2``; None when the features are collinear."""
    diag = np.diag(m.xtx)
    if m.n == 0 or np.any(diag <= 0) or not np.all(np.isfinite(m.xtx)):
        return None
    normalised = m.xtx / np.sqrt(np.outer(diag, diag))
    if np.linalg.cond(normalised) > MAX_CONDITION:
        return None
    return [float(v) for v in np.linalg.solve(m.xtx, m.xty)]


def predict(weights: list[float], features: F.Column) -> F.Column:
    """``w . x`` as a column expression."""
    out = F.lit(0.0)
    for j, w in enumerate(weights):
        out = out + F.get(features, j) * F.lit(w)
    return out


def score(weights: list[float] | None, rows: DataFrame) -> DataFrame:
    """``line_id, label, prediction`` (prediction null without weights)."""
    pred = predict(weights, F.col("features")) if weights is not None \
        else F.lit(None).cast("double")
    return rows.select("line_id", "label", pred.alias("prediction"))
