"""Penalised logistic regression by Newton steps.

Each step is one aggregate over the rows: tasks add up the loss, its gradient and
its second derivatives, a few numbers per feature pair, and the driver solves for
the next coefficients. Rows never leave the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Scaling:
    """Mean and standard deviation (divisor n) of a feature over its known values."""

    mean: float
    spread: float

    def apply(self, value: Column) -> Column:
        """Shifted and scaled value; 0 if it is missing or the feature does not vary."""
        if not self.spread:
            return F.lit(0.0)
        return F.coalesce((value - self.mean) / self.spread, F.lit(0.0))


def scalings(rows: DataFrame, features: Sequence[str]) -> dict[str, Scaling]:
    """Scaling of each feature from all rows; null and NaN are missing."""
    known = [F.nanvl(F.col(f).cast("double"), F.lit(None)) for f in features]
    aggs = [a for i, x in enumerate(known) for a in (F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}"),
                                                     (F.max(x) > F.min(x)).alias(f"v{i}"))]
    row = rows.agg(*aggs).first()
    return {f: Scaling(row[f"m{i}"] or 0.0, row[f"s{i}"] if row[f"v{i}"] else 0.0) for i, f in enumerate(features)}


def probability(coefficients: Sequence[float], xs: Sequence[Column]) -> Column:
    """Modelled chance of the outcome, from the constant and the weights of ``xs``."""
    return 1 / (1 + F.exp(-_linear(coefficients, xs)))


def _linear(coefficients: Sequence[float], xs: Sequence[Column]) -> Column:
    total = F.lit(float(coefficients[0]))
    for b, x in zip(coefficients[1:], xs):
        total = total + x * float(b)
    return total


def fit_logistic(rows: DataFrame, outcome: str, features: Sequence[str], penalty: float = 1.0,
                 tolerance: float = 1e-12) -> list[float] | None:
    """Coefficients, the constant first, that minimise the summed log loss plus ``penalty`` / 2 times their squares.

    The constant is not penalised. ``features`` must hold no nulls. None if the outcome
    does not vary, for then no finite constant is best.
    """
    xs = [F.lit(1.0), *map(F.col, features)]
    size = len(xs)
    ridge = np.diag([0.0] + [penalty] * len(features))
    y = F.col(outcome).cast("double")
    share = rows.agg(F.avg(y)).first()[0]
    if share in (None, 0.0, 1.0):
        return None

    def sums(b: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        z, p = F.col("z"), F.col("p")
        # ln(1 + exp(z)) without overflow
        loss = F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z))) - y * z
        parts = [F.sum(loss)] + [F.sum((p - y) * x) for x in xs]
        parts += [F.sum(p * (1 - p) * xs[i] * xs[j]) for i in range(size) for j in range(i + 1)]
        found = list(rows.withColumn("z", _linear(b, xs[1:])).withColumn("p", 1 / (1 + F.exp(-F.col("z")))).agg(*parts).first())
        second = np.zeros((size, size))
        second[np.tril_indices(size)] = found[size + 1:]
        second = second + np.tril(second, -1).T
        return found[0] + b @ ridge @ b / 2, np.array(found[1:size + 1]) + ridge @ b, second + ridge

    b = np.zeros(size)
    b[0] = np.log(share / (1 - share))
    loss, slope, second = sums(b)
    while True:
        step = np.linalg.solve(second, slope)
        gain = float(slope @ step)
        if gain <= tolerance * max(abs(loss), 1.0):
            return [float(v) for v in b - step]
        # The loss is convex: some part of the step always lowers it.
        part = 1.0
        while (found := sums(b - part * step))[0] > loss - 1e-4 * part * gain and part > 1e-6:
            part /= 2
        b, (loss, slope, second) = b - part * step, found
