"""Repeated-measures analysis of a drink (4 levels) by lighting (2 levels)
within-subject experiment.

The nested random-intercept models (participant / drink / lighting) on a
balanced design have closed-form maximum-likelihood fits. Residuals of each
fixed-effect model split into three orthogonal strata per participant:

* between participants (dimension n),
* drink within participant (3n),
* lighting and drink-by-lighting within participant-drink (4n).

Each stratum's variance is its residual sum of squares over its dimension;
where the ordering needed for non-negative variance components fails,
neighbouring strata are pooled. The innermost random effect has one
observation per cell, so its variance is reported summed with the residual.
Every sum of squares is a projection of the cells' means and covariances, which
one aggregate over the wide table gives: 44 numbers, however many participants.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ..sources.tables import Tables
from .distributions import chi2_upper, t_quantile

DRINK_LEVELS = ("0", "2", "4", "6")
LIGHT_LEVELS = {"dim": "Dim", "bright": "Bright"}
# Planned contrast codes for 0, 2, 4 and 6 pints, and for lighting.
DRINK_CONTRASTS = {
    "alcvno": (-3, 1, 1, 1),
    "twov46": (0, -2, 1, 1),
    "fourv6": (0, 0, -1, 1),
}
LIGHT_CONTRAST = {"dimvbright": {"Dim": -1, "Bright": 1}}


def long_scores(wide: DataFrame, id_col: str = "participant_id") -> DataFrame:
    """One row per participant and cell; levels are read from the column names."""
    cells = []
    for d in DRINK_LEVELS:
        for suffix, light in LIGHT_LEVELS.items():
            cells.append(F.struct(F.lit(f"{d} Pints").alias("drink"), F.lit(light).alias("lights"),
                                  F.col(f"pints{d}_{suffix}").cast("double").alias("score")))
    return wide.select(id_col, F.explode(F.array(*cells)).alias("c")).select(id_col, "c.drink", "c.lights", "c.score")


@F.pandas_udf(DoubleType())
def _t975(df: pd.Series) -> pd.Series:
    return pd.Series([t_quantile(0.975, d) if pd.notna(d) and d > 0 else None for d in df], dtype="float64")


def cell_summary(long: DataFrame) -> DataFrame:
    """n, mean, sd, se and 95% t half-width per drink, per lighting and per cell."""
    s = long.where(F.col("score").isNotNull())
    g = s.cube("drink", "lights").agg(
        F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean"),
        F.stddev_samp("score").alias("sd"))
    g = g.where(F.col("gid") != 3)
    grouping = F.when(F.col("gid") == 1, "drink").when(F.col("gid") == 2, "lights").otherwise("drink_lights")
    se = F.col("sd") / F.sqrt(F.col("n").cast("double"))
    return (g.select(grouping.alias("grouping"), "drink", "lights", "n", "mean", "sd", se.alias("se"))
            .withColumn("ci", F.col("se") * _t975((F.col("n") - 1).cast("double")))
            .withColumn("lower", F.col("mean") - F.col("se"))
            .withColumn("upper", F.col("mean") + F.col("se")))


MODELS = ("mean", "drink", "additive", "interaction")
FIXED_COUNT = {"mean": 1, "drink": 4, "additive": 5, "interaction": 8}


# Cells of the wide table, by drink and then lighting, and the projections onto the three strata of a participant's cells.
CELLS = [f"pints{d}_{light}" for d in DRINK_LEVELS for light in LIGHT_LEVELS]
_DRINK_MEANS = np.kron(np.eye(4), np.full((2, 2), 0.5))
STRATA = [np.full((8, 8), 0.125), _DRINK_MEANS - 0.125, np.eye(8) - _DRINK_MEANS]


def cell_moments(wide: DataFrame) -> DataFrame:
    """One row: number ``n`` of participants with all eight scores, each cell's mean and each pair's covariance (divisor n)."""
    scores = wide.select([F.col(c).cast("double").alias(c) for c in CELLS]).dropna()
    pairs = [F.covar_pop(CELLS[i], CELLS[j]).alias(f"c{i}_{j}") for i in range(8) for j in range(i + 1)]
    return scores.agg(F.count("*").alias("n"), *[F.avg(c).alias(f"m{i}") for i, c in enumerate(CELLS)], *pairs).where("n > 0")


def _means_and_covariance(row: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    cov = np.array([[row[f"c{max(i, j)}_{min(i, j)}"] for j in range(8)] for i in range(8)])
    return np.array([row[f"m{i}"] for i in range(8)]), cov


def strata_sums(means: np.ndarray, cov: np.ndarray, n: int) -> dict[str, list[float]]:
    """Residual sums of squares of the three strata, for each of the four models."""
    drink = _DRINK_MEANS @ means
    light = np.tile(means.reshape(4, 2).mean(axis=0), 4)
    fitted = {"mean": means.mean(), "drink": drink, "additive": drink + light - means.mean(), "interaction": means}
    return {m: [n * float(np.trace(p @ (cov + np.outer(means - f, means - f)))) for p in STRATA] for m, f in fitted.items()}


def _pool(ss: list[float], dims: list[float]) -> list[float]:
    """Decreasing variances by pooling adjacent violators, weighted by dimension."""
    blocks = [[s, d, 1] for s, d in zip(ss, dims)]
    changed = True
    while changed:
        changed = False
        for i in range(len(blocks) - 1):
            if blocks[i][0] / blocks[i][1] < blocks[i + 1][0] / blocks[i + 1][1]:
                s = blocks[i][0] + blocks[i + 1][0]
                d = blocks[i][1] + blocks[i + 1][1]
                c = blocks[i][2] + blocks[i + 1][2]
                blocks[i:i + 2] = [[s, d, c]]
                changed = True
                break
    out = []
    for s, d, c in blocks:
        out += [s / d] * c
    return out


def fit_models(sums: dict[str, list[float]], n: int) -> list[dict]:
    big_n = 8 * n
    dims = [n, 3 * n, 4 * n]
    out, prev = [], None
    for i, m in enumerate(MODELS):
        lam = _pool(sums[m], dims)
        if min(lam) <= 0:
            loglik = float("inf")
        else:
            loglik = -0.5 * (big_n * math.log(2 * math.pi) + sum(d * math.log(v) for d, v in zip(dims, lam)) + big_n)
        df = FIXED_COUNT[m] + 4
        rec = {"model": m, "df": df, "aic": 2 * df - 2 * loglik, "bic": df * math.log(big_n) - 2 * loglik,
               "log_lik": loglik, "test": None, "l_ratio": None, "p_value": None,
               "lambda1": lam[0], "lambda2": lam[1], "lambda3": lam[2], "n_subjects": n}
        if prev is not None:
            lr = 2 * (loglik - prev["log_lik"])
            rec.update(test=f"{i} vs {i + 1}", l_ratio=lr, p_value=chi2_upper(max(lr, 0.0), df - prev["df"]))
        out.append(rec)
        prev = rec
    return out


MODEL_SCHEMA = ("model string, df int, aic double, bic double, log_lik double, test string, l_ratio double, "
                "p_value double, lambda1 double, lambda2 double, lambda3 double, n_subjects long")


def model_table(wide: DataFrame) -> DataFrame:
    """Fits of the four nested models; no rows if no participant has all scores."""
    def fit(rows):
        for pdf in rows:
            for _, row in pdf.iterrows():
                n = int(row["n"])
                yield pd.DataFrame(fit_models(strata_sums(*_means_and_covariance(row), n), n))

    return cell_moments(wide).mapInPandas(fit, MODEL_SCHEMA)


def _terms() -> dict[str, tuple[np.ndarray, int]]:
    """Contrast codes over the cells and the stratum that each term lies in."""
    light = np.tile([LIGHT_CONTRAST["dimvbright"][v] for v in LIGHT_LEVELS.values()], 4)
    drinks = {f"drink{name}": np.repeat(codes, 2) for name, codes in DRINK_CONTRASTS.items()}
    return ({"(Intercept)": (np.ones(8), 0)} | {name: (code, 1) for name, code in drinks.items()} | {"lightsdimvbright": (light, 2)}
            | {f"{name}:lightsdimvbright": (code * light, 2) for name, code in drinks.items()})


def contrasts(wide: DataFrame) -> DataFrame:
    """Contrast estimates of the interaction model with standard errors at the
    maximum-likelihood variances of its strata."""
    def estimate(rows):
        for pdf in rows:
            for _, row in pdf.iterrows():
                n = int(row["n"])
                means, cov = _means_and_covariance(row)
                lam = _pool(strata_sums(means, cov, n)["interaction"], [n, 3 * n, 4 * n])
                out = []
                for term, (code, stratum) in _terms().items():
                    size = float(code @ code)
                    value, error = float(code @ means) / size, math.sqrt(lam[stratum] / (n * size))
                    out.append((term, value, error, value / error if error else None))
                yield pd.DataFrame(out, columns=["term", "estimate", "std_error", "t_value"])

    return cell_moments(wide).mapInPandas(estimate, "term string, estimate double, std_error double, t_value double")


# ---------------------------------------------------------------- jobs on a folder of tables


def _long(spark, base_dir):
    return long_scores(Tables(spark, base_dir).trial_scores)


def trial_scores_long(spark: SparkSession, base_dir: str) -> DataFrame:
    return _long(spark, base_dir)


def trial_cell_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return cell_summary(_long(spark, base_dir))


def repeated_measures_models(spark: SparkSession, base_dir: str) -> DataFrame:
    return model_table(Tables(spark, base_dir).trial_scores).select("model", "df", "aic", "bic", "log_lik", "test", "l_ratio",
                                                       "p_value")


def repeated_measures_contrasts(spark: SparkSession, base_dir: str) -> DataFrame:
    return contrasts(Tables(spark, base_dir).trial_scores)
