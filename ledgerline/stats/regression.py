"""Ordinary least squares from centred co-moments.

Spark reduces the rows to a count, means and population co-moments of every
pair of model columns in one aggregate (numerically stable, partial-aggregated
per task). The small normal-equation solve runs on an executor in
``applyInPandas`` over that one reduced row per segment.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import Tables
from .distributions import f_upper, t_two_sided

RESULT_SCHEMA = ("segment string, term string, estimate double, std_error double, t_value double, "
                 "p_value double, n long, r_squared double, adj_r_squared double, residual_se double, "
                 "f_statistic double, df1 int, df2 long, f_p_value double")


def moments(df: DataFrame, y: str, xs: dict[str, Column], segment: Column | None = None) -> DataFrame:
    """One row per segment: n, means and co-moments over complete rows."""
    cols = {"y": F.col(y).cast("double"), **{f"x{i}": c.cast("double") for i, c in enumerate(xs.values())}}
    complete = df.select((segment if segment is not None else F.lit("all")).alias("segment"),
                         *[c.alias(k) for k, c in cols.items()]).dropna()
    names = list(cols)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(k).alias(f"m_{k}") for k in names]
    aggs += [F.covar_pop(a, b).alias(f"c_{a}_{b}") for a, b in itertools.combinations_with_replacement(names, 2)]
    return complete.groupBy("segment").agg(*aggs)


def _solver(terms: Sequence[str]):
    k = len(terms)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        row = pdf.iloc[0]
        n = int(row["n"])
        names = ["y"] + [f"x{i}" for i in range(k)]

        def c(a, b):
            key = f"c_{a}_{b}" if f"c_{a}_{b}" in row else f"c_{b}_{a}"
            return float(row[key])

        sxx = np.array([[c(f"x{i}", f"x{j}") for j in range(k)] for i in range(k)]) * n
        sxy = np.array([c(f"x{i}", "y") for i in range(k)]) * n
        syy = c("y", "y") * n
        means = np.array([float(row[f"m_x{i}"]) for i in range(k)])
        out = []
        df2 = n - k - 1
        try:
            inv = np.linalg.inv(sxx)
        except np.linalg.LinAlgError:
            inv = None
        if inv is None or df2 <= 0:
            beta = np.full(k, np.nan)
            rss = np.nan
        else:
            beta = inv @ sxy
            rss = max(syy - float(beta @ sxy), 0.0)
        s2 = rss / df2 if df2 > 0 else np.nan
        intercept = float(row["m_y"]) - float(beta @ means)
        var_b = np.diag(inv) * s2 if inv is not None else np.full(k, np.nan)
        var_i = s2 * (1.0 / n + float(means @ inv @ means)) if inv is not None else np.nan
        r2 = 1 - rss / syy if syy > 0 else np.nan
        adj = 1 - (1 - r2) * (n - 1) / df2 if df2 > 0 else np.nan
        fstat = ((syy - rss) / k) / s2 if s2 and s2 > 0 else np.nan
        fp = f_upper(fstat, k, df2) if not math.isnan(fstat) else None
        ests = [("(Intercept)", intercept, var_i)] + [(t, beta[i], var_b[i]) for i, t in enumerate(terms)]
        for term, est, var in ests:
            se = math.sqrt(var) if var is not None and not math.isnan(var) and var >= 0 else np.nan
            tv = est / se if se and not math.isnan(se) and se > 0 else np.nan
            p = t_two_sided(tv, df2) if not math.isnan(tv) else None
            out.append({"segment": row["segment"], "term": term, "estimate": float(est), "std_error": se,
                        "t_value": tv, "p_value": p, "n": n, "r_squared": r2, "adj_r_squared": adj,
                        "residual_se": math.sqrt(s2) if not math.isnan(s2) else np.nan,
                        "f_statistic": fstat, "df1": k, "df2": df2, "f_p_value": fp})
        return pd.DataFrame(out)

    return solve


def ols(df: DataFrame, y: str, xs: dict[str, Column], segment: Column | None = None) -> DataFrame:
    """Coefficients and fit measures of y on an intercept and ``xs`` per segment."""
    m = moments(df, y, xs, segment)
    return m.groupBy("segment").applyInPandas(_solver(list(xs)), RESULT_SCHEMA)


def interaction_terms() -> dict[str, Column]:
    """credits, pi_sum and their product."""
    return {"credits": F.col("credits"), "pi_sum": F.col("pi_sum"),
            "credits:pi_sum": F.col("credits") * F.col("pi_sum")}


def _interaction(spark, base_dir):
    return ols(Tables(spark, base_dir).survey_responses, "phq9_sum", interaction_terms())


def interaction_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    return _interaction(spark, base_dir).select("term", "estimate", "std_error", "t_value", "p_value")


def interaction_regression_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    return (_interaction(spark, base_dir).where(F.col("term") == "(Intercept)")
            .select("n", "r_squared", "adj_r_squared", "residual_se", "f_statistic", "df1", "df2", "f_p_value"))
