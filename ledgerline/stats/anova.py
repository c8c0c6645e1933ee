"""Scale scores and one-way analysis of variance by group.

Sums of squares come from a two-level aggregate: per (segment, group) counts,
means and within-group sums of squares, then a combine per segment. Only the
final F tail area is computed in Python, on the reduced rows.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ..sources.tables import Tables
from .distributions import f_upper

# Factor item sets of each questionnaire form, from its exploratory solution.
FACTOR_ITEMS = {
    "A": {
        "F1": ["s1", "s2", "s3", "s5", "s7", "s10", "s11", "n4"],
        "F2": ["s4", "s6", "s9"],
        "F3": ["s2", "s3", "s7", "n1", "n3", "n9", "n10"],
        "F4": ["p1", "p2", "p3"],
        "F5": ["p6", "p7", "s13"],
        "F6": ["p4", "p5"],
        "F7": ["s8", "n8"],
        "F8": ["n6", "n10"],
    },
    "B": {
        "F1": ["p4", "p5", "s4", "s7", "s8", "s13", "s14", "n1", "n2", "n3", "n5", "n6", "n7", "n8", "n9", "n10"],
        "F2": ["p6", "s1", "s2", "s3", "s5", "s7", "s8", "s10", "s11", "s12", "s14", "n4"],
        "F3": ["p1", "p2", "p3"],
        "F4": ["s4", "s6", "s9", "s10", "n2"],
        "F5": ["p5", "p6", "s14", "n7"],
    },
}


def scale_scores(df: DataFrame, factors: dict[str, dict[str, list[str]]] = FACTOR_ITEMS) -> DataFrame:
    """One row per respondent and factor of its form: mean of the factor's items,
    null when any item is missing."""
    def scores(items_by_factor):
        out = []
        for factor, items in items_by_factor.items():
            total = None
            for it in items:
                total = F.col(it).cast("double") if total is None else total + F.col(it).cast("double")
            out.append(F.struct(F.lit(factor).alias("factor"), (total / F.lit(float(len(items)))).alias("score")))
        return F.array(*out)

    expr = None
    for form, items_by_factor in factors.items():
        expr = (F.when(F.col("form") == form, scores(items_by_factor)) if expr is None
                else expr.when(F.col("form") == form, scores(items_by_factor)))
    return (df.select("respondent_id", "form", "status_group", F.explode(expr).alias("s"))
            .select("respondent_id", "form", "status_group", "s.factor", "s.score"))


@F.pandas_udf(DoubleType())
def _f_tail(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    return pd.Series([f_upper(a, b, c) if pd.notna(a) else None for a, b, c in zip(f, d1, d2)], dtype="float64")


def one_way(scores: DataFrame, keys: list[str], group: str, value: str) -> DataFrame:
    """One-way ANOVA of ``value`` by ``group`` per ``keys``."""
    x = scores.where(F.col(value).isNotNull() & F.col(group).isNotNull())
    g = x.groupBy(*keys, group).agg(F.count(F.lit(1)).alias("n_g"), F.avg(value).alias("mean_g"),
                                    (F.var_pop(value) * F.count(F.lit(1))).alias("ss_g"))
    w = Window.partitionBy(*keys)
    g = g.withColumn("grand", F.sum(F.col("n_g") * F.col("mean_g")).over(w) / F.sum("n_g").over(w))
    out = g.groupBy(*keys).agg(
        F.sum(F.when(F.col(group) == 1, F.col("n_g"))).alias("n1"),
        F.sum(F.when(F.col(group) == 2, F.col("n_g"))).alias("n2"),
        F.max(F.when(F.col(group) == 1, F.col("mean_g"))).alias("mean1"),
        F.max(F.when(F.col(group) == 2, F.col("mean_g"))).alias("mean2"),
        F.sum(F.col("n_g") * (F.col("mean_g") - F.col("grand")) ** 2).alias("ss_between"),
        F.sum("ss_g").alias("ss_within"), F.count(F.lit(1)).alias("groups"), F.sum("n_g").alias("rows"))
    out = (out.withColumn("df_between", (F.col("groups") - 1).cast("int"))
           .withColumn("df_within", (F.col("rows") - F.col("groups")).cast("long")))
    fval = F.try_divide(F.try_divide(F.col("ss_between"), F.col("df_between")),
                        F.try_divide(F.col("ss_within"), F.col("df_within")))
    out = out.withColumn("f_value", fval)
    return out.select(
        *keys, F.coalesce("n1", F.lit(0)).cast("long").alias("n1"), F.coalesce("n2", F.lit(0)).cast("long").alias("n2"),
        "mean1", "mean2", (F.col("mean2") - F.col("mean1")).alias("estimate"), "ss_between", "ss_within",
        "df_between", "df_within", "f_value",
        _f_tail(F.col("f_value"), F.col("df_between").cast("double"), F.col("df_within").cast("double")).alias("p_value"),
        F.try_divide(F.col("ss_between"), F.col("ss_between") + F.col("ss_within")).alias("eta_sq"))


def scale_scores_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return scale_scores(Tables(spark, base_dir).survey_responses)


def scale_score_anova(spark: SparkSession, base_dir: str) -> DataFrame:
    return one_way(scale_scores(Tables(spark, base_dir).survey_responses), ["form", "factor"], "status_group", "score")
