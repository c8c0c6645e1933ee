"""Item covariances and scale reliability of the questionnaire forms.

Pairwise-complete co-moments of every item pair are reduced inside each task
to one row per pair (matrix products over the task's rows), and the shuffle only
sums those partial rows, so raw rows are read once and never shuffled.
Reliability measures are sums over the resulting pair table.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import Tables

# Item order of each form.
FORM_ITEMS = {
    "A": [f"p{i}" for i in range(1, 8)] + [f"s{i}" for i in range(1, 14)] + [f"n{i}" for i in range(1, 11)],
    "B": [f"p{i}" for i in range(1, 7)] + [f"s{i}" for i in range(1, 15)] + [f"n{i}" for i in range(1, 11)],
}
SCALES = ("p", "s", "n")


def _all_items() -> list[str]:
    seen = []
    for items in FORM_ITEMS.values():
        for it in items:
            if it not in seen:
                seen.append(it)
    return seen


MOMENT_SCHEMA = ("form string, grp string, a string, b string, n double, sa double, sb double, saa double, "
                 "sbb double, sab double")


def comoments(df: DataFrame, items: list[str], group: str | None = None) -> DataFrame:
    """Pairwise-complete sufficient statistics of every item pair per form (and
    optional group): n, sums, sums of squares and cross-products over rows where
    both items are present.

    Each task reduces its rows with matrix products to one row per item pair;
    the shuffle then only sums those partial rows. Raw rows never leave their task.
    """
    k = len(items)
    iu, ju = np.triu_indices(k)

    def reduce(batches):
        acc = {}
        for pdf in batches:
            keys = ["form"] + ([group] if group else [])
            for key, g in pdf.groupby(keys, dropna=False):
                key = key if isinstance(key, tuple) else (key,)
                x = g[items].to_numpy(dtype="float64", na_value=np.nan)
                present = ~np.isnan(x)
                m = present.astype("float64")
                x0 = np.where(present, x, 0.0)
                stats = (m.T @ m, x0.T @ m, (x0 * x0).T @ m, x0.T @ x0)
                if key in acc:
                    acc[key] = tuple(a + b for a, b in zip(acc[key], stats))
                else:
                    acc[key] = stats
        for key, (n, sx, sxx, sxy) in acc.items():
            grp = None if not group or pd.isna(key[1]) else str(key[1])
            yield pd.DataFrame({
                "form": key[0], "grp": grp, "a": [items[i] for i in iu], "b": [items[j] for j in ju],
                "n": n[iu, ju], "sa": sx[iu, ju], "sb": sx[ju, iu], "saa": sxx[iu, ju], "sbb": sxx[ju, iu],
                "sab": sxy[iu, ju]})

    cols = ["form"] + ([group] if group else []) + items
    partial = df.select(*[F.col(c).cast("double") if c in items else F.col(c) for c in cols]).mapInPandas(
        reduce, MOMENT_SCHEMA)
    return partial.groupBy("form", "grp", "a", "b").agg(
        *[F.sum(c).alias(c) for c in ("n", "sa", "sb", "saa", "sbb", "sab")])


def _cov(n, sa, sb, sab, divisor):
    return (sab - sa * sb / n) / divisor


def correlation(n, sa, sb, saa, sbb, sab):
    """Correlation from the sums of two items; null below two rows or where an item does not vary.

    Answers are whole numbers, so their sums are exact and only the division
    rounds. What that leaves of a constant item is a few units in the last place
    of its sum of squares, at any number of rows.
    """
    va, vb = saa - sa * sa / n, sbb - sb * sb / n
    return F.when((n >= 2) & (va > 1e-15 * saa) & (vb > 1e-15 * sbb), (sab - sa * sb / n) / F.sqrt(va * vb))


def pairwise(df: DataFrame, forms: dict[str, list[str]] = FORM_ITEMS, diagonal: bool = False) -> DataFrame:
    """Per form, one row per item pair (item_a before item_b in form order):
    n both present, sample covariance and correlation. With ``diagonal``,
    item_a == item_b rows hold each item's variance over its own values."""
    m = comoments(df, _all_items())
    n, sa, sb, saa, sbb, sab = (F.col(c) for c in ("n", "sa", "sb", "saa", "sbb", "sab"))
    cov = F.when(n >= 2, _cov(n, sa, sb, sab, n - 1))
    corr = correlation(n, sa, sb, saa, sbb, sab)
    long = m.select("form", "a", "b", n.cast("long").alias("n"), cov.alias("covariance"), corr.alias("correlation"))
    # Keep each form's own items and orient pairs in form order.
    order = F.create_map(*itertools.chain.from_iterable(
        (F.lit(f"{form}:{it}"), F.lit(k)) for form, its in forms.items() for k, it in enumerate(its)))
    pa = order[F.concat(F.col("form"), F.lit(":"), F.col("a"))]
    pb = order[F.concat(F.col("form"), F.lit(":"), F.col("b"))]
    long = long.where(pa.isNotNull() & pb.isNotNull())
    swap = pa > pb
    out = long.select(
        "form", F.when(swap, F.col("b")).otherwise(F.col("a")).alias("item_a"),
        F.when(swap, F.col("a")).otherwise(F.col("b")).alias("item_b"),
        F.least(pa, pb).alias("pos_a"), F.greatest(pa, pb).alias("pos_b"), "n", "covariance", "correlation")
    if not diagonal:
        out = out.where(F.col("item_a") != F.col("item_b"))
    return out


def item_correlations(df: DataFrame) -> DataFrame:
    return pairwise(df).select("form", "item_a", "item_b", "n", "covariance", "correlation")


def listwise_covariance(df: DataFrame, forms: dict[str, list[str]] = FORM_ITEMS, group: str | None = None) -> DataFrame:
    """Covariances over respondents who answered every item of their form
    (per ``group`` value too, when given)."""
    parts = None
    for form, items in forms.items():
        sub = df.where(F.col("form") == form).dropna(subset=items)
        if group:
            sub = sub.where(F.col(group).isNotNull())
        m = comoments(sub, items, group)
        pos = F.create_map(*itertools.chain.from_iterable((F.lit(it), F.lit(k)) for k, it in enumerate(items)))
        n, sa, sb, sab = (F.col(c) for c in ("n", "sa", "sb", "sab"))
        part = m.select(
            "form", F.col("grp").alias("group"), F.col("a").alias("item_a"), F.col("b").alias("item_b"),
            pos[F.col("a")].alias("pos_a"), pos[F.col("b")].alias("pos_b"), n.cast("long").alias("n_complete"),
            _cov(n, sa, sb, sab, n).alias("cov_ml"), F.when(n >= 2, _cov(n, sa, sb, sab, n - 1)).alias("cov"))
        parts = part if parts is None else parts.unionByName(part)
    return parts


def _scale_pairs(pairs: DataFrame) -> DataFrame:
    """Pairs (diagonal included) of items within the same scale."""
    sa, sb = F.substring("item_a", 1, 1), F.substring("item_b", 1, 1)
    return pairs.where(sa == sb).withColumn("scale", sa)


def _alpha(k, trace, total, rbar):
    raw = (k / (k - 1)) * (1 - trace / total)
    std = (k * rbar) / (1 + (k - 1) * rbar)
    return raw, std


def reliability(df: DataFrame) -> DataFrame:
    p = _scale_pairs(pairwise(df, diagonal=True))
    diag = F.col("item_a") == F.col("item_b")
    g = p.groupBy("form", "scale").agg(
        F.sum(F.when(diag, 1)).alias("k"), F.sum(F.when(diag, F.col("covariance"))).alias("trace"),
        F.sum(F.when(diag, F.col("covariance")).otherwise(2 * F.col("covariance"))).alias("total"),
        F.avg(F.when(~diag, F.col("correlation"))).alias("average_r"))
    raw, std = _alpha(F.col("k"), F.col("trace"), F.col("total"), F.col("average_r"))
    return g.select("form", "scale", F.col("k").cast("int").alias("n_items"), raw.alias("raw_alpha"),
                    std.alias("std_alpha"), "average_r")


def item_drop(df: DataFrame) -> DataFrame:
    """Alpha without each item, and each item's correlation with the rest of its scale."""
    p = _scale_pairs(pairwise(df, diagonal=True))
    diag = F.col("item_a") == F.col("item_b")
    scale = p.groupBy("form", "scale").agg(
        F.sum(F.when(diag, 1)).alias("k"), F.sum(F.when(diag, F.col("covariance"))).alias("trace"),
        F.sum(F.when(diag, F.col("covariance")).otherwise(2 * F.col("covariance"))).alias("total"),
        F.sum(F.when(~diag, F.col("correlation"))).alias("sum_r"), F.sum(F.when(~diag, 1)).alias("n_pairs"))
    # Each off-diagonal pair counts toward both of its items.
    per_item = p.select("form", "scale", F.col("item_a").alias("item"), "item_a", "item_b", "covariance",
                        "correlation").unionByName(
        p.where(~diag).select("form", "scale", F.col("item_b").alias("item"), "item_a", "item_b", "covariance",
                              "correlation"))
    own = F.col("item_a") == F.col("item_b")
    it = per_item.groupBy("form", "scale", "item").agg(
        F.sum(F.when(own, F.col("covariance"))).alias("var_i"),
        F.sum(F.when(~own, F.col("covariance"))).alias("cov_rest"),
        F.sum(F.when(~own, F.col("correlation"))).alias("r_rest"))
    j = it.join(scale, ["form", "scale"])
    k = F.col("k") - 1
    trace = F.col("trace") - F.col("var_i")
    total = F.col("total") - F.col("var_i") - 2 * F.col("cov_rest")
    rbar = (F.col("sum_r") - F.col("r_rest")) / (F.col("n_pairs") - (F.col("k") - 1))
    raw, std = _alpha(k, trace, total, rbar)
    r_drop = F.col("cov_rest") / F.sqrt(F.col("var_i") * total)
    n, total_i = F.col("n"), F.col("sa")
    stats = comoments(df, _all_items()).where((F.col("a") == F.col("b")) & (n > 0)).select(
        "form", F.col("a").alias("item"), (total_i / n).alias("item_mean"),
        F.when(n > 1, F.sqrt((F.col("saa") - total_i * total_i / n) / (n - 1))).alias("item_sd"))
    return j.join(stats, ["form", "item"], "left").select(
        "form", "scale", "item", raw.alias("raw_alpha"), std.alias("std_alpha"), r_drop.alias("r_drop"),
        "item_mean", "item_sd")


# ---------------------------------------------------------------- jobs on a folder of tables


def _survey(spark, base_dir):
    return Tables(spark, base_dir).survey_responses


def item_correlations_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return item_correlations(_survey(spark, base_dir))


def item_covariance_listwise(spark: SparkSession, base_dir: str) -> DataFrame:
    return listwise_covariance(_survey(spark, base_dir)).select("form", "item_a", "item_b", "n_complete", "cov_ml",
                                                                "cov")


def scale_reliability(spark: SparkSession, base_dir: str) -> DataFrame:
    return reliability(_survey(spark, base_dir))


def item_drop_reliability(spark: SparkSession, base_dir: str) -> DataFrame:
    return item_drop(_survey(spark, base_dir))
