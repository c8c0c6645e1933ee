"""Descriptive statistics of survey measures: exact and approximate quantiles,
box-plot outliers, and per-group least-squares lines.

Exact order statistics are found without sorting raw rows in one task: values
are first reduced to (variable, value, count) by a partial aggregate, then the
distinct values are range-partitioned and ranked slice by slice with per-slice
offsets, so no variable's values need to fit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.banding import credit_hours_group
from ..sources.tables import Tables

MEASURES = ("credits", "pi_sum", "phq9_sum")


def long_measures(df: DataFrame, measures: Sequence[str], id_col: str = "respondent_id") -> DataFrame:
    """(id, variable, value) rows, nulls kept."""
    return df.unpivot([id_col], [F.col(m).cast("double").alias(m) for m in measures], "variable", "value")


def _rank_table(long: DataFrame) -> DataFrame:
    """Distinct values of each variable with the 1-based rank range [lo, hi] of
    their copies among the sorted non-null values.

    Values are range-partitioned by (variable, value); each partition ranks its
    own slice and adds the count of all earlier partitions of the variable, a
    table of one row per partition. The range-partitioned counts are
    checkpointed so a recomputation cannot move values between partitions.
    """
    from ..session import work_root

    work_root(long.sparkSession)
    counts = long.where(F.col("value").isNotNull()).groupBy("variable", "value").agg(F.count(F.lit(1)).alias("c"))
    ranged = (counts.repartitionByRange("variable", "value").withColumn("part", F.spark_partition_id())
              .checkpoint())
    totals = ranged.groupBy("variable", "part").agg(F.sum("c").alias("pc"))
    before = Window.partitionBy("variable").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("variable", "part", F.coalesce(F.sum("pc").over(before), F.lit(0)).alias("offset"))
    local = Window.partitionBy("variable", "part").orderBy("value").rowsBetween(Window.unboundedPreceding,
                                                                                  Window.currentRow)
    # offsets has one row per (variable, partition): bounded by the partition count.
    ranked = ranged.join(F.broadcast(offsets), ["variable", "part"])
    return (ranked.withColumn("hi", F.col("offset") + F.sum("c").over(local))
            .withColumn("lo", F.col("hi") - F.col("c") + 1))


def values_at(long: DataFrame, positions: DataFrame) -> DataFrame:
    """Values at 1-based ranks: ``positions`` has (variable, label, pos); the
    result adds ``x`` = the pos-th smallest non-null value of the variable."""
    ranks = _rank_table(long)
    # positions holds a handful of rows per variable.
    j = ranks.join(F.broadcast(positions), "variable")
    return (j.where(F.col("pos").between(F.col("lo"), F.col("hi")))
            .select("variable", "label", "pos", F.col("value").alias("x")))


def descriptives(long: DataFrame) -> DataFrame:
    """n, missing, min, type-7 quartiles, mean and max per variable."""
    base = long.groupBy("variable").agg(
        F.count("value").alias("n"), F.count(F.when(F.col("value").isNull(), 1)).alias("missing"),
        F.min("value").alias("min"), F.max("value").alias("max"), F.avg("value").alias("mean"))
    probs = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    wanted = []
    for name, p in probs.items():
        h = (F.col("n") - 1) * F.lit(p) + 1
        lo = F.floor(h)
        wanted.append(F.struct(F.lit(f"{name}_lo").alias("label"), lo.alias("pos")))
        wanted.append(F.struct(F.lit(f"{name}_hi").alias("label"), F.least(lo + 1, F.col("n")).alias("pos")))
    positions = (base.where(F.col("n") > 0).select("variable", F.explode(F.array(*wanted)).alias("w"))
                 .select("variable", "w.label", "w.pos"))
    vals = values_at(long, positions).groupBy("variable").pivot(
        "label", [f"{q}_{s}" for q in probs for s in ("lo", "hi")]).agg(F.first("x"))
    out = base.join(vals, "variable", "left")
    cols = []
    for name, p in probs.items():
        h = (F.col("n") - 1) * F.lit(p) + 1
        frac = h - F.floor(h)
        cols.append((F.col(f"{name}_lo") + frac * (F.col(f"{name}_hi") - F.col(f"{name}_lo"))).alias(name))
    return out.select("variable", "n", "missing", "min", cols[0], cols[1], "mean", cols[2], "max")


def tukey_fences(long: DataFrame, coef: float = 1.5) -> DataFrame:
    """Lower and upper fences from Tukey's hinges per variable."""
    n = long.where(F.col("value").isNotNull()).groupBy("variable").agg(F.count(F.lit(1)).alias("n"))
    k = F.floor((F.col("n") + 3) / 2) / 2
    up = F.col("n") + 1 - k
    positions = n.select("variable", F.explode(F.array(
        F.struct(F.lit("l1").alias("label"), F.floor(k).alias("pos")),
        F.struct(F.lit("l2").alias("label"), F.ceil(k).alias("pos")),
        F.struct(F.lit("u1").alias("label"), F.floor(up).alias("pos")),
        F.struct(F.lit("u2").alias("label"), F.ceil(up).alias("pos")))).alias("w")).select(
        "variable", "w.label", F.col("w.pos").cast("long").alias("pos"))
    v = values_at(long, positions).groupBy("variable").pivot("label", ["l1", "l2", "u1", "u2"]).agg(F.first("x"))
    lower = (F.col("l1") + F.col("l2")) / 2
    upper = (F.col("u1") + F.col("u2")) / 2
    spread = upper - lower
    return v.select("variable", (lower - F.lit(coef) * spread).alias("lower_fence"),
                    (upper + F.lit(coef) * spread).alias("upper_fence"))


def outliers(long: DataFrame, id_col: str = "respondent_id") -> DataFrame:
    fences = tukey_fences(long)
    # One fence row per variable.
    j = long.where(F.col("value").isNotNull()).join(F.broadcast(fences), "variable")
    return j.where((F.col("value") < F.col("lower_fence")) | (F.col("value") > F.col("upper_fence"))).select(
        id_col, "variable", "value")


def approx_quartiles(long: DataFrame, accuracy: int = 10000) -> DataFrame:
    """One-pass quartiles with rank error of at most n / accuracy."""
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return long.groupBy("variable").agg(F.count("value").alias("n"), q.alias("q")).select(
        "variable", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))


def group_lines(df: DataFrame) -> DataFrame:
    """Least-squares line of phq9_sum on pi_sum per credit-hour group."""
    g = df.withColumn("credit_group", credit_hours_group(F.col("credits")))
    y, x = F.col("phq9_sum"), F.col("pi_sum")
    return g.groupBy("credit_group").agg(
        F.regr_count(y, x).alias("n"), F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept"),
        F.var_pop(F.when(y.isNotNull(), x)).alias("_vx")).select(
        "credit_group", "n",
        F.when((F.col("n") >= 2) & (F.col("_vx") > 0), F.col("slope")).alias("slope"),
        F.when((F.col("n") >= 2) & (F.col("_vx") > 0), F.col("intercept")).alias("intercept"))


# ---------------------------------------------------------------- jobs on a folder of tables


def _long(spark, base_dir, measures=MEASURES):
    return long_measures(Tables(spark, base_dir).survey_responses, measures)


def survey_descriptives(spark: SparkSession, base_dir: str) -> DataFrame:
    return descriptives(_long(spark, base_dir))


def survey_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return outliers(_long(spark, base_dir, ("credits", "pi_sum")))


def survey_quartiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_quartiles(_long(spark, base_dir))


def credit_group_regression_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return group_lines(Tables(spark, base_dir).survey_responses)
