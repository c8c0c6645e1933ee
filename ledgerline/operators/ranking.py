"""Ranking: top-k with a deterministic tie-break, and leaderboards.

``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: each task keeps its
own k best rows and only those reach the final merge, so a top-k never moves
more than k rows per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_root


def top_k(df: DataFrame, k: int, order: Sequence[Column], place_col: str = "place") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based place.

    ``order`` must make rows distinct (end it with a key) so places are stable.
    """
    best = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    # At most k rows reach this single-partition window.
    return best.withColumn(place_col, F.row_number().over(w).cast("int"))


def leaderboards(metrics: DataFrame, name_col: str, boards: dict[str, str], k: int = 10) -> DataFrame:
    """One row per board and place: the ``k`` names with the highest non-null value
    of each board's metric, ties by name ascending with a null name last.

    The metrics are computed once for all boards, and each task passes on only
    its own ``k`` best rows per board."""
    entries = F.explode(F.array(*[F.struct(F.lit(board).alias("board"), F.col(metric).cast("double").alias("value"))
                                  for board, metric in boards.items()]))
    rows = metrics.select(name_col, entries.alias("e")).select("e.board", name_col, "e.value").where("value is not null")
    w = Window.partitionBy("board").orderBy(F.col("value").desc(), F.col(name_col).asc_nulls_last())
    return (rows.withColumn("place", F.row_number().over(w)).where(F.col("place") <= k)
            .select("board", "place", name_col, "value"))


def dense_rank_of_pairs(rows: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """Each distinct pair of ``group`` and ``value`` with the dense rank of the value in its group, highest first, null last.

    Pairs are numbered within ranges of their order, and a group that spans several
    ranges carries its count along, so no group has to fit in one task. The ranges
    are checkpointed: computed again, they could be cut elsewhere.
    """
    work_root(rows.sparkSession)
    order = F.col(value).desc_nulls_last()
    pairs = (rows.select(group, value).distinct().repartitionByRange(F.col(group), order)
             .withColumn("_range", F.spark_partition_id()).checkpoint())
    counts = pairs.groupBy(group, "_range").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # Of each range only its first group can have begun before it: one row per range at most.
    carried = counts.select(F.col(group).alias("_group"), F.col("_range").alias("_at"), F.sum("_n").over(earlier).alias("_before")).where("_before > 0")
    place = F.row_number().over(Window.partitionBy(group, "_range").orderBy(order))
    found = pairs.withColumn("_place", place).join(
        F.broadcast(carried), F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_at")), "left")
    return found.select(group, value, (F.col("_place") + F.coalesce("_before", F.lit(0))).cast("int").alias(name))
