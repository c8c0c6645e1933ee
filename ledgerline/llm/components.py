"""Connected components of a link table, with every step a join or an aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import work_root


def connected(links: DataFrame) -> DataFrame:
    """Label each node of ``links`` (``a``, ``b``) with the smallest node it is linked to, directly or not.

    Returns ``node`` and ``component``. Each round gives a node the smallest label
    among its neighbours and then the label of that label, so long chains shrink
    in a logarithmic number of rounds. Smallest labels are combined inside each
    task first, so a node with very many links costs no more than others.
    """
    work_root(links.sparkSession)
    ends = links.where("a <> b").select(F.explode(F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")),
        F.struct("a", F.col("a").alias("b")), F.struct(F.col("b").alias("a"), F.col("b").alias("b")))).alias("e"))
    both = ends.select("e.*").distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    while True:
        own = F.max(F.when(F.col("a") == F.col("b"), F.col("component")))
        step = (both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
                .agg(F.min("component").alias("next"), own.alias("before")))
        further = labels.select(F.col("node").alias("next"), F.col("component").alias("further"))
        moved = step.join(further, "next").select(
            "node", F.least("next", "further").alias("component"), "before").checkpoint()
        labels = moved.select("node", "component")
        if moved.where("component <> before").isEmpty():
            return labels
