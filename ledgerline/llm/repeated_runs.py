"""Runs of lines that occur more than once, by prefix doubling over all documents.

Each line is named by the first place where its text occurs, then each pair of
neighbouring runs of 1, 2, 4, ... lines by the first place of the pair. Places with
one name form the interval of the suffix array whose suffixes share that prefix,
so a run of any length is recognised by the names of the two blocks that cover it.
Only places that still repeat take part in the next round.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import work_root


def shortest_runs(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Lines of the shortest run of ``least`` words that starts, and that ends, at each line; 0 if there is none.

    A longer run is covered by these, whatever its length.
    """
    total = np.concatenate([[0], np.cumsum(words)])
    at = np.arange(len(words))
    stop = np.searchsorted(total, total[:-1] + least)
    start = np.searchsorted(total, total[1:] - least, side="right") - 1
    return np.where(stop <= len(words), stop - at, 0), np.where(start >= 0, at + 1 - start, 0)


def repeated_runs(lines: DataFrame) -> DataFrame:
    """Runs that occur at two places or more.

    ``lines`` has ``doc``, ``at`` (0, 1, ...), ``key`` (what makes lines equal) and
    ``ahead`` and ``back``, the lengths that ``shortest_runs`` gives. Returns ``doc``,
    ``start``, ``length``, ``first`` (document and line of the first occurrence) and
    ``elsewhere`` (another document has the run too).
    """
    work_root(lines.sparkSession)
    lines = lines.checkpoint()
    place = F.struct("doc", "at")
    names = lines.groupBy("key").agg(F.min(place).alias("name"), F.count("*").alias("n")).where("n > 1")
    ranks = lines.join(names, "key").select("doc", "at", "name", "ahead", "back").distinct().checkpoint()
    runs = (ranks.select("doc", F.col("at").alias("start"), F.col("ahead").alias("length"))
            .union(ranks.select("doc", F.col("at") - F.col("back") + 1, "back")).where("length > 0").distinct().checkpoint())
    ranks = ranks.select("doc", "at", "name")
    longest = runs.agg(F.max("length")).first()[0] or 0
    found, span = [], 1
    while span <= longest or not found:
        named = (runs.where(F.col("length").between(span, 2 * span - 1))
                 .join(ranks.select("doc", F.col("at").alias("start"), F.col("name").alias("left")), ["doc", "start"])
                 .withColumn("last", F.col("start") + F.col("length") - span)
                 .join(ranks.select("doc", F.col("at").alias("last"), F.col("name").alias("right")), ["doc", "last"]))
        same = (named.groupBy("length", "left", "right")
                .agg(F.min(F.struct("doc", "start")).alias("first"), (F.min("doc") < F.max("doc")).alias("elsewhere"),
                     F.count("*").alias("n")).where("n > 1").drop("n"))
        found.append(named.join(same, ["length", "left", "right"]).select("doc", "start", "length", "first", "elsewhere").checkpoint())
        if 2 * span <= longest:
            after = Window.partitionBy("doc").orderBy("at").rangeBetween(span, span)
            pairs = ranks.withColumn("next", F.max("name").over(after)).where("next is not null")
            longer = pairs.groupBy("name", "next").agg(F.min(place).alias("longer"), F.count("*").alias("n")).where("n > 1")
            ranks = pairs.join(longer, ["name", "next"]).select("doc", "at", F.col("longer").alias("name")).checkpoint()
        span *= 2
    return reduce(DataFrame.union, found)


def covered(runs: DataFrame) -> DataFrame:
    """``doc`` and ``lines``, the set of lines that any of the runs covers."""
    stop = F.col("start") + F.col("length") - 1
    return (runs.select("doc", F.explode(F.sequence("start", stop)).alias("at")).groupBy("doc")
            .agg(F.collect_set("at").alias("lines")))
