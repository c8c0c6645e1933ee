"""Mixing sources to target weights by entropy balancing.

Every document starts with rate 1. Of all rates that give each source its target
number of words, entropy balancing takes those that stay closest to 1 in relative
entropy: exp(lambda * size) with one multiplier per source, held at the largest
allowed rate. The multipliers solve a convex problem by Newton steps. As a rate
depends only on source and size, the steps run on counts per source and size, not
on documents. Rates are then rounded to whole copies, and the counts of a few
sizes are moved by one until the words taken match the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.session import work_root

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
MAX_RATE = 3
#: Documents of one source and size that are ranked together.
RANKED_TOGETHER = 10_000
TOLERANCE = 1e-6


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, max_rate: float = MAX_RATE) -> DataFrame:
    """Add ``target``, each source's share by ``weight`` of all words that ``sources`` hold.

    No target exceeds ``max_rate`` times the source's ``words``; what lies above is
    shared again by weight. Sources reach their limit in the order of words per
    weight, so one pass over the sources in that order finds all limits.
    """
    order = Window.orderBy(F.col("words") / F.col("weight"), "weight", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("words").over(whole) - max_rate * F.coalesce(F.sum("words").over(before), F.lit(0)))
             / F.sum("weight").over(onwards))
    ranked = sources.select("*", level.alias("level"), F.row_number().over(order).alias("place"))
    ranked = ranked.withColumn("open", F.col("level") * F.col("weight") <= max_rate * F.col("words"))
    share = F.min(F.when(F.col("open"), F.struct("place", "level"))).over(whole)["level"]
    return (ranked.withColumn("share", share)
            .withColumn("target", F.least(F.col("words") * float(max_rate), F.coalesce(F.col("share") * F.col("weight"), F.lit(0.0))))
            .drop("level", "place", "open", "share"))


def _multipliers(sizes: DataFrame, targets: DataFrame, max_rate: float) -> DataFrame:
    """The multiplier of each source, by Newton steps on the logarithm of its words.

    Every source keeps an interval that holds its solution. A step that would leave
    it goes to the middle instead, so the search always ends.
    """
    top = F.log(F.lit(float(max_rate)))
    ratio = F.log(F.col("target") / F.col("words"))
    full = F.col("target") >= F.col("words") * max_rate
    state = targets.where("words > 0 and target > 0").select(
        "source", "target", F.when(full, top).otherwise(F.least(ratio, F.lit(0.0))).alias("low"),
        F.when(ratio > 0, top).otherwise(0.0).alias("high"),
        F.when(full, top).otherwise(ratio * F.col("documents") / F.col("words")).alias("multiplier"),
        full.alias("done")).checkpoint()
    exponent = F.col("multiplier") * F.col("size")
    words = F.col("n") * F.col("size") * F.exp(F.least(exponent, top))
    slope = F.when(exponent < top, words * F.col("size")).otherwise(0.0)
    while not state.where("not done").isEmpty():
        gap = F.log(F.col("got") / F.col("target"))
        low = F.when(gap < 0, F.col("multiplier")).otherwise(F.col("low"))
        high = F.when(gap > 0, F.col("multiplier")).otherwise(F.col("high"))
        newton = F.col("multiplier") - gap * F.col("got") / F.nullif(F.col("slope"), F.lit(0.0))
        step = F.when((newton > low) & (newton < high), newton).otherwise((low + high) / 2)
        done = (F.abs(gap) <= TOLERANCE) | (high - low <= 1e-15)
        sums = (sizes.alias("z").join(state.where("not done").alias("s"), F.expr("z.source <=> s.source"))
                .groupBy("s.source", "target", "low", "high", "multiplier")
                .agg(F.sum(words).alias("got"), F.sum(slope).alias("slope")))
        state = state.where("done").union(sums.select(
            "source", "target", low.alias("low"), high.alias("high"),
            F.when(done, F.col("multiplier")).otherwise(step).alias("multiplier"), done.alias("done"))).checkpoint()
    return state.select("source", "multiplier")


def _whole_copies(sizes: DataFrame, max_rate: int) -> DataFrame:
    """Round ``n * rate`` copies of each source and size to ``copies``, so that the words taken meet the target.

    Running totals are rounded first. Then the largest sizes that fit into what is
    missing or in excess gain or lose a copy, and again for what remains.
    """
    source = Window.partitionBy("source")
    smaller = source.orderBy("size").rowsBetween(Window.unboundedPreceding, 0)
    larger = source.orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, 0)
    rows = sizes.withColumn("total", F.sum(F.col("n") * F.col("rate")).over(smaller))
    rows = rows.withColumn("copies", F.least(
        F.floor(F.col("total") + 0.5) - F.floor(F.col("total") - F.col("n") * F.col("rate") + 0.5),
        F.col("n") * max_rate))
    for _ in range(5):
        rows = rows.withColumn("gap", F.col("target") - F.sum(F.col("copies") * F.col("size")).over(source))
        fits = ((F.col("size") > 0) & (F.col("size") <= F.abs("gap"))
                & F.when(F.col("gap") > 0, F.col("copies") < F.col("n") * max_rate).otherwise(F.col("copies") > 0))
        rows = rows.withColumn("fits", fits).withColumn(
            "filled", F.sum(F.when(F.col("fits"), F.col("size")).otherwise(0)).over(larger))
        rows = rows.withColumn("copies", F.col("copies") + F.when(
            F.col("fits") & (F.col("filled") <= F.abs("gap")), F.signum("gap").cast("long")).otherwise(0))
    return rows.select("source", "size", "n", "copies")


def mix_sources(docs: DataFrame, weights: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", max_rate: int = MAX_RATE) -> DataFrame:
    """How many copies of each document the mix takes.

    ``weights`` has one row per source: ``source``, ``weight``. Returns one row per
    row of ``docs``: the id, ``source``, ``size`` (words), ``source_size``, ``target``
    (words asked of its source), ``copies`` and ``taken`` (copies times size).

    * A null source is a source like any other; a source without a weight is not taken.
    * A text that is null, empty or blank has size 0 and rate 1, where its source is taken.
    * Documents of equal source and size differ by one copy at most; which of them get it is
      drawn by a hash of the id, so that reruns agree. Rows that repeat an id are documents of their own.
    * Other columns, whatever their names, are ignored. An empty table gives an empty result.
    """
    work_root(docs.sparkSession)
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                        word_count(F.col(text_col)).alias("size")).checkpoint()
    sizes = sized.groupBy("source", "size").agg(F.count("*").alias("n")).checkpoint()
    sources = sizes.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("words"),
                                          F.sum(F.when(F.col("size") > 0, F.col("n")).otherwise(0)).alias("documents"))
    weighted = sources.alias("s").join(weights.alias("w"), F.expr("s.source <=> w.source and w.weight > 0")).select(
        "s.source", "words", "documents", F.col("weight").cast("double").alias("weight"))
    targets = source_targets(weighted, max_rate).checkpoint()
    multipliers = _multipliers(sizes, targets, max_rate)
    top = F.log(F.lit(float(max_rate)))
    rated = (sizes.alias("z").join(targets.alias("t"), F.expr("z.source <=> t.source"))
             .join(multipliers.alias("m"), F.expr("z.source <=> m.source"), "left")
             .select("z.source", "size", "n", "target",
                     F.exp(F.least(F.coalesce("multiplier", F.lit(0.0)) * F.col("size"), top)).alias("rate")))
    parts = F.ceil(F.col("n") / RANKED_TOGETHER)
    counts = _whole_copies(rated, max_rate).select(
        "source", "size", F.floor(F.col("copies") / F.col("n")).alias("each"), (F.col("copies") % F.col("n")).alias("more"),
        parts.alias("parts")).checkpoint()

    drawn = F.xxhash64("id")
    part = F.pmod(F.shiftright(drawn, 20), F.coalesce("parts", F.lit(1)))
    rows = (sized.alias("d").join(counts.alias("c"), F.expr("d.source <=> c.source and d.size = c.size"), "left")
            .select("id", "d.source", "d.size", "each", "more", "parts", part.alias("part"), drawn.alias("drawn")))
    place = F.row_number().over(Window.partitionBy("source", "size", "part").orderBy("drawn", "id"))
    extra = F.floor(F.col("more") * (F.col("part") + 1) / F.col("parts")) - F.floor(F.col("more") * F.col("part") / F.col("parts"))
    rows = rows.withColumn("copies", F.coalesce(F.col("each") + (place <= extra).cast("long"), F.lit(0)))
    totals = sources.alias("s").join(targets.alias("t"), F.expr("s.source <=> t.source"), "left").select(
        "s.source", F.col("s.words").alias("source_size"), F.coalesce("target", F.lit(0.0)).alias("target"))
    return rows.alias("d").join(totals.alias("t"), F.expr("d.source <=> t.source")).select(
        F.col("id").alias(id_col), "d.source", "size", "source_size", "target", "copies",
        (F.col("copies") * F.col("size")).alias("taken"))


def weights_by_name(docs: DataFrame, source_col: str = "source", weights: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """Give the sources, in the order of their names with null last, the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return docs.select(F.col(source_col).alias("source")).distinct().select(
        "source", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).alias("weight"))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copies of each corpus document in a mix that weighs its sources 5, 2, 1 in turn."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return mix_sources(docs, weights_by_name(docs)).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source")
