"""Exact duplicates by radix partitioning on the bytes of the text.

All texts are split by their first bytes, the groups of several texts by their
next bytes, and so on until a group holds one text or its texts have ended.
Blocks grow with depth, so few rounds reach the end of the longest text, and only
texts that still look alike travel on. Texts in one ended group agree in every
byte; no digest decides.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.hot_keys import join_groups
from ledgerline.session import work_root

#: White space that equality ignores.
SPACE = r"[\x20\x09-\x0D]+"
FIRST_BLOCK, GROWTH = 64, 16


def normalised(text: Column) -> Column:
    """The text without white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, "")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The document that stands for each group of equal texts.

    Returns one row per row of ``docs``: the id, ``keep_id`` (of equal texts the one
    with the most code points before normalisation, then the smallest id),
    ``group_size``, ``kept`` and ``text_sha256``, the digest of the text that was compared.

    * Texts are equal when they agree after white space is deleted; null, empty and blank texts are equal.
    * Rows that repeat an id and text are counted each and share one decision. An id on different texts
      stands in the group of each; the digest tells such rows apart.
    * A row without an id is its own group and is kept, with a null ``keep_id``.
    * Other columns, whatever their names, are ignored. An empty table gives an empty result.
    """
    work_root(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.length(F.coalesce(text_col, F.lit(""))).alias("size"),
                        F.encode(normalised(F.col(text_col)), "UTF-8").alias("rest")).withColumn("text_sha256", F.sha2("rest", 256))
    row = ["id", "text_sha256"]
    # Beginnings are short: whole texts travel only where another text begins alike.
    rows = texts.select(*row, "size", *_split(FIRST_BLOCK)).checkpoint()
    same = _alike(rows, ["head", "over"]).checkpoint()
    ended, block = [same.where("over")], FIRST_BLOCK
    left = (texts.join(same.where("not over").select(*row, "group").distinct(), row)
            .withColumn("rest", F.expr(f"substring(rest, {block + 1})")).checkpoint())
    while not left.isEmpty():
        block *= GROWTH
        same = (_alike(left.select("*", *_split(block)), ["group", "head", "over"])
                .withColumn("rest", F.when(~F.col("over"), F.expr(f"substring(rest, {block + 1})"))).checkpoint())
        ended.append(same.where("over"))
        left = same.where("not over").drop("over")
    # A label can recur at another depth, where a shorter text with the same beginning has ended.
    copies = reduce(DataFrame.union, [e.select(*row, "size", "group", F.lit(i).alias("depth")) for i, e in enumerate(ended)])
    best = F.min(F.struct((-F.col("size")).alias("size"), "id"))["id"].alias("keep_id")
    named = (join_groups(copies, ["depth", "group"], row, [best, F.count("*").alias("group_size")])
             .select(*row, "keep_id", "group_size").distinct())
    return rows.select(row).join(named, row, "left").select(
        F.col("id").alias(id_col), F.coalesce("keep_id", "id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep_id") == F.col("id"), F.lit(True)).alias("kept"), "text_sha256")


def _split(block: int) -> list[Column]:
    """The next bytes of a text and whether it ends with them."""
    return [F.substring("rest", 1, block).alias("head"), (F.length("rest") <= block).alias("over")]


def _alike(split: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose next bytes another row of their group has too, with ``group`` named after one of them."""
    found = join_groups(split.where("id is not null"), keys, ["id", "text_sha256"],
                        [F.min(F.struct("id", "text_sha256")).alias("next"), F.count("*").alias("n")], "n > 1")
    return found.drop("group", "head", "n").withColumnRenamed("next", "group")


def exact_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The document that stands for each group of equal texts, with the SHA-256 of the text that was compared."""
    return exact_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"))
