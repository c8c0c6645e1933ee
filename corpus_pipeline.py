"""From raw documents to token ids for training, in five stages.

Each stage gets what the one before it kept and returns the columns of the
documents; the last adds token ids. ``run`` writes every stage's result to the
shared work folder and reads it back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import exact_duplicates, language, mixing, near_duplicates, pieces
from ledgerline.session import new_work_dir


def _without(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Drop the documents whose id is never kept; rows without an id stay."""
    dropped = decisions.groupBy("doc_id").agg(F.max("kept").alias("kept")).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language, those that are null or have no letter.

    Languages are learned from the labels that the documents carry. Without any
    label no language is known, and documents with text stay.
    """
    vectors = language.train(docs)
    if not vectors:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language.compared(vectors)(F.col("text"))["lang_pred"] != language.UNKNOWN)


def one_of_each_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts, and one of rows that repeat id and text.

    Rows without an id stay.
    """
    kept = _without(docs, exact_duplicates.exact_duplicates(docs))
    return kept.where("doc_id is not null").dropDuplicates(["doc_id", "text"]).union(kept.where("doc_id is null"))


def one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates; documents without words or id stay."""
    return _without(docs, near_duplicates.near_duplicates(docs))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources, in the order of their names, weigh 5, 2, 1 in turn.

    A document that the mix takes twice stands in two rows. Rows without an id are taken once.
    """
    copies = (mixing.mix_sources(docs, mixing.weights_by_name(docs)).where("doc_id is not null")
              .groupBy("doc_id").agg(F.max("copies").cast("int").alias("_copies")))
    rows = docs.join(copies, "doc_id", "left").withColumn("_copies", F.coalesce("_copies", F.lit(1)))
    return rows.where("_copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each text and their number."""
    return pieces.encode_texts(docs, pieces.load_vocabulary(pieces.model_path()))


STAGES = [
    ("language", known_language),
    ("exact duplicates", one_of_each_text),
    ("near duplicates", one_of_each_class),
    ("mix", mixed),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a corpus and return the tokenised mix."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
