"""Removing passages that repeat across documents, line by line."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerline.llm.batches import text_slices
from ledgerline.llm.repeated_runs import covered, repeated_runs, shortest_runs

#: Words that a repeated run has at least. Shorter ones, such as common sentences, are normal prose.
PASSAGE_WORDS = 50


def numbered_lines(docs: DataFrame, least: int) -> DataFrame:
    """Lines of all texts that have ``least`` words, as ``repeated_runs`` takes them. Blank lines do not count."""
    def split(batches):
        for part in text_slices(batches, "text"):
            out = {"doc": [], "at": [], "key": [], "ahead": [], "back": []}
            for doc, text in zip(part.column("doc").to_pylist(), part.column("text").to_pylist()):
                lines = [x for x in map(str.strip, text.split("\n")) if x]
                words = np.fromiter((len(x.split()) for x in lines), np.int64, len(lines))
                if words.sum() >= least:
                    ahead, back = shortest_runs(words, least)
                    out["doc"] += [doc] * len(lines)
                    out["at"] += range(len(lines))
                    out["key"] += [hashlib.blake2b(x.encode("utf-8", "surrogatepass"), digest_size=16).digest() for x in lines]
                    out["ahead"] += ahead.tolist()
                    out["back"] += back.tolist()
            yield pa.RecordBatch.from_arrays(
                [pa.array(out["doc"], pa.int64()), pa.array(out["at"], pa.int32()), pa.array(out["key"], pa.binary()),
                 pa.array(out["ahead"], pa.int32()), pa.array(out["back"], pa.int32())], list(out))

    return docs.select("doc", "text").mapInArrow(split, "doc long, at int, key binary, ahead int, back int")


@F.pandas_udf(StringType())
def _without_lines(texts: pd.Series, removed: pd.Series) -> pd.Series:
    def rebuild(text, gone):
        if gone is None:
            return text
        gone, kept, at = set(gone), [], 0
        for line in text.split("\n"):
            if not line.strip():
                kept.append(line)
            else:
                if at not in gone:
                    kept.append(line)
                at += 1
        return "\n".join(kept)

    return pd.Series([rebuild(t, g) for t, g in zip(texts, removed)], dtype=object)


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = PASSAGE_WORDS) -> DataFrame:
    """Delete later copies of runs of lines that hold ``least`` words or more.

    Returns one row per row of ``docs``: the id, ``text`` and ``removed``, the number
    of lines deleted. The first occurrence, by id and place, stays.

    * Lines are equal when they agree without white space at their ends; blank lines neither count nor go.
    * Where a run repeats at once and overlaps itself, the lines of the later occurrence go.
    * Rows that repeat an id and text count as one document. A row without an id keeps its text; null texts stay null.
    * Other columns, whatever their names, are ignored. An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    runs = repeated_runs(numbered_lines(rows.where("doc is not null and text is not null"), least))
    gone = covered(runs.where("first.doc <> doc or first.start <> start"))
    return rows.join(gone, "doc", "left").select(
        F.col("doc").alias(id_col), _without_lines("text", "lines").alias("text"),
        F.when(F.col("lines").isNull(), 0).otherwise(F.size("lines")).alias("removed"))


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Corpus documents without passages that an earlier document, or an earlier place, already has."""
    return without_repeated_lines(spark.read.parquet(f"{base_dir}/documents.parquet"))
