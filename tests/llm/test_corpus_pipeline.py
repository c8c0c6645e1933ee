"""The stages on odd rows, each on its own, and all of them in turn."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars", "kept", "score"]


@pytest.fixture(scope="module")
def docs(spark):
    # Made-up documents: nulls in every column, empty and repeated rows, and columns that operators name themselves.
    long = " ".join(f"word{i}" for i in range(5000))
    rows = [(1, "the cat and the dog", "en", "a"), (1, "the cat and the dog", "en", "a"), (2, "the cat and  the dog", "en", "b"),
            (3, None, "en", "a"), (4, "", None, None), (5, long, None, None), (6, long + " end", "en", "a"), (None, "no id here", None, "b"),
            (7, "der hund und die katze", "de", None), (8, "123", "de", "b")]
    return spark.createDataFrame([(*r, None, None, 1.0) for r in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, kept string, score double")


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_odd_rows(spark, docs, name, stage):
    got = stage(spark, docs, "")
    assert got.columns[:7] == COLUMNS and got.count() > 0
    assert stage(spark, docs.limit(0), "").count() == 0


def test_stages_decide(spark, docs):
    stages = dict(corpus_pipeline.STAGES)

    def ids(df):
        return sorted((r.doc_id for r in df.collect()), key=lambda i: i or 0)

    assert ids(stages["language"](spark, docs, "")) == [None, 1, 1, 2, 5, 6, 7]
    assert ids(stages["exact duplicates"](spark, docs, "")) == [None, 2, 3, 5, 6, 7, 8]
    assert ids(stages["near duplicates"](spark, docs, "")) == [None, 1, 1, 3, 4, 5, 7, 8]


def test_pipeline_runs(spark, sf001):
    got = corpus_pipeline.run(spark, sf001)
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "token_ids", "n_tokens"]
    assert got.where(F.size("token_ids") != F.col("n_tokens")).count() == 0 and got.count() > 50
