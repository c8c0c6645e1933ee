"""Study data from text files, as one typed table with a row per measured value."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..sources.delimited import read_delimited


@dataclass(frozen=True)
class StudyFile:
    """Where a study's data lie, their columns, and how they are separated. The first column identifies the subject."""

    study: str
    path: str
    schema: str
    sep: str = ","


def observations(spark: SparkSession, file: StudyFile) -> DataFrame:
    """One row per data line and measure: study, subject_id, measure (its column) and value, null if missing or NaN."""
    rows = read_delimited(spark, file.path, file.schema, file.sep)
    subject, *measures = StructType.fromDDL(file.schema).names
    values = [F.col(m).cast("double").alias(m) for m in measures]
    return (rows.select(F.col(subject).cast("long").alias("subject_id"), *values)
            .unpivot("subject_id", measures, "measure", "value")
            .select(F.lit(file.study).alias("study"), "subject_id", "measure", F.nanvl("value", F.lit(None)).alias("value")))


def load_study_files(spark: SparkSession, files: list[StudyFile]) -> DataFrame:
    """The observations of several studies in one table."""
    return reduce(DataFrame.union, [observations(spark, f) for f in files])
