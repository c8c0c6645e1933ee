"""Delimited text files with a header line, as study data and exports are delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MISSING = "NA"


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = ",", missing: str = MISSING) -> DataFrame:
    """Read files whose header names the columns of ``schema``, in any order; ``missing`` and empty fields are null.

    ``path`` is a file or a folder of files with one header. Columns that the schema
    does not name are left out. A column missing from the header raises at once; a file
    whose header differs and a value of another type raise when the rows are read.
    """
    declared = StructType.fromDDL(schema)
    reader = spark.read.option("header", True).option("sep", sep).option("nullValue", missing)
    header = reader.csv(path).columns
    lacking = [name for name in declared.names if name not in header]
    if lacking:
        raise ValueError(f"{path} has no column {', '.join(lacking)}")
    found = StructType()
    for name in header:
        found.add(declared[name] if name in declared.names else name, None if name in declared.names else "string")
    # Types go by place, so every file's own header is checked against the first one's.
    rows = reader.option("enforceSchema", False).option("mode", "FAILFAST").schema(found).csv(path)
    return rows.select(*declared.names)


def write_delimited(df: DataFrame, path: str, sep: str = ",", missing: str = MISSING) -> None:
    """Write a folder of text files, each with a header line; null and NaN are written as ``missing``."""
    cols = [F.nanvl(f.name, F.lit(None)).alias(f.name) if f.dataType.typeName() in ("double", "float") else F.col(f.name)
            for f in df.schema.fields]
    df.select(*cols).write.option("header", True).option("sep", sep).option("nullValue", missing).csv(path)
