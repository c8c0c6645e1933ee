"""Sinks: date-sliced snapshot tables and named report tables.

Snapshot slices are replaced with a static-partition ``INSERT OVERWRITE``, so
Spark swaps exactly one ``date`` partition, also when the new slice is empty,
and a rerun for the same date leaves one copy of each row. Write jobs commit
through Spark's output committer, so a stopped run leaves no partial slice.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"invalid table name {name!r}")
    return name


def ensure_partitioned_table(spark: SparkSession, name: str, df: DataFrame, location: str,
                             partition_col: str) -> None:
    """Declare a Parquet table at ``location`` partitioned by ``partition_col``
    with the columns of ``df`` (the partition column last)."""
    _check_name(name)
    if spark.catalog.tableExists(name):
        return
    cols = [f for f in df.schema.fields if f.name != partition_col]
    part = next(f for f in df.schema.fields if f.name == partition_col)
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in cols + [part])
    spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet "
              f"PARTITIONED BY (`{partition_col}`) LOCATION '{location}'")
    # A table registered over slices written by an earlier run: pick up its partitions.
    try:
        spark.sql(f"MSCK REPAIR TABLE {name}")
    except Exception as exc:
        if "does not exist" not in str(exc):
            raise


def replace_slice(spark: SparkSession, name: str, df: DataFrame, location: str, slice_date: dt.date,
                  partition_col: str = "date") -> None:
    """Replace the ``slice_date`` partition of table ``name`` with the rows of ``df``."""
    ensure_partitioned_table(spark, name, df, location, partition_col)
    view = f"_slice_{name}"
    cols = ", ".join(f"`{c}`" for c in df.columns if c != partition_col)
    df.createOrReplaceTempView(view)
    spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (`{partition_col}` = DATE'{slice_date.isoformat()}') "
              f"SELECT {cols} FROM {view}")
    spark.catalog.dropTempView(view)


def replace_slices(spark: SparkSession, name: str, df: DataFrame, location: str, slice_dates: Sequence[dt.date],
                   partition_col: str = "date") -> None:
    """Replace the partitions of ``slice_dates`` with the rows of ``df`` in one commit.

    A date without rows gets an empty partition, which ``slices_present`` lists.
    """
    ensure_partitioned_table(spark, name, df, location, partition_col)
    rows = Observation()
    counted = df.observe(rows, *[F.count_if(F.col(partition_col) == F.lit(d)).alias(d.isoformat()) for d in slice_dates])
    mode = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(mode)
    spark.conf.set(mode, "dynamic")
    try:
        counted.select(*[c for c in df.columns if c != partition_col], partition_col).write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set(mode, before)
    for d in slice_dates:
        if not rows.get[d.isoformat()]:
            replace_slice(spark, name, df.where(F.lit(False)), location, d, partition_col)
            spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION (`{partition_col}` = DATE'{d.isoformat()}')")


def slices_present(spark: SparkSession, name: str, partition_col: str = "date") -> set[dt.date]:
    """Dates that already have a slice in table ``name`` (empty if it does not exist)."""
    if not spark.catalog.tableExists(_check_name(name)):
        return set()
    out = set()
    for row in spark.sql(f"SHOW PARTITIONS {name}").collect():
        key, _, value = row[0].partition("=")
        if key == partition_col:
            out.add(dt.date.fromisoformat(value))
    return out


def publish(df: DataFrame, name: str, location: str) -> None:
    """Publish a result under a name, in place of the last one.

    The rows are written to a folder of their own under ``location`` and the name, a view, is
    then pointed at it. Readers find the last result or the new one, whole, also while this
    runs or if it stops. Earlier results stay until their folders are removed.
    """
    folder = f"{location}/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    df.sparkSession.sql(f"CREATE OR REPLACE VIEW {_check_name(name)} AS SELECT * FROM parquet.`{folder}`")
