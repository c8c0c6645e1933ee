"""Whitening of embeddings: principal components of unit variance that do not correlate.

Tasks reduce their centred vectors block by block to one triangular factor each,
and factors are reduced together in the same way, so that only a matrix of the
vectors' own width reaches the driver, however many vectors there are. Its
bidiagonal form gives the variances and directions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegralType

from ledgerline.llm.bidiagonal import principal_directions

#: Tasks that combine the factors of all others, and so the number of factors that the driver gets.
LAST_TASKS = 16
_BLOCK_VALUES = 2_000_000


@dataclass
class Whitening:
    """What was learned from ``n`` vectors: their ``sums`` per dimension, variances, unit directions and total variance."""

    n: int
    sums: list
    variances: np.ndarray
    directions: np.ndarray
    total_variance: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Vectors less the mean. Whole numbers lose nothing to the subtraction, however large they are."""
        sums = np.array(self.sums)
        return (x * self.n - sums) / self.n if np.issubdtype(x.dtype, np.integer) else x - sums / self.n

    def whiten(self, vectors: Column) -> Column:
        """Components of each vector, the one of most variance first, as an array."""
        scaled = self.directions / np.sqrt(self.variances)

        @F.pandas_udf(ArrayType(DoubleType()))
        def project(column: pd.Series) -> pd.Series:
            if column.empty:
                return pd.Series([], dtype=object)
            return pd.Series(list(self.centred(np.stack(column)) @ scaled))

        return project(vectors)


def finite(vectors: Column) -> Column:
    """Whether a vector is there and holds neither nulls nor values that are not finite."""
    return F.coalesce(F.forall(vectors, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Vectors of one width as matrices of bounded size."""
    for batch in batches:
        width = len(batch.column(0)[0]) if batch.num_rows else 0
        step = max(_BLOCK_VALUES // max(width, 1), 1)
        for start in range(0, batch.num_rows, step):
            yield batch.column(0).slice(start, step).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _add_up(vectors: DataFrame, value: str, terms) -> list:
    """Sum over all vectors of the numbers that ``terms`` gives for a block of them."""
    def task(batches):
        total = sum(map(terms, _blocks(batches)))
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"total": [total]})

    sums = (vectors.mapInArrow(task, f"total array<{value}>").select(F.posexplode("total").alias("at", "value"))
            .groupBy("at").agg(F.sum("value").alias("value")))
    return [r["value"] for r in sorted(sums.collect(), key=lambda r: r["at"])]


def _triangle(batches: Iterator[pa.RecordBatch], centred) -> Iterator[pa.RecordBatch]:
    """Rows of the triangular factor of all vectors of a task."""
    factor = None
    for block in _blocks(batches):
        block = centred(block)
        factor = np.linalg.qr(block if factor is None else np.vstack([factor, block]), mode="r")
    if factor is not None:
        yield pa.RecordBatch.from_pydict({"row": list(factor)}, schema=pa.schema({"row": pa.list_(pa.float64())}))


def fit(vectors: DataFrame, column: str = "vector", components: int = 32) -> Whitening | None:
    """Learn a whitening from all ``vectors``, which must be finite and of one width; None if there are none.

    There are as many components as asked for, or fewer where the vectors do not
    vary in so many directions. Equal variances leave the choice of their directions open.
    Covariances have the number of vectors as divisor.
    """
    whole = isinstance(vectors.schema[column].dataType.elementType, IntegralType)
    kind, dtype = ("long", np.int64) if whole else ("double", np.float64)
    vectors = vectors.select(F.col(column).cast(f"array<{kind}>").alias("vector"))
    found = _add_up(vectors, kind, lambda x: np.append(x.sum(axis=0, dtype=dtype), dtype(len(x))))
    if not found:
        return None
    model = Whitening(int(found[-1]), found[:-1], np.zeros(0), np.zeros((len(found) - 1, 0)), 0.0)
    rows = vectors.mapInArrow(lambda b: _triangle(b, model.centred), "row array<double>")
    rows = rows.repartition(LAST_TASKS).mapInArrow(lambda b: _triangle(b, lambda x: x), "row array<double>")
    factor = np.array([r["row"] for r in rows.collect()], float) / np.sqrt(model.n)
    model.variances, model.directions = principal_directions(factor, components)
    model.total_variance = float((factor ** 2).sum())
    return model


def identity_error(whitened: DataFrame, column: str) -> float:
    """Largest difference between the covariance of whitened vectors and the identity; they have mean 0."""
    found = _add_up(whitened.select(column), "double", lambda x: np.append((x.T @ x).ravel(), float(len(x))))
    width = int(np.sqrt(len(found)))
    return float(np.abs(np.array(found[:-1]).reshape(width, width) / found[-1] - np.eye(width)).max(initial=0)) if found else 0.0


def whitened_embeddings(spark: SparkSession, base_dir: str, components: int = 32) -> DataFrame:
    """Whitened components of every embedding, one row each, on a grid of 1/64.

    * Embeddings that are null or hold null or non-finite entries give no rows, nor do those of another width than most.
    * Without embeddings, or if all are equal, there are no rows.
    * ``deviation`` is null where it exceeds a long.
    """
    rows = spark.read.parquet(f"{base_dir}/embeddings.parquet").where(finite(F.col("embedding")))
    widths = rows.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    grid = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    rows = rows.where(F.size("embedding") == (widths["width"] if widths else 0)).select("vec_id", grid.alias("x"))
    model = fit(rows, "x", components)
    if model is None or not len(model.variances):
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    whitened = rows.withColumn("whitened", model.whiten(F.col("x")))
    error = identity_error(whitened, "whitened")
    n = F.lit(model.n).cast("long")
    apart = F.zip_with("x", F.lit(model.sums).cast("array<long>"), lambda x, s: F.try_subtract(F.try_multiply(x, n), s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    explained = F.lit([float(v / model.total_variance) for v in model.variances])
    return (whitened.withColumn("deviation", deviation)
            .select("vec_id", "deviation", F.posexplode_outer("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))
