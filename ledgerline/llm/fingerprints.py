"""Document fingerprints whose agreement estimates how much two texts have in common.

A text is the set of its five-word shingles, each weighted by how often it occurs.
Its fingerprint holds 64 consistent weighted samples of that set, 16 bits each. Two
fingerprints agree in as many samples, on average, as their texts' generalised
Jaccard similarity says.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from ledgerline.llm.batches import text_slices
from ledgerline.llm.shingles import shingles
from ledgerline.llm.weighted_sampling import seeds, signature

SAMPLES = 64
_DIGITS = 4


@F.pandas_udf(StringType())
def fingerprint(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Fingerprint of each text, 256 hexadecimal digits.

    Equal texts have equal fingerprints. Null, empty and blank texts share that of
    the empty set, all zeros. A text of fewer than five words is one shingle.
    """
    seed = seeds(SAMPLES)
    for series in texts:
        out = []
        column = pa.RecordBatch.from_pydict({"text": pa.Array.from_pandas(series, type=pa.string())})
        for part in text_slices([column], "text"):
            hashes, starts = shingles(part.column("text"))
            for i in range(part.num_rows):
                terms, counts = np.unique(hashes[starts[i]:starts[i + 1]], return_counts=True)
                out.append((signature(terms, counts, seed) >> np.uint64(48)).astype(">u2").tobytes().hex())
        yield pd.Series(out, dtype=object)


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Share of samples in which two fingerprints agree, from 0 to 1; null if either is null.

    Chance agreement of 16-bit samples adds less than 0.0001.
    """
    def share(x, y):
        if x is None or y is None:
            return None
        return float((np.frombuffer(bytes.fromhex(x), np.uint16) == np.frombuffer(bytes.fromhex(y), np.uint16)).mean())

    return pd.Series([share(x, y) for x, y in zip(a, b)], dtype="float64")
