"""Language identification with high-dimensional letter vectors.

Every letter has a fixed random vector of +1 and -1. A run of three letters is the
product of its letters' vectors, each rotated by its place in the run. A text is
the weighted sum of its runs, a language the sum of its texts at equal length,
and a text has the language whose vector makes the smallest angle with its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.batches import text_slices
from ledgerline.llm.shingles import mix

DIMENSIONS = 2048
#: Labelled texts that the vector of each language is made of, about. A language with fewer is learned from all of them.
TRAINING_TEXTS = 40_000
#: Result for texts without a letter.
UNKNOWN = "und"

#: Texts are compared so many runs of letters at a time, taken from so many bytes of text.
_BLOCK, _SLICE = 1024, 1_000_000
_GAP = np.uint64(0x1FFFFF)
_LETTER: dict[str, np.ndarray] = {}


def _is_letter() -> np.ndarray:
    """For every code point, whether it is a letter; made once per worker."""
    if "all" not in _LETTER:
        _LETTER["all"] = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    return _LETTER["all"]


def letter_runs(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Row number, distinct three-letter runs and their counts, for every text that has a letter.

    Case is ignored. Whatever lies between letters counts as one gap, as do both ends.
    """
    letter = _is_letter()
    for i, text in enumerate(pc.utf8_lower(pc.fill_null(texts.cast(pa.string()), "")).to_pylist()):
        points = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), np.uint32)
        found = letter[points]
        found[1:] |= found[:-1]
        points = np.where(letter[points], points, _GAP)[found | (np.arange(len(points)) == 0)].astype(np.uint64)
        if len(points) > 2:
            runs = points[:-2] << np.uint64(42) | points[1:-1] << np.uint64(21) | points[2:]
            yield i, *np.unique(runs, return_counts=True)


def run_vectors(runs: np.ndarray, dimensions: int = DIMENSIONS) -> np.ndarray:
    """Product of the rotated letter vectors of each run, a row of +1 and -1 per run."""
    out = np.ones((len(runs), dimensions), np.int8)
    words = np.arange(1, dimensions // 64 + 1, dtype=np.uint64)
    for place, shift in enumerate((42, 21, 0)):
        letters, at = np.unique(runs >> np.uint64(shift) & _GAP, return_inverse=True)
        bits = mix(mix(letters[:, None] * np.uint64(0x9E3779B97F4A7C15) + words[None, :]))
        signs = np.unpackbits(bits.view(np.uint8), axis=1).astype(np.int8) * 2 - 1
        out *= np.roll(signs, place, axis=1)[at]
    return out


def language_vectors(labelled: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """``lang`` and its ``vector`` from rows of ``text`` and ``lang``; tasks add up their own texts first."""
    def bundle(batches):
        sums: dict[str, np.ndarray] = {}
        for part in text_slices(batches, "text"):
            langs = part.column("lang").to_pylist()
            weights: dict[str, list] = {}
            for i, runs, counts in letter_runs(part.column("text")):
                weights.setdefault(langs[i], []).append((runs, counts / np.sqrt((counts.astype(float) ** 2).sum())))
            for lang, found in weights.items():
                runs, at = np.unique(np.concatenate([r for r, _ in found]), return_inverse=True)
                total = np.bincount(at, np.concatenate([w for _, w in found]))
                for start in range(0, len(runs), 4096):
                    weight, signs = total[start:start + 4096].astype(np.float32), run_vectors(runs[start:start + 4096], dimensions)
                    sums[lang] = sums.get(lang, 0) + np.concatenate(
                        [weight @ signs[:, d:d + 256].astype(np.float32) for d in range(0, dimensions, 256)])
        for lang, vector in sums.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang], "vector": [np.asarray(vector, np.float64)]})

    parts = labelled.select("text", "lang").mapInArrow(bundle, "lang string, vector array<double>")
    return (parts.select("lang", F.posexplode("vector").alias("at", "value")).groupBy("lang", "at")
            .agg(F.sum("value").alias("value")).groupBy("lang")
            .agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "value"))), lambda x: x["value"]).alias("vector")))


def train(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text", most: int = TRAINING_TEXTS) -> dict[str, np.ndarray]:
    """Language vectors from labelled texts, by language.

    Of each language about ``most`` texts are drawn by a hash of the text, or all if it has no more.
    Rows without text or language are left out. One short vector per language
    reaches the caller.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "text is not null and lang is not null")
    sizes = rows.groupBy("lang").agg(F.count("*").alias("n"))
    drawn = rows.join(F.broadcast(sizes), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1 << 40)) * F.col("n").cast("double") < float(most << 40))
    return {r["lang"]: np.array(r["vector"]) for r in language_vectors(drawn).collect()}


def compared(vectors: dict[str, np.ndarray]):
    """A function of a text column that gives ``lang_pred`` and ``score``, as ``identify`` describes them."""
    names = sorted(vectors)
    if names:
        matrix = np.stack([vectors[n] / max(np.linalg.norm(vectors[n]), 1e-12) for n in names], axis=1).astype(np.float32)

    @F.arrow_udf("lang_pred string, score double")
    def compare(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            best = np.full(len(column), UNKNOWN, object)
            score = np.zeros(len(column))
            done = 0
            for part in text_slices([pa.RecordBatch.from_arrays([column], ["text"])], "text", _SLICE) if names else ():
                found = list(letter_runs(part.column("text")))
                if found:
                    runs, at = np.unique(np.concatenate([r for _, r, _ in found]), return_inverse=True)
                    near = np.concatenate([run_vectors(runs[s:s + _BLOCK]).astype(np.float32) @ matrix
                                           for s in range(0, len(runs), _BLOCK)])
                    counts = np.concatenate([c for _, _, c in found]).astype(np.float64)
                    starts = np.cumsum([0] + [len(r) for _, r, _ in found])[:-1]
                    dots = np.add.reduceat(near[at] * counts[:, None], starts)
                    sizes = np.sqrt(np.add.reduceat(counts ** 2, starts) * matrix.shape[0])
                    rows = done + np.array([i for i, _, _ in found])
                    best[rows] = np.array(names, object)[dots.argmax(axis=1)]
                    score[rows] = np.clip(dots.max(axis=1) / sizes, 0, 1)
                done += part.num_rows
            yield pa.StructArray.from_arrays([pa.array(best, pa.string()), pa.array(score)], ["lang_pred", "score"])

    return compare


def identify(docs: DataFrame, vectors: dict[str, np.ndarray], text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row of ``docs``.

    ``score`` is the cosine between the text and its language, 0 at least. It takes
    the expected length of the text's vector, the root of its summed squared counts.

    * A text that is null or has no letter gets ``und`` and 0; so does every text if no language was learned.
    * Equal cosines go to the language that comes first in the alphabet.
    * Columns of ``docs`` named ``lang_pred`` or ``score`` are replaced; all others stay.
    """
    found = docs.drop("lang_pred", "score").withColumn("_found", compared(vectors)(F.col(text_col)))
    return found.withColumns({"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")}).drop("_found")


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by their ids, that no language is learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every corpus document, learned from the labels of four fifths of them."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    vectors = train(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs.select("doc_id", "text"), vectors).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
