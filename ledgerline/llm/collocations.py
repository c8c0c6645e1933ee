"""Phrases of two or three words that belong together, mined from all texts of each language.

Common words get numbers by their frequency, so that pairs of common words fall
into few tiles of the table of all pairs. Tasks count crowded tiles by direct
address and sort the pairs of the others. Frequent pairs are numbered by frequency
again and paired with the word that follows, which counts phrases of three.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.batches import text_slices
from ledgerline.session import new_work_dir

#: Words that tasks know by number, and their greatest length in bytes. Phrases with other words are counted as texts.
VOCABULARY = 1 << 20
WORD_BYTES = 100
#: Words on each side of a tile of the pair table.
SIDE = 1024
_ID_BITS = 20
_MARK_BITS = 27
_RUN_BYTES = 4_000_000
_SPACE = pa.scalar(" ", pa.large_string())

_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = 1
_KIND[[ord(c) for c in ".,;:!?\n\x0b\x0c\r"]] = 2


def word_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray]]:
    """Language, words, and whether each word is followed by the next one within a piece, for whole pieces of bounded size."""
    for part in text_slices(batches, "text", _RUN_BYTES):
        texts = pc.ascii_lower(part.column("text").cast(pa.string()))
        for lang in pc.unique(part.column("lang")):
            own = texts.filter(pc.equal(part.column("lang"), lang))
            joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), own), "\n")
            data = np.frombuffer(joined[0].as_buffer(), np.uint8)
            start = 0
            while start < len(data):
                stop = min(start + _RUN_BYTES, len(data))
                if stop < len(data):
                    ends = np.flatnonzero(_KIND[data[start:stop]] == 2)
                    while not len(ends) and stop < len(data):
                        reach = min(stop + _RUN_BYTES, len(data))
                        ends, stop = np.flatnonzero(_KIND[data[stop:reach]] == 2) + stop - start, reach
                    stop = start + int(ends[-1]) + 1 if len(ends) else len(data)
                words, linked = _words(data[start:stop])
                if len(words):
                    yield lang.as_py(), words, linked
                start = stop


def _words(data: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    kind = _KIND[data]
    inside = np.concatenate([[False], kind == 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    piece = np.cumsum(kind == 2, dtype=np.int32)[starts]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_string(), len(starts),
                                  [None, pa.py_buffer(offsets), pa.py_buffer(data[kind == 0].tobytes())])
    return words, np.append(piece[1:] == piece[:-1], False)[:len(starts)]


def tally(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Count pairs of numbers that are small where they are frequent.

    Returns the pair that each place holds, and every pair's left number, right number and count.
    """
    width = int(right.max(initial=0)) // SIDE + 1
    tile = left // SIDE * width + right // SIDE
    at, lefts, rights, counts = np.empty(len(left), np.int64), [], [], []
    sparse, known = np.ones(len(left), bool), 0
    tiles, sizes = np.unique(tile, return_counts=True) if len(tile) < SIDE else (np.arange(tile.max() + 1), np.bincount(tile))
    for crowded in tiles[sizes >= SIDE * SIDE // 64]:
        here = np.flatnonzero(tile == crowded)
        cells = left[here] % SIDE * SIDE + right[here] % SIDE
        table = np.bincount(cells, minlength=SIDE * SIDE)
        used = np.flatnonzero(table)
        number = np.empty(SIDE * SIDE, np.int64)
        number[used] = np.arange(known, known + len(used))
        at[here] = number[cells]
        sparse[here] = False
        lefts.append(used // SIDE + crowded // width * SIDE)
        rights.append(used % SIDE + crowded % width * SIDE)
        counts.append(table[used])
        known += len(used)
    packed, number, count = np.unique(left[sparse] << 32 | right[sparse], return_inverse=True, return_counts=True)
    at[sparse] = number + known
    return (at, np.concatenate([*lefts, packed >> 32]), np.concatenate([*rights, packed & 0xFFFFFFFF]),
            np.concatenate([*counts, count]))


def _mark(pairs: np.ndarray) -> np.ndarray:
    """Place of a pair of word numbers in the table of marks."""
    return (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _MARK_BITS)).astype(np.int64)


def _word_counts(batches):
    for lang, words, _ in word_runs(batches):
        found = pc.value_counts(words)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * (len(found) + 1)), pa.concat_arrays([found.field("values"), pa.array([""], pa.large_string())]).cast(pa.string()),
             pa.concat_arrays([found.field("counts"), pa.array([len(words)], pa.int64())])], ["lang", "phrase", "n"])


def _numbers(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Number of each word in the vocabulary, -1 for others."""
    coded = words.dictionary_encode()
    # The vocabulary is looked up among the words of the run, not the other way round: that takes the smaller hash table.
    place = pc.index_in(vocabulary, value_set=coded.dictionary)
    number = np.full(len(coded.dictionary), -1, np.int64)
    number[pc.drop_null(place).to_numpy()] = np.flatnonzero(pc.is_valid(place).to_numpy(zero_copy_only=False))
    return number[coded.indices.to_numpy(zero_copy_only=False)]


def _numbered_phrases(texts: DataFrame, vocabulary: pa.Array, least: int, marks: np.ndarray | None) -> DataFrame:
    """Frequent phrases of known words: of two words, or of three if pairs are marked that they must consist of."""
    def count(batches):
        for lang, words, linked in word_runs(batches):
            ids = _numbers(words, vocabulary)
            first = np.flatnonzero(linked[:-1] & (ids[:-1] >= 0) & (ids[1:] >= 0)) if len(ids) > 1 else np.zeros(0, np.int64)
            if marks is not None:
                place = _mark(ids[first] << _ID_BITS | ids[first + 1])
                first = first[marks[place >> 3] >> (place & 7) & 1 == 1]
            if not len(first):
                continue
            at, left, right, n = tally(ids[first], ids[first + 1])
            keys = left << _ID_BITS | right
            if marks is not None:
                follows = np.flatnonzero(first[1:] == first[:-1] + 1)
                if not len(follows):
                    continue
                order = np.argsort(-n, kind="stable")
                rank = np.empty(len(n), np.int64)
                rank[order] = np.arange(len(n))
                _, pair, right, n = tally(rank[at[follows]], ids[first[follows] + 2])
                keys = keys[order][pair] << _ID_BITS | right
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(keys)), "key": keys, "n": n})

    def spell(batches):
        for batch in batches:
            keys = batch.column("key").to_numpy()
            ids = [keys >> _ID_BITS * i & (1 << _ID_BITS) - 1 for i in range(2 if marks is None else 3)][::-1]
            phrase = pc.binary_join_element_wise(*(vocabulary.take(pa.array(i)) for i in ids), _SPACE).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("lang"), phrase, batch.column("n"), pa.array(_mark(keys))],
                                             ["lang", "phrase", "n", "mark"])

    counts = texts.mapInArrow(count, "lang string, key long, n long").groupBy("lang", "key").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= least).mapInArrow(spell, "lang string, phrase string, n long, mark long")


def _other_phrases(texts: DataFrame, vocabulary: pa.Array, least: int) -> DataFrame:
    """Frequent phrases of two and three words that hold a word outside the vocabulary."""
    def count(batches):
        for lang, words, linked in word_runs(batches):
            other = _numbers(words, vocabulary) < 0
            pair = linked[:-1] & (other[:-1] | other[1:])
            triple = linked[:-2] & linked[1:-1] & (other[:-2] | other[1:-1] | other[2:])
            for size, first in ((2, np.flatnonzero(pair)), (3, np.flatnonzero(triple))):
                found = pc.value_counts(pc.binary_join_element_wise(*(words.take(pa.array(first + i)) for i in range(size)), _SPACE))
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), found.field("values").cast(pa.string()),
                                                  found.field("counts")], ["lang", "phrase", "n"])

    return (texts.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase")
            .agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def frequent_phrases(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = 10,
                     vocabulary_size: int = VOCABULARY) -> DataFrame:
    """``lang``, ``phrase`` and count ``n`` of all phrases of one to three words that occur ``least`` times or more.

    The empty phrase stands for all words of its language. Every count is exact: words beyond
    the vocabulary are counted as texts. The result is kept in the shared work folder.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "phrases")
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(text_col, F.lit("")).alias("text"))
    schema = "lang string, phrase string, n long"
    texts.mapInArrow(_word_counts, schema).groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(
        F.col("n") >= least).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    by_word = words.where("phrase != ''").groupBy("phrase").agg(F.sum("n").alias("n"))
    known = by_word.where(F.octet_length("phrase") <= WORD_BYTES).orderBy(F.desc("n"), "phrase").limit(vocabulary_size)
    vocabulary = known.select("phrase").toArrow().column(0).combine_chunks().cast(pa.large_string())
    _numbered_phrases(texts, vocabulary, least, None).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    # A bit for every frequent pair. Pairs that share another's bit only cost time.
    bits = pairs.groupBy(F.shiftright("mark", 3).alias("at")).agg(F.bit_or(F.expr("shiftleft(1, cast(mark & 7 as int))")).alias("bits")).toArrow()
    marks = np.zeros(1 << _MARK_BITS - 3, np.uint8)
    marks[bits.column("at").to_numpy()] = bits.column("bits").to_numpy()
    _numbered_phrases(texts, vocabulary, least, marks).write.parquet(f"{folder}/triples")
    found = words.union(pairs.drop("mark")).union(spark.read.parquet(f"{folder}/triples").drop("mark"))
    if by_word.count() > len(vocabulary):
        _other_phrases(texts, vocabulary, least).write.parquet(f"{folder}/others")
        found = found.union(spark.read.parquet(f"{folder}/others"))
    return found


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = 10, cover: int = 50,
                 most: int = 2000, vocabulary_size: int = VOCABULARY) -> DataFrame:
    """The ``most`` phrases of each language whose words keep each other's company most.

    A phrase of two or three words that occurs ``a`` times, ``least`` or more, is cut in two
    parts that occur ``l`` and ``r`` times; its score is a million times a * a / (l * r), rounded
    down, at its weakest cut. Pairs of which ``cover`` per cent or more stand in one longer phrase are left out.

    * Case of A to Z is ignored; words end at spaces and tabs, phrases at punctuation and line ends.
    * Null texts count as empty, a null language as ``und``; a corpus without texts has no phrases.
    * Equal scores rank by count, then by phrase in byte order.
    """
    found = frequent_phrases(docs, lang_col, text_col, least, vocabulary_size)
    words = F.split("phrase", " ")
    longer = found.where(F.size(words) == 3)
    inside = F.explode(F.array(F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2)))
    inside = longer.select("lang", inside.alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("within"))
    pairs = found.where(F.size(words) == 2).join(inside, ["lang", "phrase"], "left")
    pairs = pairs.where(F.coalesce(F.col("within") * 100 < F.col("n") * cover, F.lit(True))).drop("within")
    cuts = F.transform(F.sequence(F.lit(1), F.size(words) - 1), lambda k: F.struct(
        k.alias("k"), F.array_join(F.slice(words, 1, k), " ").alias("left"),
        F.array_join(F.slice(words, k + 1, F.size(words)), " ").alias("right")))
    parts = pairs.union(longer).select("lang", "phrase", F.col("n").alias("a"), F.inline(cuts))
    counts = found.select("lang", "phrase", "n")
    parts = (parts.join(counts.toDF("lang", "left", "l"), ["lang", "left"]).join(counts.toDF("lang", "right", "r"), ["lang", "right"]))
    score = F.expr("(cast(a as decimal(19, 0)) * a * 1000000) div (cast(l as decimal(19, 0)) * r)")
    best = parts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    best = best.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # Each share of a language is cut to the limit before the whole language is ranked.
    shares = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(shares))).orderBy(*order)
    best = best.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= most)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= most)
    totals = found.where("phrase = ''").select("lang", "n")
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the corpus."""
    return collocations(spark.read.parquet(f"{base_dir}/documents.parquet"))
