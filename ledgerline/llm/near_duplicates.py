"""Near-duplicate documents by weighted word shingles.

Shingles of five words weigh their count times a damped inverse document
frequency. Consistent weighted samples of each document are grouped into bands;
documents that agree on a whole band are candidates, and candidates whose exact
Jaccard similarity reaches the threshold are linked. Either similarity will do,
with weights or without: a pair at the threshold is not lost because the few
shingles in which it differs are rare. Classes are the connected components of
the links.

Documents of one band are not paired with each other in full. The first pass
compares neighbours in an order by band and next band, at most one partner per
document and band. The second compares every member of a band with the band's
best-linked document, which in a group of edited copies is the one nearest to all.
Bands that still hold several classes, as those of a long shared template do, go
through a third pass: two documents can only reach the threshold if they share one
of their rarest shingles, so all pairs of different classes that do are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.batches import text_slices
from ledgerline.llm.components import connected
from ledgerline.llm.hot_keys import join_groups
from ledgerline.llm.shingles import mix, shingles
from ledgerline.llm.weighted_sampling import seeds, signature, weighted_jaccard
from ledgerline.session import work_root

SIMILARITY = 0.8
BANDS, ROWS = 20, 5
#: Slots of the table of document frequencies. Its size is fixed, whatever the corpus holds.
SLOTS = 1 << 18
#: A shingle found in one document weighs 1 + this; one found in every document weighs 1.
RARITY = 0.25

#: Allowance for rounding when sums of weights are compared with a bound.
_SLACK = 1e-3
#: Bytes of text whose shingles are held at once.
_SLICE = 1_000_000
#: Bytes of a shingle and its count in a packed set.
_TERM, _COUNT = 8, 4


def _distinct(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Row number, distinct shingles in order and their counts, for every text that has words."""
    hashes, starts = shingles(batch.column("text"))
    for i in np.flatnonzero(np.diff(starts)):
        yield int(i), *np.unique(hashes[starts[i]:starts[i + 1]], return_counts=True)


def shingle_rarity(docs: DataFrame, slots: int = SLOTS) -> np.ndarray:
    """Weight factor of each slot of hashed shingles, from their document frequencies over all documents.

    Every task counts into a table of ``slots`` numbers and tables are added pair
    by pair. Slots hold many rare shingles in a large corpus, so the usual load is
    taken off and what remains tells frequent shingles.
    """
    def count(batches):
        table = np.zeros(slots, np.int64)
        rows = 0
        for part in text_slices(batches, "text", _SLICE):
            rows += part.num_rows
            found = [terms for _, terms, _ in _distinct(part)]
            if found:
                table += np.bincount((np.concatenate(found) % np.uint64(slots)).astype(np.int64), minlength=slots)
        if rows:
            yield pa.RecordBatch.from_pydict({"rows": [rows], "counts": [table.tobytes()]})

    parts = docs.select("text").mapInArrow(count, "rows long, counts binary").rdd.map(
        lambda r: (r["rows"], np.frombuffer(r["counts"], np.int64)))
    if parts.isEmpty():
        return np.ones(slots, np.float32)
    rows, table = parts.treeReduce(lambda x, y: (x[0] + y[0], x[1] + y[1]), depth=3)
    found = np.clip(table - np.median(table), 1, rows)
    return (1 + RARITY * np.log(rows / found) / max(np.log(rows), 1e-9)).astype(np.float32)


def _weighted(terms: np.ndarray, counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    return counts.astype(np.float32) * rarity[(terms % np.uint64(len(rarity))).astype(np.int64)]


def _packed(terms: np.ndarray, counts: np.ndarray) -> bytes:
    """All shingles, then all counts: these are mostly 1 and shrink to nothing when shuffles are compressed."""
    return terms.tobytes() + counts.astype(np.uint32).tobytes()


def _unpacked(packed: bytes, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingles and their weights."""
    n = len(packed) // (_TERM + _COUNT)
    terms = np.frombuffer(packed, np.uint64, n)
    return terms, _weighted(terms, np.frombuffer(packed, np.uint32, n, n * _TERM), rarity)


def _sketches(docs: DataFrame, rarity) -> DataFrame:
    """``id``, a digest of the shingles, and one hash per band for every document that has words."""
    def sketch(batches):
        seed = seeds(BANDS * ROWS)
        order = np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)
        for part in text_slices(batches, "text", _SLICE):
            ids, digests, bands = [], [], []
            names = part.column("id")
            for i, terms, counts in _distinct(part):
                samples = signature(terms, _weighted(terms, counts, rarity.value), seed)
                bands.append(mix(mix(samples + order).reshape(BANDS, ROWS).sum(axis=1)).view(np.int64))
                digests.append(hashlib.blake2b(terms.tobytes() + counts.tobytes(), digest_size=16).digest())
                ids.append(i)
            if ids:
                flat = pa.array(np.concatenate(bands))
                yield pa.RecordBatch.from_arrays(
                    [names.take(pa.array(ids)), pa.array(digests, pa.binary()),
                     pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, BANDS, dtype=np.int32)), flat)],
                    ["id", "digest", "bands"])

    return docs.mapInArrow(sketch, "id long, digest binary, bands array<long>")


def _neighbours(members: DataFrame) -> DataFrame:
    """Pairs of documents that follow each other within a band, in the order of their next band.

    The order is dealt out by ranges of the whole sort key, so a band that a third
    of all documents share is spread over many tasks like any other. The first and
    the last document of a task are paired with themselves, because their band may
    go on in another task.
    """
    rows = members.select("id", F.posexplode("bands").alias("band", "key"), "bands").select(
        "band", "key", F.element_at("bands", F.pmod(F.col("band") + 1, F.lit(BANDS)) + 1).alias("next"), "id")
    keys = ["band", "key", "next", "id"]

    def follow(batches):
        last, ends = None, []
        for batch in batches:
            band, key, doc = (batch.column(c).to_numpy() for c in ("band", "key", "id"))
            if last is None:
                ends += doc[:1].tolist()
            if last is not None:
                band, key, doc = (np.concatenate([[x], y]) for x, y in zip(last, (band, key, doc)))
            if len(doc):
                last = band[-1], key[-1], doc[-1]
            same = (band[1:] == band[:-1]) & (key[1:] == key[:-1]) & (doc[1:] != doc[:-1])
            a, b = doc[:-1][same], doc[1:][same]
            yield pa.RecordBatch.from_pydict({"a": np.minimum(a, b), "b": np.maximum(a, b)})
        if last is not None:
            ends = np.array([*ends, last[2]], np.int64)
            yield pa.RecordBatch.from_pydict({"a": ends, "b": ends})

    return (rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
            .mapInArrow(follow, "a long, b long").distinct())


def _term_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Packed shingles, in order, of the documents in ``wanted``."""
    def pack(batches):
        for part in text_slices(batches, "text", _SLICE):
            ids, packed = [], []
            for i, terms, counts in _distinct(part):
                ids.append(i)
                packed.append(_packed(terms, counts))
            yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(ids, pa.int64())),
                                              pa.array(packed, pa.binary())], ["id", "terms"])

    return docs.join(wanted, "id", "left_semi").mapInArrow(pack, "id long, terms binary").dropDuplicates(["id"])


def _links(pairs: DataFrame, terms: DataFrame, rarity, similarity: float) -> DataFrame:
    """The pairs whose exact Jaccard similarity, weighted or plain, reaches the threshold."""
    def verify(batches):
        # A long document can stand in many pairs: hold the shingles of a few at a time.
        for batch in (part for half in text_slices(batches, "p") for part in text_slices([half], "q")):
            a, b, score = [], [], []
            for x, y, p, q in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "p", "q"))):
                found = max(weighted_jaccard(*_unpacked(p, rarity.value), *_unpacked(q, rarity.value)))
                if found >= similarity:
                    a.append(x), b.append(y), score.append(found)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()),
                                              pa.array(score, pa.float64())], ["a", "b", "similarity"])

    both = (pairs.join(terms.select(F.col("id").alias("a"), F.col("terms").alias("p")), "a")
            .join(terms.select(F.col("id").alias("b"), F.col("terms").alias("q")), "b"))
    return both.select("a", "b", "p", "q").mapInArrow(verify, "a long, b long, similarity double")


def _shared_bands(members: DataFrame) -> DataFrame:
    """``band``, ``key``, ``id`` and ``members`` for every place of a document in a band with others."""
    rows = members.select("id", F.posexplode("bands").alias("band", "key"))
    return join_groups(rows, ["band", "key"], ["id"], [F.count("*").alias("members")], "members > 1")


def _towards_hubs(shared: DataFrame, links: DataFrame) -> DataFrame:
    """Pairs of each band's best-linked document with the other members."""
    degree = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("degree"))
    rows = shared.join(degree, "id", "left").select("band", "key", "id", F.coalesce("degree", F.lit(0)).alias("degree"))
    best = F.max(F.struct("degree", "id"))["id"].alias("hub")
    return (join_groups(rows, ["band", "key"], ["id"], [best]).where("id <> hub")
            .select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct())


def _undecided(shared: DataFrame, labels: DataFrame) -> DataFrame:
    """``id`` and ``class`` of the documents in bands that hold several classes and were not compared in full."""
    rows = (shared.where("members > 2").join(labels.withColumnRenamed("node", "id"), "id", "left")
            .select("band", "key", "id", F.coalesce("component", "id").alias("class")))
    return join_groups(rows, ["band", "key"], ["id"], [F.min("class").alias("low"), F.max("class").alias("high")],
                       "low < high").select("id", "class").distinct()


def _sharing_rare_terms(undecided: DataFrame, terms: DataFrame, rarity, similarity: float) -> DataFrame:
    """All pairs of documents of different classes that can reach the threshold.

    The shingles of every document stand in one order: those that the fewest of these
    documents have come first. What two documents have in common begins at their first
    common shingle, so from there on both must hold as much as the threshold asks of their
    sizes. That is only so near the start, and in the smaller document nearer still;
    shingles of a template come later.
    """
    def spread(batches):
        for part in text_slices(batches, "terms"):
            for doc, packed in zip(part.column("id").to_pylist(), part.column("terms").to_pylist()):
                found, weights = _unpacked(packed, rarity.value)
                yield pa.RecordBatch.from_pydict({"id": np.full(len(found), doc), "term": found.view(np.int64), "weight": weights})

    rows = terms.join(undecided.select("id"), "id").select("id", "terms").mapInArrow(spread, "id long, term long, weight float")
    # Shingles of one document only come first and lead to no other.
    known = rows.groupBy("term").agg(F.count("*").cast("int").alias("docs")).where("docs > 1")
    rows = rows.join(known, "term", "left")
    order = Window.partitionBy("id").orderBy(F.coalesce("docs", F.lit(1)).desc(), F.desc("term"))
    whole = Window.partitionBy("id")
    rows = rows.select("id", "term", "docs", F.row_number().over(order).alias("count"),
                       F.sum(F.col("weight").cast("double")).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("rest"),
                       F.count("*").over(whole).alias("size"), F.sum(F.col("weight").cast("double")).over(whole).alias("weight"))
    near = f"count >= {similarity}D * size - {_SLACK}D or rest >= {similarity}D * weight - {_SLACK}D"
    rows = rows.where("docs > 1").where(near).drop("docs").join(undecided, "id").checkpoint()
    shared = rows.groupBy("term").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high").select("term")
    rows = rows.join(shared, "term", "left_semi")
    share = similarity / (1 + similarity)
    smaller = rows.where(f"count >= {2 * share}D * size - {_SLACK}D or rest >= {2 * share}D * weight - {_SLACK}D")
    return (smaller.alias("x").join(rows.alias("y"), F.expr(
        f"""x.term = y.term and x.class <> y.class
            and (least(x.count, y.count) >= {share}D * (x.size + y.size) - {_SLACK}D
                 or least(x.rest, y.rest) >= {share}D * (x.weight + y.weight) - {_SLACK}D)"""))
        .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    similarity: float = SIMILARITY) -> DataFrame:
    """Class of near-duplicates of every document.

    Returns one row per row of ``docs``: the id, ``class_id`` (smallest id of its
    class), ``class_size`` (rows in the class) and ``kept`` (it has that smallest id).

    * Texts with the same words share a class without being compared.
    * Texts that are null, empty or blank, and rows without an id, are classes of their own.
    * A text of fewer than five words has one shingle of all its words.
    * Rows that repeat an id and text share one class and are counted each. Rows of an id that stands
      on texts with different words are all kept, with that id as their class.
    * Other columns, whatever their names, are ignored. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    work_root(spark)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    named = docs.where("id is not null and text is not null")
    rarity = spark.sparkContext.broadcast(shingle_rarity(named))
    sketches = _sketches(named, rarity).checkpoint()
    copies = (sketches.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
              .select("digest", "first"))
    first = sketches.join(copies, "digest", "left").select("id", "digest", F.coalesce("first", "id").alias("first"), "bands")
    members = first.where("id = first").select("id", "bands")

    tested = _neighbours(members).checkpoint()
    wanted = tested.select(F.col("a").alias("id")).union(tested.select(F.col("b").alias("id"))).distinct()
    shared = _shared_bands(members.join(wanted, "id", "left_semi").dropDuplicates(["id"])).checkpoint()
    terms = _term_sets(named, wanted).checkpoint()
    links = _links(tested.where("a <> b"), terms, rarity, similarity).checkpoint()
    further = _towards_hubs(shared, links).join(tested, ["a", "b"], "left_anti")
    labels = connected(links.union(_links(further, terms, rarity, similarity)).select("a", "b"))
    open_pairs = _sharing_rare_terms(_undecided(shared, labels).checkpoint(), terms, rarity, similarity)
    labels = connected(labels.select(F.col("node").alias("a"), F.col("component").alias("b"))
                       .union(_links(open_pairs, terms, rarity, similarity).select("a", "b")))

    name = F.xxhash64("digest")
    classes = (first.groupBy("id").agg(F.min("first").alias("first"), (F.min(name) < F.max(name)).alias("several"))
               .join(labels.withColumnRenamed("node", "first"), "first", "left")
               .select("id", F.when(F.col("several"), F.col("id")).otherwise(F.coalesce("component", "first")).alias("class_id")))
    rows = docs.select("id").join(classes, "id", "left").select("id", F.coalesce("class_id", "id").alias("class_id"))
    sizes = rows.where("class_id is not null").groupBy("class_id").agg(F.count("*").alias("class_size"))
    return rows.join(sizes, "class_id", "left").select(
        F.col("id").alias(id_col), "class_id", F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.coalesce(F.col("id") == F.col("class_id"), F.lit(True)).alias("kept"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class of near-duplicates of every corpus document, to keep one of each class."""
    return near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"))
