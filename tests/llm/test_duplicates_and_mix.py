"""Exact and near duplicates, fingerprints, repeated lines and the mix, each against a direct computation."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import exact_duplicates, fingerprints, line_dedup, mixing, near_duplicates
from ledgerline.llm.hot_keys import join_groups

SCHEMA = "doc_id long, text string, source string, id long, size string, name string, n_chars int"


def frame(spark, texts, sources=None):
    """Documents with columns whose names the operators use inside."""
    rows = [(i, t, (sources or {}).get(i), 7, "x", None, None) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


def words(seed, n):
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefgh") for _ in range(6)) for _ in range(n))


ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (5, "one"), (5, "one"), (None, "one"), (6, words(1, 30_000)),
       (7, words(1, 30_000) + " "), (8, "a b c"), (9, "ab\nc")]


def test_exact_duplicates_keep_the_longest_original(spark):
    got = exact_duplicates.exact_duplicates(frame(spark, ODD)).collect()
    groups = defaultdict(list)
    for i, t in ODD:
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "") if i is not None else None].append((-len(t or ""), i))
    want = Counter()
    for members in groups.values():
        keep = min(members, key=lambda m: (m[0], m[1] or 0))[1]
        for _, i in members:
            want[i, keep, len(members), keep == i] += 1
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in got) == want
    assert exact_duplicates.exact_duplicates(frame(spark, [])).count() == 0


def test_one_id_on_different_texts_loses_none(spark):
    texts = [(1, "a"), (1, "b"), (2, "a "), (3, "b")]
    got = exact_duplicates.exact_duplicates(frame(spark, texts)).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in got) == [(1, 1, 2, True), (1, 2, 2, False), (2, 2, 2, True), (3, 1, 2, False)]
    near = near_duplicates.near_duplicates(frame(spark, [*texts, (0, "b"), (4, "c")])).collect()
    kept = {r.doc_id for r in near if r.kept}
    assert len(near) == 6 and {"a", "b", "c"} == {t.strip() for i, t in [*texts, (0, "b"), (4, "c")] if i in kept}
    assert all(r.kept for r in near if r.doc_id == 1)


def test_large_groups_get_their_facts_in_many_tasks(spark):
    rows = spark.range(5000).select(F.when(F.col("id") < 4000, 0).when(F.col("id") < 4990, F.col("id")).alias("key"), "id")
    got = join_groups(rows, ["key"], ["id"], [F.count("*").alias("n"), F.max("id").alias("last")], "n > 1").collect()
    assert sorted((r.id, r.n, r["last"]) for r in got) == [(i, 4000, 3999) for i in range(4000)]


def jaccard(a, b):
    def terms(t):
        w = t.lower().split()
        return {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()

    return len(terms(a) & terms(b)) / len(terms(a) | terms(b))


def test_near_duplicates_join_edited_copies_only(spark):
    texts = []
    for base in range(12):
        w = words(base, 200).split()
        for copy in range(4):
            edited = list(w)
            if copy:
                edited[20 * copy] = f"changed{copy}"
            texts.append((base * 10 + copy, " ".join(edited)))
    texts += [(500, words(0, 40) + " " + words(77, 160)), (501, None), (502, ""), (503, "two words"), (504, "two words"), (None, "two words")]
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(frame(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in texts[:48]:
        assert jaccard(text, dict(texts)[i // 10 * 10]) >= 0.8
        assert (got[i].class_id, got[i].class_size, got[i].kept) == (i // 10 * 10, 4, i % 10 == 0)
    assert [got[i].class_id for i in (500, 501, 502, 503, 504, None)] == [500, 501, 502, 503, 503, None]
    assert near_duplicates.near_duplicates(frame(spark, [])).count() == 0


def test_pairs_at_the_threshold_are_linked(spark):
    """Plain similarity of 0.8 is enough, though the shared shingles are in all documents and weigh least."""
    shared = words(0, 166)
    texts = [(i, f"{shared} {words(i + 1, 20)}") for i in range(2)]
    assert 0.8 <= jaccard(texts[0][1], texts[1][1]) < 0.81
    texts += [(i, f"{shared} {words(i + 1, 1000)}") for i in range(2, 30)]
    got = near_duplicates.near_duplicates(frame(spark, texts)).collect()
    assert {r.doc_id: r.class_id for r in got} == {i: i if i > 1 else 0 for i in range(30)}


def test_pairs_on_a_shared_template_are_linked(spark):
    """Pairs at 0.82 on a template that makes all documents 0.75 alike; every band holds many of them."""
    template = words(0, 286)
    texts = [(i, f"{template} {words(1000 + i // 2, 15)} {words(2000 + i, 33)}") for i in range(600)]
    assert jaccard(texts[0][1], texts[1][1]) >= 0.8 > 0.78 > jaccard(texts[0][1], texts[2][1])
    got = near_duplicates.near_duplicates(frame(spark, texts)).collect()
    assert {r.doc_id: r.class_id for r in got} == {i: i - i % 2 for i in range(600)}


def test_fingerprints_estimate_similarity(spark):
    whole = words(5, 400).split()
    texts = [" ".join(whole), " ".join(whole[:300] + words(6, 100).split()), words(7, 400), None, "", " ".join(whole)]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string").withColumn("f", fingerprints.fingerprint("text"))
    f = {r.n: r.f for r in rows.collect()}
    assert f[0] == f[5] and f[3] == f[4] == "0" * 256
    pairs = spark.createDataFrame([(f[0], f[1]), (f[0], f[2]), (f[0], f[5]), (f[0], None)], "a string, b string")
    near, far, same, none = (r[0] for r in pairs.select(fingerprints.likeness("a", "b")).collect())
    assert abs(near - jaccard(texts[0], texts[1])) < 0.2 and far < 0.05 and same == 1 and none is None


def test_repeated_passages_go_but_their_first_copy_stays(spark):
    r = random.Random(3)
    pool = [words(i, r.choice([3, 20, 30, 60])) for i in range(12)]
    texts = [(i, "\n".join(r.choice(pool + [words(1000 + i, 9), ""]) for _ in range(r.randint(1, 9)))) for i in range(60)]
    lines = {i: [x for x in t.split("\n") if x] for i, t in texts}
    first, gone = {}, defaultdict(set)
    for i, found in lines.items():
        for a in range(len(found)):
            for b in range(a + 1, len(found) + 1):
                if sum(len(x.split()) for x in found[a:b]) >= 50 and first.setdefault(tuple(found[a:b]), (i, a)) != (i, a):
                    gone[i] |= set(range(a, b))
    got = {x.doc_id: x for x in line_dedup.without_repeated_lines(frame(spark, texts)).collect()}
    for i, found in lines.items():
        assert [x for x in got[i].text.split("\n") if x] == [x for n, x in enumerate(found) if n not in gone[i]]
        assert got[i].removed == len(gone[i])
    odd = line_dedup.without_repeated_lines(frame(spark, ODD)).collect()
    assert len(odd) == len(ODD) and {r.doc_id: r.removed for r in odd}[7] == 1 and {r.doc_id: r.text for r in odd}[1] is None
    assert line_dedup.without_repeated_lines(frame(spark, [])).count() == 0


@pytest.mark.parametrize("tiny", [0, 5])
def test_mix_meets_targets(spark, tiny):
    r = random.Random(4)
    texts = [(i, words(i, r.randint(1, 300))) for i in range(400)] + [(900, None), (901, "")]
    sources = {i: "abcd"[i % 4] if i >= tiny * 4 or i % 4 else "small" for i in range(400)} | {8: None, 9: None}
    docs = frame(spark, texts, sources)
    got = mixing.mix_sources(docs, mixing.weights_by_name(docs)).collect()
    assert {x.doc_id: x.size for x in got} == {i: len((t or "").split()) for i, t in texts}
    by = defaultdict(list)
    for x in got:
        assert 0 <= x.taken <= 3 * x.size
        by[x.source].append(x)
    names = sorted(n for n in by if n is not None) + [None]
    weight = {n: (5, 2, 1)[i % 3] for i, n in enumerate(names)}
    size = {n: sum(x.size for x in by[n]) for n in names}
    target, free, left = {}, set(names), sum(size.values())
    while free:  # cap, then share the excess again by weight
        share = {n: left * weight[n] / sum(weight[m] for m in free) for n in free}
        over = {n for n in free if share[n] > 3 * size[n]}
        target |= {n: 3 * size[n] for n in over} or share
        free, left = (free - over, left - sum(3 * size[n] for n in over)) if over else (set(), 0)
    for n in names:
        assert by[n][0].target == pytest.approx(target[n]) and by[n][0].source_size == size[n]
        assert abs(sum(x.taken for x in by[n]) - target[n]) <= max(0.02 * target[n], min(x.size for x in by[n] if x.size))
    again = mixing.mix_sources(docs.repartition(7), mixing.weights_by_name(docs)).collect()
    assert {x.doc_id: x.taken for x in got} == {x.doc_id: x.taken for x in again}


def test_mix_leaves_out_sources_without_weight(spark):
    docs = frame(spark, [(1, "a b"), (2, "c d"), (2, "c d")], {1: "x", 2: "y"})
    weights = spark.createDataFrame([("x", 1.0)], "source string, weight double")
    assert {(r.doc_id, r.taken) for r in mixing.mix_sources(docs, weights).collect()} == {(1, 2), (2, 0)}
    empty = frame(spark, [])
    assert mixing.mix_sources(empty, mixing.weights_by_name(empty)).count() == 0
    assert docs.select(F.sum(mixing.word_count(F.lit(None).cast("string")))).first()[0] == 0
