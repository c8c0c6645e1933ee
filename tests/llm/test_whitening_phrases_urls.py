"""Whitening, phrase mining and URL filters against plain Python. All rows are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerline.llm import collocations, whitening
from ledgerline.llm.bidiagonal import principal_directions

RNG = np.random.default_rng(5)


@pytest.mark.parametrize("matrix", [
    RNG.normal(size=(200, 24)) * np.logspace(0, -7, 24),
    np.diag([3.0, 3, 3, 2, 2, 1]),
    np.linalg.qr(RNG.normal(size=(90, 30)))[0] * np.repeat([5.0, 1.0], 15),
    RNG.normal(size=(7, 24)),
    np.hstack([RNG.normal(size=(50, 4)), np.zeros((50, 2)), np.ones((50, 2))]),
    np.ones((3, 1)), np.zeros((4, 3)), np.zeros((0, 3))])
def test_directions_equal_singular_vectors(matrix):
    values, vectors = principal_directions(matrix, 20)
    want = np.linalg.svd(matrix, compute_uv=False) ** 2
    want = want[want > 1e-24 * want.max(initial=0)][:20]
    assert values == pytest.approx(want, rel=1e-12)
    assert vectors.T @ vectors == pytest.approx(np.eye(len(want)), abs=1e-11)
    assert matrix.T @ (matrix @ vectors) == pytest.approx(vectors * values, abs=1e-12 * max(want.max(initial=0), 1e-300))


def test_whitened_embeddings_equal_eigenvectors(spark, tmp_path):
    vectors = (RNG.normal(size=(300, 5)) @ RNG.normal(size=(5, 5))).round(3).tolist()
    odd = [None, [None, 1.0, 1.0, 1.0, 1.0], [float("nan"), 1.0, 1.0, 1.0, 1.0], [float("inf")] * 5, [1.0], []]
    rows = [(i, v, 0) for i, v in enumerate(vectors + [vectors[0]] + odd)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int").repartition(7).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitening.whitened_embeddings(spark, str(tmp_path), 4).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(np.array(vectors + [vectors[0]], np.float32).astype(float) * 64).astype(np.int64) + 1_000_000
    centred = x - x.mean(axis=0)
    variance, axes = np.linalg.eigh(centred.T @ centred / 301)
    assert len(got) == 301 * 4 and set(got["n"]) == {301} and got["identity_error"].max() < 1e-9
    assert got["deviation"].to_numpy().reshape(-1, 4)[:, 0].tolist() == ((301 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert got["explained"][:4].tolist() == pytest.approx((variance[::-1] / variance.sum())[:4].tolist())
    want = (centred @ axes / np.sqrt(variance))[:, ::-1][:, :4]
    assert np.abs(got["whitened"].to_numpy().reshape(-1, 4)) == pytest.approx(np.abs(want), abs=1e-7)


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0], [1.0, 2.0]]])
def test_embeddings_that_do_not_vary_have_no_components(spark, tmp_path, vectors):
    spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>").write.parquet(
        f"{tmp_path}/embeddings.parquet")
    assert whitening.whitened_embeddings(spark, str(tmp_path)).count() == 0


def phrases_by_hand(docs, least, cover, most):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        longer = [(p, n) for p, n in f.items() if len(p) == 3 and n >= least]
        rows = []
        for p, a in f.items():
            if len(p) > 1 and a >= least and not any(p in (q[:2], q[1:]) and 100 * n >= cover * a for q, n in longer):
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:most])]
    return sorted(out)


@pytest.mark.parametrize("vocabulary", [collocations.VOCABULARY, 4])
def test_collocations_equal_a_count_by_hand(spark, vocabulary):
    draw = random.Random(3)
    words = ["new", "York", "CITY", "of", "é", "É", "a" * 120, "x\u00a0y", "the", "b"]
    texts = [draw.choice([" ", "\t "]).join(draw.choices(words, [9, 8, 7, 5, 3, 2, 2, 2, 9, 1], k=draw.randint(0, 40)))
             .replace("b ", draw.choice(".,;:!?\n\x0b\x0c\r")) for _ in range(300)]
    docs = [(draw.choice(["en", "de", None, "und"]), t, 1) for t in texts] + [("en", None, 1), ("en", "new york " * 500, 1), ("xx", "", 1)]
    frame = spark.createDataFrame(docs, "lang string, text string, n int").repartition(5)
    got = collocations.collocations(frame, least=5, cover=30, most=25, vocabulary_size=vocabulary)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == phrases_by_hand([d[:2] for d in docs], 5, 30, 25)
    assert collocations.collocations(frame.limit(0)).count() == 0


def test_tiles_count_every_pair():
    left, right = RNG.zipf(1.3, 60_000) % 5000, RNG.zipf(1.3, 60_000) % 3000
    at, lefts, rights, counts = collocations.tally(left, right)
    assert (lefts[at] == left).all() and (rights[at] == right).all()
    assert dict(zip(zip(lefts.tolist(), rights.tolist()), counts.tolist())) == Counter(zip(left.tolist(), right.tolist()))


def test_long_texts_are_cut_between_pieces(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(collocations, "_RUN_BYTES", 10)
    text = "one two three four five six. seven\n" * 3 + "eight nine"
    batch = pa.RecordBatch.from_pydict({"lang": ["en"], "text": [text]})
    found = [(w, l) for _, words, linked in collocations.word_runs([batch]) for w, l in zip(words.to_pylist(), linked)]
    assert [w for w, _ in found] == text.replace(".", "").split()
    assert [w for w, linked in found if not linked] == ["six", "seven"] * 3 + ["nine"]
