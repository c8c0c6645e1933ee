"""Languages, pieces, licences, archives and page text. All pages and texts are made up for the tests."""

import itertools
import random
import textwrap
import tracemalloc

import pyarrow as pa
import pytest
import sentencepiece
import zstandard
from pyspark.sql import functions as F

from ledgerline.llm import archives, language, licenses, license_texts, page_text, pieces
from ledgerline.session import new_work_dir


def test_language_of_held_out_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    got = language.document_languages(spark, sf01).join(docs, "doc_id").where("held_out and lang is not null")
    assert got.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_language_of_odd_texts(spark):
    labelled = spark.createDataFrame([("the cat and the dog", "en"), ("der hund und die katze", "de"), (None, "de"), ("x", None)],
                                     "text string, lang string")
    vectors = language.train(labelled)
    rows = spark.createDataFrame([(1, "The dog", 0.5), (2, "UND DIE", 0.5), (3, None, 0.5), (4, "12 !?", 0.5), (5, "", 0.5)],
                                 "n int, text string, score double")
    got = {r.n: r for r in language.identify(rows, vectors).collect()}
    assert [got[i].lang_pred for i in range(1, 6)] == ["en", "de", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in got.values()) and got[3].score == 0
    assert {r.lang_pred for r in language.identify(rows, {}).collect()} == {"und"}
    assert language.identify(rows.limit(0), vectors).count() == 0


def test_rare_language_is_learned_beside_a_common_one(spark):
    texts = [(f"the cat and the dog {i}", "en") for i in range(5000)] + [("der hund und die katze", "de")]
    vectors = language.train(spark.createDataFrame(texts, "text string, lang string"), most=20)
    assert set(vectors) == {"en", "de"}


def test_languages_are_compared_in_little_memory(spark):
    r = random.Random(1)
    texts = pa.array(["".join(r.choices("abcdefghijklmnopqrstuvwxyz ", k=2000)) for _ in range(2000)])
    vectors = language.train(spark.createDataFrame([("the cat and the dog", "en"), ("der hund und die katze", "de")], "text string, lang string"))
    compare = language.compared(vectors).func
    next(compare(iter([texts[:1]])))
    tracemalloc.start()
    found = list(compare(iter([texts])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [len(x) for x in found] == [2000] and peak < 120e6


def test_pieces_equal_the_library_and_decode_to_the_text(spark):
    vocabulary = pieces.load_vocabulary(pieces.model_path())
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.model_path())
    r = random.Random(1)
    texts = ["", " ", "  a  b\n\tz", "a" * 3000, "thethethe the", "é漢\U0001F600 x", "<s> </s>", "no\x00pe"]
    texts += ["".join(r.choice("abetinor  .,\n-=01é漢") for _ in range(40)) for _ in range(500)]
    rows = spark.createDataFrame([*enumerate(texts), (-1, None)], "token_ids int, text string").withColumnRenamed("token_ids", "n")
    got = {x.n: x for x in pieces.decode_ids(pieces.encode_texts(rows, vocabulary), vocabulary, text_col="back").collect()}
    for i, text in enumerate(texts):
        assert got[i].token_ids == library.encode(text) and got[i].back == text and got[i].n_tokens == len(got[i].token_ids)
    assert got[-1].token_ids is None and got[-1].back is None
    assert pieces.encode_texts(rows.limit(0), vocabulary).count() == 0


def test_unigram_pieces_have_the_best_score():
    r = random.Random(2)
    parts = ["a", "b", "c", "ab", "bc", "abc", "ca", "cab", "bca"]
    scores = [-r.random() * len(p) for p in parts]
    vocabulary = pieces.Vocabulary(parts, scores, [True] * len(parts), [], kind="unigram")
    for _ in range(50):
        word = "".join(r.choice("abc") for _ in range(r.randint(1, 7)))
        splits = ([word[a:b] for a, b in itertools.pairwise((0, *cuts, len(word)))]
                  for n in range(len(word)) for cuts in itertools.combinations(range(1, len(word)), n))
        best = max(sum(scores[parts.index(p)] for p in s) for s in splits if all(p in parts for p in s))
        ids = vocabulary.encode_word(word)
        assert "".join(parts[i] for i in ids) == word and sum(scores[i] for i in ids) == pytest.approx(best)


def test_licenses_despite_spelling_and_copyright_lines(spark):
    mit = license_texts.TEXTS["MIT"]
    texts = [f"The MIT Licence\nCopyright (c) 2020 Someone\n\n{mit}", f"MIT License\n\n© 2021 A. Body\n{mit.upper()}",
             "Some prose.\nReleased under the MIT licence!\nMore. ", "Licensed under CC BY-NC 4.0.", mit + " except on Sundays",
             None, "", "Copyright 2020"]
    rows = spark.createDataFrame([*enumerate(texts), (None, mit)], "doc_id long, text string").withColumn("digest", F.lit(1))
    got = {r.doc_id: (r.licenses, r.whole_text) for r in licenses.licenses(rows, licenses.known_licenses(spark)).collect()}
    assert got[0] == got[1] == (["MIT"], True) and got[2] == (["MIT"], False) and got[3] == (["CC-BY-NC-4.0"], True)
    assert all(got[i] == ([], False) for i in (4, 5, 6, 7, None))
    assert licenses.licenses(rows.limit(0), licenses.known_licenses(spark)).count() == 0


def test_whole_license_texts_however_their_lines_break(spark):
    names = list(license_texts.TEXTS)
    texts = []
    for name in names:
        parts = license_texts.TEXTS[name].split("\n\n")
        wrapped = [p if "Copyright (C)" in p else textwrap.fill(p, 61, break_on_hyphens=False, break_long_words=False) for p in parts]
        texts += [license_texts.TEXTS[name], "Copyright (c) 2020 Someone\nAll rights reserved.\n\n" + "\n\n".join(wrapped)]
    texts += ["Licensed under the GNU Lesser General Public License, version 2.1", "Released under the BSD 3-clause licence."]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.licenses, r.whole_text) for r in licenses.licenses(rows, licenses.known_licenses(spark)).collect()}
    assert [got[i] for i in range(len(texts))] == [([n], True) for n in [*(n for n in names for _ in (0, 1)), "LGPL-2.1", "BSD-3-Clause"]]


def test_archives_give_back_every_record(spark):
    r = random.Random(5)
    pages = [(i, f"http://h/{i} x", "".join(r.choice("abcé\r\n") for _ in range(r.choice([0, 50, 5000])))) for i in range(80)]
    pages += [(100, None, None), (101, "u\r\nWARC-Type: x", pages[1][2]), (102, "u", pages[1][2]), (102, "u", pages[1][2]), (None, "u", "z")]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("path", F.lit(3))
    index = archives.write_archives(rows, new_work_dir(spark, "archives"), frame_bytes=20_000)
    got = archives.read_archives(index).collect()
    assert len(got) == len(pages)
    last = {}
    for i, _, text in pages:
        if i is not None:
            last[text or ""] = max(i, last.get(text or "", i))
    texts = {i: t or "" for i, _, t in pages}
    for x in got:
        text = texts[x.id].encode()
        assert (x.payload_bytes, x.payload_digest) == (len(text), archives.payload_digest(text))
        expected = None if x.id is None or last[texts[x.id]] == x.id else last[texts[x.id]]
        assert x.refers_to == expected and x.record_type == ("response" if expected is None else "revisit")
        assert expected is not None or bytes(x.payload) == text
    entry = index.where("id = 7").first()
    assert archives.read_record(entry)["id"] == 7
    with open(entry.path.removeprefix("file:"), "rb") as file:
        stream = zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read()
    assert stream.startswith(b"WARC/1.1") and len(archives.frames(entry.path)) >= 1
    assert archives.read_archives(archives.write_archives(rows.limit(0), new_work_dir(spark, "archives"))).count() == 0


PAGE = """<!DOCTYPE html><head><title>No</title><script>var a="</p><article>no";</script></head><body class="has-sidebar">
<header>no</header><nav><ul><li>no</ul></nav><div class="ad-box">no<div>no</div>no</div><article class="post"><h1>A &amp; B</h1>
<p>one<b>two</b>  three<br>four<p class="share">no<p>five &lt;b&gt; &copy 6<aside>no<p>no</aside><form>no</form>
<!-- no --><section id="comments"><article>no</article></section><p>last</article><footer>no</footer>"""


def test_page_text(spark):
    shared = "<div>Read our other stories about gardens and many more things</div>"
    own = "<p>This page alone tells of %s and of nothing else at all</p>"
    pages = [(1, "http://a/1", PAGE), (2, "http://b/1", shared + own % "roses"), (3, "http://b/2", shared + own % "tulips"),
             (4, "http://c/1", shared), (5, None, None), (6, "http://a/2", "<article>cut <b"), (None, "http://b/3", shared),
             (7, "http://a/3", "<main><p>x</p></main><p>y"), (8, "http://d/1", shared), (9, "http://d/2", shared)]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("host", F.lit(1))
    got = {r.page_id: r.text for r in page_text.main_text(rows).collect()}
    assert got[1] == "A & B onetwo three four five <b> © 6 last"
    assert got[2] == "This page alone tells of roses and of nothing else at all"
    whole = "Read our other stories about gardens and many more things"
    assert got[4] == got[8] == got[9] == got[None] == whole
    assert (got[5], got[6], got[7]) == ("", "cut", "x")
    assert page_text.main_text(rows.limit(0)).count() == 0


def test_story_in_the_main_element_beside_teasers(spark):
    teaser = "<article>Read our other story about gardens and many more things</article>"
    story = "<main><div><p>The story of %s is told here at some length</p><p>and it has a second part as well</p></div>%s</main>"
    pages = [(i, f"http://a/{i}", story % (name, teaser)) for i, name in enumerate(("roses", "tulips"))]
    pages.append((2, "http://b/2", story % ("herbs", "<article>Short teaser</article>")))
    got = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got[0].startswith("The story of roses is told here") and got[1].startswith("The story of tulips is told here")
    assert "gardens" not in got[0] + got[1]
    assert got[2] == "The story of herbs is told here at some length and it has a second part as well Short teaser"


def test_ids_made_from_headings_stay_in_the_article():
    page = """<article><h2 id="search-for-meaning">Search for meaning</h2><section id="related-work"><p>Others</p></section>
<div class="related-posts">no</div><div class="share">no</div><section id="comments">no</section><p id="notice-of-change">last</p></article>"""
    assert page_text.page_blocks(page).texts == ["Search for meaning", "Others", "last"]


def test_archives_keep_both_payloads_of_one_id(spark):
    pages = spark.createDataFrame([(1, "u", "a"), (1, "u", "b"), (5, "u", "a")], "page_id long, url string, html string")
    got = archives.read_archives(archives.write_archives(pages, new_work_dir(spark, "archives"))).collect()
    assert sorted((r.id, r.refers_to or 0, bytes(r.payload or b"")) for r in got) == [(1, 0, b"b"), (1, 5, b""), (5, 0, b"a")]
