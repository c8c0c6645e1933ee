"""Main text of web pages.

Markup decides where it can: text inside articles and the main element counts, text
inside menus, forms, adverts and the like does not. The article that holds the story
is kept whole. Of the other blocks a page keeps what its host does not repeat: blocks
of all pages of a host form one sequence, and runs of blocks that recur on another
page are teasers or boilerplate.
"""

from __future__ import annotations

import hashlib
import html
import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.batches import text_slices
from ledgerline.llm.repeated_runs import covered, repeated_runs, shortest_runs

#: Words that a repeated run of blocks has at least.
BOILERPLATE_WORDS = 8

#: Elements whose content is never text of the page.
UNREAD = "script|style|noscript|template|iframe|textarea|select|svg|math|object|canvas|title"
TAG = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<(?:{UNREAD})\b(?P<raw>)|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<more>(?:[^"'>]++|"[^"]*"|'[^']*')*+)>"""
    r"""|<[a-z/!?][^>]*(?:>|\Z)""", re.I | re.S)
RAW_END = {name: re.compile(rf"</{name}\s*>", re.I) for name in UNREAD.split("|")}
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
             "strike strong sub sup time tt u var wbr img".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements, and first or last words of class, id and role names, that mark what is not part of an article.
ASIDE = set("nav footer aside form button dialog menu".split())
ASIDE_NAMES = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner menu nav navbar navigation breadcrumb "
    "breadcrumbs sidebar footer contentinfo complementary search comment comments respond disqus notice notices cookie "
    "cookies consent gdpr newsletter subscribe signup popup modal share sharing social related widget masthead form".split())
#: Words that form compounds with these, such as related-posts. Inside a story other compounds are names of its own parts.
PARTS = set("area articles bar block box button buttons container content group icons inline item items links list post posts "
            "section slot stories thread top bottom unit wrap wrapper".split())
#: Ids of sections that hold what readers wrote. Other ids of sections, and all of headings, are made from headings.
DISCUSSION = set("comment comments respond disqus disqus_thread".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def _is_aside(name: str, more: str, in_article: bool, in_main: bool) -> bool:
    if name in ASIDE or name == "header" and not in_article:
        return True
    if name in ("html", "body", "main") or not more:
        return False
    for attribute, *found in NAMES.findall(more):
        for word in "".join(found).lower().split():
            parts = re.split(r"[-_]+", word)
            if in_article or in_main or name == "article":
                from_heading = attribute.lower() == "id" and (name in HEADINGS or name == "section" and word not in DISCUSSION)
                if not from_heading and (word in DISCUSSION or not ASIDE_NAMES.isdisjoint(parts) and all(
                        p in ASIDE_NAMES or p in PARTS or p.isdigit() for p in parts)):
                    return True
            elif parts[0] in ASIDE_NAMES or parts[-1] in ASIDE_NAMES and parts[0] not in ("has", "with", "no"):
                return True
    return False


#: Places of blocks outside of articles; articles are numbered from 1.
ELSEWHERE, MAIN = -1, 0


@dataclass
class Blocks:
    """Blocks of a page in order and where they stand: in which article, in the main element, or elsewhere."""

    texts: list[str] = field(default_factory=list)
    places: list[int] = field(default_factory=list)

    def loose(self) -> list[int]:
        """Blocks that go if the host repeats them: all but those of the longest article, if no longer main text stands beside it."""
        words: dict[int, int] = {}
        for text, place in zip(self.texts, self.places):
            words[place] = words.get(place, 0) + len(text.split())
        story = max((p for p in words if p > MAIN), key=words.get, default=None)
        if story is not None and words[story] < words.get(MAIN, 0):
            story = None
        return [i for i, place in enumerate(self.places) if place != story]

    def text(self, repeated: set[int]) -> str:
        """Blocks of articles and the main element, or all if there are none, without repeated ones unless all are."""
        chosen = [i for i, place in enumerate(self.places) if place != ELSEWHERE] or range(len(self.texts))
        return " ".join(self.texts[i] for i in [i for i in chosen if i not in repeated] or chosen)


def page_blocks(page: str) -> Blocks:
    """Split a page into blocks of text, with references decoded and white space squeezed.

    Tags may be missing or out of order: an excluded element ends with its own end
    tag, with that of the article around it, or, for a paragraph, with the next one.
    """
    out, waiting = Blocks(), []
    depth = {"article": 0, "main": 0}
    articles = 0
    skipped, level, inner = "", 0, 0  # element left out, how deep it nests in itself, articles open inside it
    at = 0

    def close():
        if waiting:
            block = " ".join(html.unescape("".join(waiting)).split())
            waiting.clear()
            if block:
                out.texts.append(block)
                out.places.append(articles if depth["article"] else MAIN if depth["main"] else ELSEWHERE)

    while True:
        tag = TAG.search(page, at)
        if not skipped:
            waiting.append(page[at:tag.start() if tag else len(page)])
        if not tag:
            close()
            return out
        at = tag.end()
        if tag["raw"] is not None:
            end = RAW_END[tag[0][1:].lower()].search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag["name"] is None:
            continue
        name, ends = tag["name"].lower(), tag["end"] == "/"
        if skipped:
            if name in depth and name != skipped:
                if not ends or inner or not depth[name]:
                    inner += -1 if ends and inner else not ends
                    continue
                skipped = ""
            elif name == skipped == "p" and not ends:
                skipped = ""
            elif name == skipped:
                level += -1 if ends else 1
                skipped = skipped if level else ""
                continue
            else:
                continue
        if name not in INLINE:
            close()
        if not ends and name not in VOID and _is_aside(name, tag["more"], depth["article"] > 0, depth["main"] > 0):
            close()
            skipped, level, inner = name, 1, 0
        elif name in depth:
            articles += name == "article" and not ends and not depth[name]
            depth[name] = max(0, depth[name] + (-1 if ends else 1))


def _host_blocks(pages: DataFrame, least: int) -> DataFrame:
    """Loose blocks, as ``repeated_runs`` takes them; blocks of different hosts never equal."""
    def split(batches):
        for part in text_slices(batches, "html"):
            rows = []
            for doc, host, page in zip(*(part.column(c).to_pylist() for c in ("id", "host", "html"))):
                found = page_blocks(page)
                blocks = [found.texts[i] for i in found.loose()]
                ahead, back = shortest_runs(np.array([len(b.split()) for b in blocks], np.int64), least)
                rows += [(doc, i, hashlib.blake2b(f"{host}\n{b}".encode("utf-8", "surrogatepass"), digest_size=16).digest(), int(x), int(y))
                         for i, (b, x, y) in enumerate(zip(blocks, ahead, back))]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    zip(*rows), (pa.int64(), pa.int32(), pa.binary(), pa.int32(), pa.int32()))], ["doc", "at", "key", "ahead", "back"])

    return pages.mapInArrow(split, "doc long, at int, key binary, ahead int, back int")


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
              least: int = BOILERPLATE_WORDS) -> DataFrame:
    """Main text of every page: its blocks in order, joined by one space.

    Returns one row per row of ``pages``: the id, the URL and ``text``, which is empty if there is none.

    * Articles and the main element win over the rest of the page.
    * The longest article is kept whole, unless the main element holds more text beside it.
    * Other blocks are kept if no other page of the host repeats them in runs of ``least`` words
      or more; if nothing would be left, the page is a copy and keeps them all.
    * A null page counts as empty. Pages without a URL share one host.
    * Rows that repeat an id count as one page. A row without an id is never compared with others.
    * Other columns, whatever their names, are ignored. An empty table gives an empty result.
    """
    host = F.regexp_extract(F.lower(F.coalesce(url_col, F.lit(""))), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(html_col, F.lit("")).alias("html"), host.alias("host"))
    runs = repeated_runs(_host_blocks(rows.where("id is not null").select("id", "host", "html"), least))
    boilerplate = covered(runs.where("elsewhere")).withColumnRenamed("doc", "id")

    @F.pandas_udf("string")
    def extract(texts: pd.Series, repeated: pd.Series) -> pd.Series:
        def text(page, gone):
            blocks = page_blocks(page)
            if gone is None:
                return blocks.text(set())
            loose = blocks.loose()
            return blocks.text({loose[i] for i in gone})

        return pd.Series([text(page, gone) for page, gone in zip(texts, repeated)], dtype=object)

    return rows.join(boilerplate, "id", "left").select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), extract("html", "lines").alias("text"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every crawled page and its length."""
    return main_text(spark.read.parquet(f"{base_dir}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
