"""Finding licences by a digest of their canonical text.

Whole texts, and each line on its own, are brought to a canonical form: lower
case, no punctuation, no copyright lines, one spelling for equivalent wordings.
Their digests are then looked up among those of known licences and notices.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.license_texts import TEXTS, editions

#: Wordings that mean the same in a licence, and the one that stands for them.
EQUIVALENT = {
    "licence": "license", "copyright owner": "copyright holder", "copyright holders": "copyright holder",
    "organisation": "organization", "favour": "favor", "whilst": "while",
    "gnu general public license": "gpl", "gnu gpl": "gpl",
    "gnu lesser general public license": "lgpl", "gnu lgpl": "lgpl", "creative commons": "cc",
    "this work is licensed": "licensed", "this project is licensed": "licensed", "this software is licensed": "licensed",
    "released under": "licensed under", "distributed under": "licensed under", "available under": "licensed under",
    "under the terms of": "under", "under the ": "under ", "version ": "v",
}
#: The same for signs, which count before punctuation is taken out.
SIGNS = {"&": " and ", "https://": "http://", "v.": "v"}
#: Lines that state a copyright; sentences of a licence that go on with one of the words listed are none.
COPYRIGHT = (r"(?m)^[^\p{L}\p{N}\n]*(copyright\b(?!\W+(?:holders?|owners?|ownership|notices?|licen[sc]e|law|line|disclaimer|interest|on"
             r"|permission|patent|statement|also|like|those|treaty|are|if|doctrines|the (?:software|library|program))\b)"
             r"|©|\(c\)(?! you must| under patent)|all rights reserved\b).*$")

#: One-line notices of each licence.
NOTICES = {
    "MIT": ["Licensed under the MIT License."],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "GPL-2.0": ["Licensed under the GNU General Public License, version 2.", "Licensed under the GPL version 2.0."],
    "GPL-3.0": ["Licensed under the GNU General Public License, version 3.", "Licensed under the GPL version 3.0."],
    "MPL-2.0": ["Licensed under the Mozilla Public License, version 2.0."],
    "ISC": ["Licensed under the ISC License."],
    **{f"LGPL-{version}": [f"Licensed under the GNU Lesser General Public License, version {written}.",
                           f"Licensed under the LGPL version {version}."]
       for version, written in (("2.1", "2.1"), ("3.0", "3"))},
    **{f"BSD-{n}-Clause": [f"Licensed under the BSD {n}-Clause License.", f"Licensed under the {n}-Clause BSD License.",
                           f"Licensed under the {name} BSD License."] for n, name in ((2, "Simplified"), (3, "New"))},
    **{f"CC-{kind}-{version}": [f"Licensed under CC {kind} {version}.", f"Licensed under a CC {kind} {version} license."]
       for kind, version in product(("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"), ("3.0", "4.0"))},
}


def _lines(text: Column) -> Column:
    """Lines of a text without case, punctuation and copyright lines; those without a letter or digit are left out."""
    text = F.regexp_replace(F.lower(text), COPYRIGHT, "")
    for sign, chosen in SIGNS.items():
        text = F.replace(text, F.lit(sign), F.lit(chosen))
    lines = F.split(F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " "), "\n")
    return F.filter(F.transform(lines, lambda x: F.trim(x)), lambda x: x != "")


def _units(lines: Column) -> Column:
    """The whole text, then its lines if there are several, in chosen wordings.

    The whole is joined before wordings are replaced, so that it does not matter where its lines break.
    """
    text = F.concat_ws("\n", F.array_join(lines, " "), F.when(F.size(lines) > 1, F.array_join(lines, "\n")))
    for wording, chosen in EQUIVALENT.items():
        text = F.replace(text, F.lit(wording), F.lit(chosen))
    return F.when(F.size(lines) > 0, F.split(text, "\n"))


def _digests(rows: DataFrame) -> DataFrame:
    """Replace ``text`` by ``at`` and ``digest``: at 0 that of the whole canonical text, then those of its lines if there are several."""
    return (rows.withColumn("lines", _lines(F.col("text"))).drop("text").withColumn("units", _units(F.col("lines"))).drop("lines")
            .select("*", F.posexplode("units").alias("at", "unit")).drop("units")
            .withColumn("digest", F.sha2("unit", 256)).drop("unit"))


def known_licenses(spark: SparkSession) -> DataFrame:
    """``license`` and ``digest`` of every known text and notice, a few dozen rows."""
    texts = [(name, text) for name in TEXTS for text in editions(name)]
    rows = texts + [(n, t) for n, texts in NOTICES.items() for t in texts]
    known = spark.createDataFrame(rows, "license string, text string")
    return _digests(known).where("at = 0").select("license", "digest").distinct()


def licenses(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences that each document consists of or names on a line.

    Returns one row per row of ``docs``: the id, ``licenses`` (names in order, empty if
    none) and ``whole_text`` (the text as a whole is a known licence or notice).

    * Null, empty and blank texts have none. A licence found several times is listed once.
    * Rows that repeat an id share what is found in any of them; a row without an id has none.
    * Other columns, whatever their names, are ignored. An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = (_digests(rows.where("id is not null")).join(known, "digest").groupBy("id")
             .agg(F.array_sort(F.collect_set("license")).alias("licenses"), (F.min("at") == 0).alias("whole_text")))
    return rows.select("id").join(found, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"),
        F.coalesce("whole_text", F.lit(False)).alias("whole_text"))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences that each corpus document consists of or names on a line."""
    return licenses(spark.read.parquet(f"{base_dir}/documents.parquet"), known_licenses(spark))
