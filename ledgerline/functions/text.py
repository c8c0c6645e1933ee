"""Text and scalar helpers: lenient dates, labels, credit blends, tier names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO date, optionally followed by a space and a time of day.
ISO_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$"


def lenient_date(text: Column) -> Column:
    """Date of an ISO ``yyyy-MM-dd`` text (time of day allowed); anything else is null.

    Impossible dates such as ``2019-02-30`` or ``0000-00-00`` are null as well.
    """
    return F.when(text.rlike(ISO_DATE_TEXT), F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))


def is_bad_date_text(text: Column) -> Column:
    """True for a non-empty text that does not read as a date."""
    return text.isNotNull() & (text != "") & lenient_date(text).isNull()


def code_label(code: Column, text: Column) -> Column:
    """``code - text`` with null parts empty, so a missing match gives ``' - '``."""
    return F.concat(F.coalesce(code.cast("string"), F.lit("")), F.lit(" - "), F.coalesce(text, F.lit("")))


def blended_score(a: Column, b: Column, truncate: bool = False) -> Column:
    """Mean of two scores, or the one present.

    ``truncate=True`` rounds the mean of two scores toward zero, as integer
    division in the source database does.
    """
    both = (a + b) / F.lit(2.0)
    if truncate:
        total = (a + b).cast("long")
        both = F.when(total >= 0, F.floor(total / 2)).otherwise(F.ceil(total / 2)).cast("double")
    return F.coalesce(both, a.cast("double"), b.cast("double"))


def is_in_ci(c: Column, values) -> Column:
    """Membership ignoring case and trailing spaces, as the source database compares."""
    return F.upper(F.rtrim(c)).isin([v.upper().rstrip() for v in values])


def word_initcap(c: Column) -> Column:
    """Upper-case the first letter of each word and lower-case the rest, where a word
    is a run of letters and digits (any other character separates words)."""
    chars = F.split(F.lower(c), "")
    capped = F.transform(
        chars,
        lambda ch, i: F.when((i == 0) | ~F.get(chars, i - 1).rlike(r"^[\p{L}\p{N}]$"), F.upper(ch))
        .otherwise(ch))
    return F.when(c.isNotNull(), F.array_join(capped, ""))


def standardize_tier(tier: Column) -> Column:
    """Product tier normalised to its family name, e.g. 'Gold - Tier 1' -> 'Gold'.

    Lower-case; keep the first run of non-digits (null if none); trim; drop the
    'tier' marker and dashes in the fixed replacement order; right-trim; capitalise
    each word.
    """
    run = F.regexp_extract(F.lower(tier), r"[^0-9]+", 0)
    run = F.when(run != "", run)
    s = F.trim(run)
    s = F.replace(s, F.lit(" - "), F.lit("-"))
    s = F.replace(s, F.lit(" -"), F.lit(""))
    s = F.replace(s, F.lit("tier"), F.lit(""))
    s = F.replace(s, F.lit("-"), F.lit(" "))
    s = F.rtrim(s)
    return word_initcap(s)
