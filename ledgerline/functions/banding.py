"""Banding: map a numeric column to a label (and optionally a rank) by edges.

``band`` builds one CASE expression, so banding stays inside whole-stage code
generation. Presets hold the report bands; their edges and labels are data, so a
report can be re-banded without code changes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Bands:
    """Contiguous intervals between ``edges`` with one label per interval.

    ``closed='left'`` gives [e_i, e_i+1); ``'right'`` gives (e_i, e_i+1].
    ``None`` as the first or last edge means unbounded. Values outside all
    intervals give ``outside`` and a null input gives ``null_label``.
    """

    edges: tuple
    labels: tuple
    closed: str = "left"
    ranks: tuple | None = None
    null_label: str | None = None
    outside: str | None = None

    def __post_init__(self):
        if len(self.labels) != len(self.edges) - 1:
            raise ValueError("need one label per interval")
        if self.ranks is not None and len(self.ranks) != len(self.labels):
            raise ValueError("need one rank per label")


def _conditions(c: Column, bands: Bands):
    for i, _ in enumerate(bands.labels):
        lo, hi = bands.edges[i], bands.edges[i + 1]
        parts = []
        if bands.closed == "left":
            if lo is not None:
                parts.append(c >= F.lit(lo))
            if hi is not None:
                parts.append(c < F.lit(hi))
        else:
            if lo is not None:
                parts.append(c > F.lit(lo))
            if hi is not None:
                parts.append(c <= F.lit(hi))
        cond = F.lit(True)
        for p in parts:
            cond = cond & p
        yield i, cond


def band(c: Column, bands: Bands) -> Column:
    """Label of the interval holding ``c``."""
    expr = F.when(c.isNull(), F.lit(bands.null_label))
    for i, cond in _conditions(c, bands):
        expr = expr.when(cond, F.lit(bands.labels[i]))
    return expr.otherwise(F.lit(bands.outside))


def band_rank(c: Column, bands: Bands) -> Column:
    """Rank of the interval holding ``c``; null outside or for null input."""
    if bands.ranks is None:
        raise ValueError("bands have no ranks")
    expr = F.when(c.isNull(), F.lit(None).cast("int"))
    for i, cond in _conditions(c, bands):
        expr = expr.when(cond, F.lit(bands.ranks[i]))
    return expr.otherwise(F.lit(None)).cast("int")


# Delinquency band on calendar days behind (left-closed).
DELINQUENCY = Bands(
    edges=(-1, 4, 15, 30, 60, 90, 120, 150, 180, None),
    labels=("0-3", "4-14", "15-29", "30-59", "60-89", "90-119", "120-149", "150-179", "180+"),
    ranks=(1, 2, 3, 4, 5, 6, 7, 8, 9),
)

# Fine and coarse annual revenue bands (left-closed); null revenue is its own label.
REVENUE = Bands(
    edges=(None, 120000, 175000, 200000, 500000, 1000000, 2000000, 5000000, 10000000, None),
    labels=("0-119K", "120-174K", "175-199K", "200-499K", "500-999K", "1-2M", "2-5M", "5-10M", ">=10M"),
    null_label="No Rev Info",
)
REVENUE_COARSE = Bands(
    edges=(None, 175000, 200000, None),
    labels=("0-174K", "175-199K", "200K+"),
    null_label="No Rev Info",
)

# Years in business (right-closed): 0 and below, one band per year to 9, then
# five-year bands to 49, 50-99 and 100+.
YEARS_IN_BUSINESS = Bands(
    edges=(None, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 14, 19, 24, 29, 34, 39, 44, 49, 99, None),
    labels=("0", "1", "2", "3", "4", "5", "6", "7", "8", "9", "10-14", "15-19", "20-24", "25-29",
            "30-34", "35-39", "40-44", "45-49", "50-99", "100+"),
    closed="right",
    null_label="No Info",
)

# Credit score bands 50 points wide from 400 to 899 (left-closed), ranked 1-10.
CREDIT_EDGES = tuple(range(400, 901, 50))
CREDIT = Bands(
    edges=CREDIT_EDGES,
    labels=tuple(f"{lo}-{lo + 49}" for lo in CREDIT_EDGES[:-1]),
    ranks=tuple(range(1, 11)),
)

# Credit bands of the published write-off procedure: each band takes scores above
# the previous edge up to its own lower edge, so 400 or less is '400-449',
# (400, 450] is '450-499', ..., (800, 850] is '850-899' and above 850 has none.
CREDIT_SHIFTED = Bands(
    edges=(None,) + CREDIT_EDGES[:-1],
    labels=CREDIT.labels,
    closed="right",
    ranks=tuple(range(1, 11)),
)

# Loan amount bands of 50K over [0, 850K); the rank descends from 17 to 1.
LOAN_AMOUNT_EDGES = tuple(range(0, 850001, 50000))
LOAN_AMOUNT = Bands(
    edges=LOAN_AMOUNT_EDGES,
    labels=tuple(f"${lo // 1000}-{lo // 1000 + 49}K" for lo in LOAN_AMOUNT_EDGES[:-1]),
    ranks=tuple(range(17, 0, -1)),
)

# Term bands on whole months (left-closed); [0, 4) is labelled '1-3'.
TERM = Bands(
    edges=(0, 4, 7, 10, 13, 16, 19, None),
    labels=("1-3", "4-6", "7-9", "10-12", "13-15", "16-18", ">18"),
    ranks=(1, 2, 3, 4, 5, 6, 7),
)

# The published procedure tests '> 19' for the last band, so 19 has none.
TERM_LITERAL = Bands(
    edges=(0, 4, 7, 10, 13, 16, 19, 20, None),
    labels=("1-3", "4-6", "7-9", "10-12", "13-15", "16-18", None, ">18"),
    ranks=(1, 2, 3, 4, 5, 6, None, 7),
)

# Loan and offer size bands of the sales funnel (left-closed), ranked 1-4.
DEAL_SIZE = Bands(
    edges=(None, 100000, 200000, 350000, None),
    labels=("0-99K", "100-199K", "200-349K", "350K+"),
    ranks=(1, 2, 3, 4),
)


def credit_hours_group(credits: Column) -> Column:
    """Credit-hour groups, bounds included; other values (17 too) are the text 'NA'."""
    return (F.when(credits.isNull(), F.lit(None).cast("string"))
            .when(credits.between(4, 9), "very low credits")
            .when(credits.between(10, 14), "low credits")
            .when(credits.between(15, 16), "medium credits")
            .when(credits.between(18, 20), "high credits")
            .otherwise("NA"))
