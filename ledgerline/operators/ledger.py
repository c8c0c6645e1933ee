"""Ledger operators: de-duplication, as-of cut-offs and paid-to-date totals.

Both ledgers can deliver a row twice (same id, identical row). They are
de-duplicated on their id after the cut-off filter and column pruning, so the
only full shuffle of the ledger moves a few narrow columns keyed by a unique id,
which cannot be skewed. All per-loan totals are then partial aggregates: a loan
holding a large share of all rows is combined map-side before its shuffle.

Totals for several report dates come from one pass: each row is assigned to the
earliest report date on or after its ``trans_date`` and running sums over those
dates give every date's total.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .ranking import dense_rank_of_pairs

# Loans never reported (test and house loans of the servicing view).
EXCLUDED_LOANS = (1, 34, 57, 312)
# Adjustment types left out of paid-to-date (along with a null type).
EXCLUDED_ADJ_TYPES = (4, 15)
# Conversion adjustment type, and the types left out when restating converted loans.
CONVERSION_TYPE = 34
CONVERTED_EXCLUDED_TYPES = (91, 97, 34)

PAID = "decimal(38,4)"


def to_date(d) -> dt.date:
    if isinstance(d, dt.datetime):
        return d.date()
    if isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(str(d))


def normalise_dates(dates: Sequence) -> list[dt.date]:
    """Sorted distinct report dates."""
    out = sorted({to_date(d) for d in dates})
    if not out:
        raise ValueError("at least one report date is required")
    return out


def dates_array(dates: Sequence[dt.date]) -> Column:
    return F.array(*[F.lit(d) for d in dates])


def first_report_date(trans_date: Column, dates: Sequence[dt.date]) -> Column:
    """Earliest report date on or after ``trans_date``; null after the last one."""
    return F.element_at(F.filter(dates_array(dates), lambda d: d >= trans_date), 1)


def dedupe(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per id; copies are identical so any one will do."""
    return df.dropDuplicates([key])


def bank_as_of(bank: DataFrame, as_of: dt.date) -> DataFrame:
    """Bank rows valued on or before ``as_of``."""
    return bank.where(F.col("trans_date") <= F.lit(to_date(as_of)))


def adjustments_kept(adj: DataFrame, excluded_types=EXCLUDED_ADJ_TYPES) -> Column:
    """Adjustment rows that count toward paid-to-date: a type that is not excluded."""
    return F.col("trans_type").isNotNull() & ~F.col("trans_type").isin(list(excluded_types))


def net(paid: Column, charged: Column) -> Column:
    return F.coalesce(paid, F.lit(0)) - F.coalesce(charged, F.lit(0))


def ledger_buckets(bank: DataFrame, adj: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """Per (loan_id, bucket date): bank and adjustment nets, row counts and the first
    bank date of rows whose first report date is the bucket.

    ``adj_net`` leaves out adjustment types 4 and 15, ``adj_net_conv`` the
    types 91, 97 and 34 used when restating converted loans. Bank rows without a
    ``txn_id`` column are taken as they are, free of copies.
    """
    last = max(dates)
    ids = [c for c in ("txn_id",) if c in bank.columns]
    b = (bank.where(F.col("loan_id").isNotNull() & (F.col("trans_date") <= F.lit(last)))
         .select(*ids, "loan_id", "trans_date", "amt_paid", "amt_charged"))
    b = (dedupe(b, "txn_id") if ids else b).select(
        "loan_id", first_report_date(F.col("trans_date"), dates).alias("bucket"),
        net(F.col("amt_paid"), F.col("amt_charged")).cast(PAID).alias("bank_amt"),
        F.lit(1).alias("bank_row"), F.col("trans_date").alias("bank_date"),
        F.lit(None).cast(PAID).alias("adj_amt"), F.lit(None).cast(PAID).alias("adj_conv_amt"),
        F.lit(0).alias("adj_row"), F.lit(0).alias("adj_conv_row"))
    a = (adj.where(F.col("loan_id").isNotNull() & (F.col("trans_date") <= F.lit(last)))
         .select("adj_id", "loan_id", "trans_date", "trans_type", "amt_paid", "amt_charged"))
    kept = adjustments_kept(a)
    kept_conv = adjustments_kept(a, CONVERTED_EXCLUDED_TYPES)
    a = dedupe(a, "adj_id").select(
        "loan_id", first_report_date(F.col("trans_date"), dates).alias("bucket"),
        F.lit(None).cast(PAID).alias("bank_amt"), F.lit(0).alias("bank_row"),
        F.lit(None).cast("date").alias("bank_date"),
        F.when(kept, net(F.col("amt_paid"), F.col("amt_charged"))).cast(PAID).alias("adj_amt"),
        F.when(kept_conv, net(F.col("amt_paid"), F.col("amt_charged"))).cast(PAID).alias("adj_conv_amt"),
        kept.cast("int").alias("adj_row"), kept_conv.cast("int").alias("adj_conv_row"))
    return (b.unionByName(a).groupBy("loan_id", "bucket").agg(
        F.sum("bank_amt").alias("bank_amt"), F.sum("bank_row").alias("bank_rows"),
        F.min("bank_date").alias("bank_date"), F.sum("adj_amt").alias("adj_amt"),
        F.sum("adj_conv_amt").alias("adj_conv_amt"), F.sum("adj_row").alias("adj_rows"),
        F.sum("adj_conv_row").alias("adj_conv_rows")))


def paid_series(bank: DataFrame, adj: DataFrame, dates: Sequence) -> DataFrame:
    """Per (as_of, loan_id) running ledger totals for each report date.

    Columns: as_of, loan_id, bank_net, adj_net, adj_net_conv, bank_rows, adj_rows,
    adj_conv_rows, first_bank_date. A loan appears from the first date on which
    it has any ledger row. Rows per loan are bounded by the number of dates.
    """
    dates = normalise_dates(dates)
    buckets = ledger_buckets(bank, adj, dates)
    if len(dates) == 1:
        # One report date: the bucket totals are the totals; no running sums needed.
        return buckets.select(
            F.col("bucket").alias("as_of"), "loan_id",
            F.coalesce("bank_amt", F.lit(0)).cast(PAID).alias("bank_net"),
            F.coalesce("adj_amt", F.lit(0)).cast(PAID).alias("adj_net"),
            F.coalesce("adj_conv_amt", F.lit(0)).cast(PAID).alias("adj_net_conv"),
            "bank_rows", "adj_rows", "adj_conv_rows", F.col("bank_date").alias("first_bank_date"))
    w = Window.partitionBy("loan_id").orderBy("bucket")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = buckets.select(
        "loan_id", "bucket",
        F.lead("bucket").over(w).alias("next_bucket"),
        F.sum(F.coalesce("bank_amt", F.lit(0))).over(running).alias("bank_net"),
        F.sum(F.coalesce("adj_amt", F.lit(0))).over(running).alias("adj_net"),
        F.sum(F.coalesce("adj_conv_amt", F.lit(0))).over(running).alias("adj_net_conv"),
        F.sum("bank_rows").over(running).alias("bank_rows"),
        F.sum("adj_rows").over(running).alias("adj_rows"),
        F.sum("adj_conv_rows").over(running).alias("adj_conv_rows"),
        F.min("bank_date").over(running).alias("first_bank_date"))
    span = F.filter(dates_array(dates), lambda d: (d >= F.col("bucket")) & (
        F.col("next_bucket").isNull() | (d < F.col("next_bucket"))))
    return cum.select(
        F.explode(span).alias("as_of"), "loan_id",
        F.col("bank_net").cast(PAID).alias("bank_net"), F.col("adj_net").cast(PAID).alias("adj_net"),
        F.col("adj_net_conv").cast(PAID).alias("adj_net_conv"), "bank_rows", "adj_rows",
        "adj_conv_rows", "first_bank_date")


def paid_to_date(bank: DataFrame, adj: DataFrame, as_of) -> DataFrame:
    """Amount paid to date per loan: bank net plus adjustment net, either side 0
    when absent. One row per loan with a qualifying row in either ledger."""
    s = paid_series(bank, adj, [as_of])
    return (s.where((F.col("bank_rows") + F.col("adj_rows")) > 0)
            .select("loan_id", "bank_net", "adj_net",
                    (F.col("bank_net") + F.col("adj_net")).cast(PAID).alias("paid_amt_to_date")))


def first_bank_date(bank: DataFrame, as_of) -> DataFrame:
    """Earliest bank transaction date per loan up to ``as_of``, whatever the amount."""
    return (bank.where(F.col("loan_id").isNotNull() & (F.col("trans_date") <= F.lit(to_date(as_of))))
            .groupBy("loan_id").agg(F.min("trans_date").alias("first_bank_date")))


def converted_loans(adj: DataFrame) -> DataFrame:
    """Loans having a conversion adjustment on any date."""
    return (adj.where((F.col("trans_type") == CONVERSION_TYPE) & F.col("loan_id").isNotNull())
            .select("loan_id").distinct())


def adjustment_loan_rank(adj: DataFrame, as_of) -> DataFrame:
    """Kept adjustments up to ``as_of``, each with the dense rank of its loan id
    (newest id first, null last) within its business."""
    a = adj.where((F.col("trans_date") <= F.lit(to_date(as_of))) & adjustments_kept(adj))
    a = dedupe(a.select("adj_id", "business_id", "loan_id"), "adj_id")
    ranks = dense_rank_of_pairs(a, "business_id", "loan_id", "rnk").toDF("_business", "_loan", "rnk")
    same = F.col("business_id").eqNullSafe(F.col("_business")) & F.col("loan_id").eqNullSafe(F.col("_loan"))
    return a.join(ranks, same).select("adj_id", "business_id", "loan_id", "rnk")


def collections_by_channel(bank: DataFrame, as_of) -> DataFrame:
    """Bank collections per calendar month of value date and payment channel, up to ``as_of``."""
    b = (bank.where(F.col("loan_id").isNotNull() & (F.col("trans_date") <= F.lit(to_date(as_of))))
         .select("txn_id", "loan_id", "trans_date", "amt_paid", "amt_charged", "channel"))
    out = dedupe(b, "txn_id").groupBy(F.trunc("trans_date", "month").cast("date").alias("month"), "channel").agg(
        F.count(F.lit(1)).alias("txns"), F.countDistinct("loan_id").alias("loans"),
        F.sum(F.coalesce("amt_paid", F.lit(0))).cast("decimal(38,2)").alias("paid"),
        F.sum(F.coalesce("amt_charged", F.lit(0))).cast("decimal(38,2)").alias("charged"),
        F.count_if(F.col("amt_charged") > 0).alias("charged_txns"))
    return out.withColumn("net", (F.col("paid") - F.col("charged")).cast("decimal(38,2)"))


def monthly_collections(bank: DataFrame, as_of) -> DataFrame:
    """Bank collections per calendar month of value date up to ``as_of``."""
    b = (bank.where(F.col("loan_id").isNotNull() & (F.col("trans_date") <= F.lit(to_date(as_of))))
         .select("txn_id", "loan_id", "trans_date", "amt_paid", "amt_charged"))
    b = dedupe(b, "txn_id")
    out = b.groupBy(F.trunc("trans_date", "month").cast("date").alias("month")).agg(
        F.count(F.lit(1)).alias("txns"), F.countDistinct("loan_id").alias("loans"),
        F.sum(F.coalesce("amt_paid", F.lit(0))).cast("decimal(38,2)").alias("paid"),
        F.sum(F.coalesce("amt_charged", F.lit(0))).cast("decimal(38,2)").alias("charged"))
    return out.withColumn("net", (F.col("paid") - F.col("charged")).cast("decimal(38,2)"))
