"""As-of delinquency snapshot of every active loan, and the reports built on it.

One lazy plan computes the snapshot for any list of report dates: the ledgers
are scanned, de-duplicated and aggregated once, loans are expanded to one row
per date (the date list is a bounded parameter), and business days are counted in
closed form. Single-date jobs are the one-element case.

Step order (which amounts feed the balance, the active filter and the
remaining term) follows the servicing rules:

1. rank each business's loans and adjust the amount owed;
2. join paid-to-date and the first bank date; balance and active filter use the
   unrestated amount;
3. restate converted loans, then expected amount, arrears, calendar days,
   bands and remaining term use the restated amount.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import banding as B
from ..functions.calendar import business_days_between, holiday_dates, month_start, report_as_of_py
from ..functions.text import lenient_date
from ..operators import ledger as L
from ..operators import servicing as S
from ..session import new_work_dir
from ..sources.sinks import ensure_partitioned_table, replace_slice, replace_slices, slices_present
from ..sources.tables import Tables
from .month_totals import ledger_from_totals, update_month_totals

DEFAULT_AS_OF = dt.date(2020, 8, 14)
UPLOAD_TYPES = ("daily", "historical")

SNAPSHOT_COLUMNS = [
    "loan_id", "business_id", "loan_date", "first_trans", "first_bank_date", "loan_amt", "loan_term",
    "owed_amt", "carried_balance", "fee", "forwarded_amt", "owed_adj", "paid_amt_to_date",
    "loan_balance", "daily_payment", "days", "weeks", "expected_amount", "amt_delinquent",
    "calendar_days", "delinquent_payments", "payment_type", "bins_delinquency", "revenue_bins",
    "revenue_bins2", "years_in_business_bins", "credit_score_bins", "credit_score2_bins",
    "credit_score", "credit_score2", "years_in_business", "revenue", "application_type",
    "industry1", "industry2", "industry3", "industry4", "representative_type", "date",
    "remaining_term", "expected_payments", "paid_payments",
]


def _check_weekdays(dates: Sequence[dt.date]) -> None:
    bad = [d for d in dates if d.weekday() >= 5]
    if bad:
        raise ValueError(f"report dates must be weekdays: {bad}")


def owed_adjusted_series(loans: DataFrame, dates: Sequence[dt.date],
                         excluded=L.EXCLUDED_LOANS) -> DataFrame:
    """Loans (less the excluded ids) for each report date, ranked per business,
    with forwarded_amt and owed_adj."""
    x = (loans.where(~F.col("loan_id").isin(list(excluded)))
         .withColumn("as_of", F.explode(L.dates_array(dates))))
    x = S.rank_active(x)
    fwd, owed = S.owed_adjusted(F.col("rnkactive"), F.col("amt_owed"), F.col("refinancing_fee"),
                                F.col("carried_over_bal"), F.col("refinanced_interest"),
                                F.col("amt_owed_fwded"))
    return x.withColumn("forwarded_amt", fwd).withColumn("owed_adj", owed)


def active_series(loans: DataFrame, bank: DataFrame, adj: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """Active loans per report date with balance, start date and ledger totals."""
    owed = owed_adjusted_series(loans, dates)
    paid = L.paid_series(bank, adj, dates)
    x = owed.join(paid, ["as_of", "loan_id"], "left")
    has_paid = (F.col("bank_rows") + F.col("adj_rows")) > 0
    x = (x.withColumn("first_trans", lenient_date(F.col("first_transaction")))
         .withColumn("first_bank_date", F.when(F.col("bank_rows") > 0, F.col("first_bank_date")))
         .withColumn("start_date", F.coalesce("first_bank_date", "first_trans"))
         .withColumn("paid_amt_to_date",
                     F.coalesce(F.when(has_paid, F.col("bank_net") + F.col("adj_net")), F.lit(0))
                     .cast(L.PAID))
         .withColumn("paid_restated",
                     F.when((F.col("bank_rows") + F.col("adj_conv_rows")) > 0,
                            F.col("bank_net") + F.col("adj_net_conv")).cast(L.PAID))
         .withColumn("loan_balance", (F.col("owed_adj") - F.col("paid_amt_to_date")).cast(L.PAID)))
    return x.where((F.col("loan_date") <= F.col("as_of")) & (F.col("daily_payment") > 1)
                   & (F.col("loan_balance") > 1))


def snapshot_series(spark: SparkSession, loans: DataFrame, bank: DataFrame, adj: DataFrame,
                    dates: Sequence, floor_arrears: bool = True, keep_work: bool = False) -> DataFrame:
    """The 42-column snapshot for every report date in ``dates``, with
    ``date`` = the report date (relabel it for month-labelled loads).

    ``floor_arrears=False`` reproduces the published job, whose arrears of
    prepaid loans go negative. ``keep_work=True`` keeps intermediate columns
    (as_of, start_date, rnkactive, minutes_behind, paid_restated, ...).
    """
    dates = L.normalise_dates(dates)
    _check_weekdays(dates)
    x = active_series(loans, bank, adj, dates)

    conv = L.converted_loans(adj).withColumn("converted", F.lit(True))
    x = x.join(conv, "loan_id", "left")
    x = x.withColumn("paid_restated", F.when(F.col("converted"), F.col("paid_restated")))
    paid = F.coalesce(F.col("paid_restated"), F.col("paid_amt_to_date")).cast(L.PAID)
    x = x.withColumn("paid_final", paid)

    # Business days: closed-form weekday count less the holidays of the span,
    # a literal array bounded by the number of years covered.
    holidays = holiday_dates(dt.date.fromisoformat(S.COUNTING_START), max(dates))
    x = x.withColumn("payment_type", F.lower("payment_schedule"))
    weekly = F.coalesce(F.col("payment_type") == "weekly", F.lit(False))
    bdays = business_days_between(F.col("start_date"), F.col("as_of"), holidays)
    days, weeks = S.elapsed_dues(F.col("start_date"), F.col("first_bank_date"), F.col("as_of"), weekly, bdays)
    x = x.withColumn("weekly", weekly).withColumn("days", days).withColumn("weeks", weeks)

    expected = S.expected_amount(F.col("daily_payment"), F.col("days"), F.col("weeks"), F.col("weekly"))
    expected = S.apply_overrides(expected, F.col("loan_id"), F.col("days"), F.col("as_of"))
    x = x.withColumn("expected_amount", S.cap(expected, F.col("owed_adj")))
    x = x.withColumn("amt_delinquent", S.amount_delinquent(F.col("expected_amount"), F.col("owed_adj"),
                                                           F.col("paid_final"), floor=floor_arrears))
    x = x.withColumn("delinquent_payments", F.col("amt_delinquent") / F.col("daily_payment").cast("double"))
    minutes, cal_days = S.calendar_days_behind(F.col("delinquent_payments"), F.col("as_of"))
    x = x.withColumn("minutes_behind", minutes).withColumn("calendar_days", cal_days)

    x = (x.withColumn("bins_delinquency", B.band(F.col("calendar_days"), B.DELINQUENCY))
         .withColumn("revenue_bins", B.band(F.col("annual_revenue"), B.REVENUE))
         .withColumn("revenue_bins2", B.band(F.col("annual_revenue"), B.REVENUE_COARSE))
         .withColumn("years_in_business_bins", B.band(F.col("years_in_business"), B.YEARS_IN_BUSINESS))
         .withColumn("credit_score_bins", B.band(F.col("credit_score"), B.CREDIT))
         .withColumn("credit_score2_bins", B.band(F.col("credit_score2"), B.CREDIT)))

    x = (x.withColumn("remaining_term", S.remaining_term(F.col("calcloan_term"), F.col("loan_date"),
                                                         F.col("as_of"), F.col("owed_adj"),
                                                         F.col("paid_final"), F.col("daily_payment")))
         .withColumn("expected_payments", F.coalesce(F.col("days"), F.col("weeks")).cast("double"))
         .withColumn("paid_payments", F.col("paid_final").cast("double") / F.when(
             F.col("weekly"), F.col("daily_payment") * 5).otherwise(F.col("daily_payment")).cast("double")))

    out = x.select(
        "loan_id", "business_id", "loan_date", "first_trans", "first_bank_date", "loan_amt",
        F.col("calcloan_term").alias("loan_term"), F.col("amt_owed").alias("owed_amt"),
        F.col("carried_over_bal").alias("carried_balance"), F.col("refinancing_fee").alias("fee"),
        "forwarded_amt", "owed_adj", F.col("paid_final").alias("paid_amt_to_date"), "loan_balance",
        "daily_payment", "days", "weeks", "expected_amount", "amt_delinquent", "calendar_days",
        "delinquent_payments", "payment_type", "bins_delinquency", "revenue_bins", "revenue_bins2",
        "years_in_business_bins", "credit_score_bins", "credit_score2_bins", "credit_score",
        "credit_score2", "years_in_business", F.col("annual_revenue").alias("revenue"),
        F.col("app_type").alias("application_type"), "industry1", "industry2", "industry3", "industry4",
        F.col("rep_type").alias("representative_type"), F.col("as_of").alias("date"),
        "remaining_term", "expected_payments", "paid_payments",
        *([F.col("as_of"), "start_date", "rnkactive", "minutes_behind", "paid_restated", "weekly",
           F.col("paid_amt_to_date").alias("paid_unrestated")] if keep_work else []))
    return _no_infinity(out)


def _no_infinity(df: DataFrame) -> DataFrame:
    """Infinite doubles become null (a guard; active loans have payments above 1)."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() == "double":
            c = F.when(F.abs(c) == F.lit(float("inf")), F.lit(None).cast("double")).otherwise(c).alias(f.name)
        cols.append(c)
    return df.select(*cols)


def snapshot(spark: SparkSession, loans: DataFrame, bank: DataFrame, adj: DataFrame, as_of,
             floor_arrears: bool = True, keep_work: bool = False) -> DataFrame:
    return snapshot_series(spark, loans, bank, adj, [as_of], floor_arrears, keep_work)


def snapshot_label(upload_type: str, run_date: dt.date) -> tuple[dt.date, dt.date]:
    """(as_of, date label) of a run: daily labels by the report date, historical
    by the first day of the run month; both compute amounts as of the report date."""
    if upload_type not in UPLOAD_TYPES:
        raise ValueError(f"upload type must be one of {UPLOAD_TYPES}, got {upload_type!r}")
    as_of = report_as_of_py(run_date)
    label = as_of if upload_type == "daily" else run_date.replace(day=1)
    return as_of, label


# ---------------------------------------------------------------- reports


def band_summary(snap: DataFrame) -> DataFrame:
    """Loans, delinquent loans, arrears and balance per delinquency band."""
    rank = B.band_rank(F.col("calendar_days"), B.DELINQUENCY)
    return (snap.withColumn("band_rank", rank).groupBy("bins_delinquency").agg(
        F.first("band_rank", ignorenulls=True).cast("int").alias("band_rank"),
        F.count(F.lit(1)).alias("loans"),
        F.count(F.when(F.col("amt_delinquent") > 0, 1)).alias("delinquent_loans"),
        F.sum("amt_delinquent").alias("amt_delinquent"),
        F.sum(F.col("loan_balance").cast("double")).alias("loan_balance")))


def trend(snap_series: DataFrame) -> DataFrame:
    return snap_series.groupBy("date", "bins_delinquency").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("amt_delinquent").alias("amt_delinquent"),
        F.sum(F.col("loan_balance").cast("double")).alias("loan_balance"))


def roll_rates(snap_series: DataFrame, from_date, to_date) -> DataFrame:
    """Band transitions of loans active at ``from_date``; loans gone by
    ``to_date`` move to 'inactive'."""
    a = snap_series.where(F.col("date") == F.lit(from_date)).select(
        "loan_id", F.col("bins_delinquency").alias("from_band"), "amt_delinquent")
    b = snap_series.where(F.col("date") == F.lit(to_date)).select(
        "loan_id", F.col("bins_delinquency").alias("to_band_raw"), F.lit(True).alias("present"))
    j = a.join(b, "loan_id", "left")
    to_band = F.when(F.col("present").isNull(), F.lit("inactive")).otherwise(F.col("to_band_raw"))
    return j.groupBy("from_band", to_band.alias("to_band")).agg(
        F.count(F.lit(1)).alias("loans"), F.sum("amt_delinquent").alias("amt_delinquent_from"))


def arrears_by_segment(snap: DataFrame) -> DataFrame:
    return (snap.groupBy("revenue_bins", "years_in_business_bins", "credit_score_bins").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count(F.when(F.col("amt_delinquent") > 0, 1)).alias("delinquent_loans"),
        F.sum("amt_delinquent").alias("amt_delinquent"),
        F.sum(F.col("loan_balance").cast("double")).alias("loan_balance"),
        F.avg("calendar_days").alias("mean_calendar_days"))
        .withColumn("delinquent_share", F.col("delinquent_loans") / F.col("loans"))
        .select("revenue_bins", "years_in_business_bins", "credit_score_bins", "loans",
                "delinquent_loans", "amt_delinquent", "loan_balance", "delinquent_share",
                "mean_calendar_days"))


def arrears_by_industry(snap: DataFrame) -> DataFrame:
    return snap.groupBy("industry2").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("amt_delinquent").alias("amt_delinquent"),
        F.sum(F.col("loan_balance").cast("double")).alias("loan_balance"),
        F.count(F.when(F.col("calendar_days") >= 30, 1)).alias("loans_30_plus"))


# ---------------------------------------------------------------- jobs on a folder of tables


def _tables(spark, base_dir):
    t = Tables(spark, base_dir)
    return t.loans, t.bank_transactions, t.adjustments


def delinquency_snapshot_daily(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily snapshot of every active loan as of ``as_of`` (labelled ``as_of``)."""
    return snapshot(spark, *_tables(spark, base_dir), L.to_date(as_of))


def delinquency_snapshot_historical(spark: SparkSession, base_dir: str,
                                    run_date=dt.date(2020, 8, 18)) -> DataFrame:
    """Month-labelled snapshot of a run: amounts as of the run's report date,
    labelled with the first day of the run month."""
    as_of, label = snapshot_label("historical", L.to_date(run_date))
    return snapshot(spark, *_tables(spark, base_dir), as_of).withColumn("date", F.lit(label))


def delinquency_snapshot_literal(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Snapshot with arrears of prepaid loans left negative, as the published job does."""
    return snapshot(spark, *_tables(spark, base_dir), L.to_date(as_of), floor_arrears=False)


DEFAULT_SERIES = (dt.date(2020, 6, 30), dt.date(2020, 7, 15), dt.date(2020, 7, 31), dt.date(2020, 8, 14))


def delinquency_snapshot_backfill(spark: SparkSession, base_dir: str, dates=DEFAULT_SERIES) -> DataFrame:
    """Snapshot series for a list of past report dates, one slice per date."""
    return snapshot_series(spark, *_tables(spark, base_dir), dates)


def delinquency_band_summary(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return band_summary(delinquency_snapshot_daily(spark, base_dir, as_of))


def delinquency_trend(spark: SparkSession, base_dir: str, dates=DEFAULT_SERIES) -> DataFrame:
    return trend(snapshot_series(spark, *_tables(spark, base_dir), dates))


def delinquency_roll_rates(spark: SparkSession, base_dir: str, from_date=dt.date(2020, 7, 15),
                           to_date=dt.date(2020, 8, 14)) -> DataFrame:
    from_date, to_date = L.to_date(from_date), L.to_date(to_date)
    if not from_date < to_date:
        raise ValueError("from_date must be before to_date")
    series = snapshot_series(spark, *_tables(spark, base_dir), [from_date, to_date])
    return roll_rates(series, from_date, to_date)


def arrears_by_segment_report(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return arrears_by_segment(delinquency_snapshot_daily(spark, base_dir, as_of))


def arrears_by_industry_report(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return arrears_by_industry(delinquency_snapshot_daily(spark, base_dir, as_of))


# ---------------------------------------------------------------- intermediate views


def _work(spark, base_dir, as_of):
    return snapshot(spark, *_tables(spark, base_dir), L.to_date(as_of), keep_work=True)


def loan_owed_adjusted(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each loan's rank within its business as of ``as_of`` and its adjusted amount owed."""
    t = Tables(spark, base_dir)
    return owed_adjusted_series(t.loans, [L.to_date(as_of)]).select(
        "loan_id", "business_id", "rnkactive", "forwarded_amt", "owed_adj")


def loan_paid_to_date(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, base_dir)
    return L.paid_to_date(t.bank_transactions, t.adjustments, L.to_date(as_of))


def first_bank_payment_date(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return L.first_bank_date(Tables(spark, base_dir).bank_transactions, L.to_date(as_of))


def active_loan_balances(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    x = active_series(*_tables(spark, base_dir), [L.to_date(as_of)])
    return x.select("loan_id", "business_id", "loan_date", "first_trans", "first_bank_date",
                    "start_date", "owed_adj", "paid_amt_to_date", "loan_balance")


def converted_loan_restatement(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    w = _work(spark, base_dir, as_of)
    return w.where(F.col("paid_restated").isNotNull()).select("loan_id", "paid_restated")


def loan_elapsed_dues(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _work(spark, base_dir, as_of).select("loan_id", "payment_type", "days", "weeks")


def loan_arrears(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _work(spark, base_dir, as_of).select("loan_id", "paid_amt_to_date", "expected_amount",
                                                "amt_delinquent", "delinquent_payments")


def loan_calendar_days_behind(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _work(spark, base_dir, as_of).select("loan_id", "minutes_behind", "calendar_days")


def loan_risk_bands(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _work(spark, base_dir, as_of).select(
        "loan_id", "bins_delinquency", "revenue_bins", "revenue_bins2", "years_in_business_bins",
        "credit_score_bins", "credit_score2_bins")


def loan_remaining_term(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _work(spark, base_dir, as_of).select("loan_id", "remaining_term", "expected_payments",
                                                "paid_payments")


def adjustment_loan_rank(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return L.adjustment_loan_rank(Tables(spark, base_dir).adjustments, L.to_date(as_of))


def monthly_collections(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return L.monthly_collections(Tables(spark, base_dir).bank_transactions, L.to_date(as_of))


def collections_by_channel(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Monthly bank collections and returned-payment charges per payment channel, to see which channels pay."""
    return L.collections_by_channel(Tables(spark, base_dir).bank_transactions, L.to_date(as_of))


def holiday_calendar(spark: SparkSession, base_dir: str, start="2009-01-01", end=None) -> DataFrame:
    """Observed holidays from ``start`` to ``end`` (default: the last bank value date)."""
    from ..functions.calendar import holiday_calendar as cal

    if end is None:
        last = Tables(spark, base_dir).bank_transactions.agg(F.max("trans_date").alias("end"))
        return _holidays_until(spark, start, last)
    return cal(spark, start, end)


def _holidays_until(spark: SparkSession, start, last: DataFrame) -> DataFrame:
    """Holidays up to a one-row end-date table, keeping the end date lazy."""
    from ..functions.calendar import _holiday_rows

    start_col = F.to_date(F.lit(str(start)))
    days = last.select(F.explode(F.sequence(F.date_sub(start_col, 7), F.date_add(F.col("end"), 7))).alias("day"),
                       F.col("end"))
    return (days.select(F.explode(_holiday_rows(F.col("day"))).alias("h"), "end")
            .where(F.col("h.holiday_date").between(start_col, F.col("end")))
            .select("h.holiday_date", "h.holiday"))


def report_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """One run per calendar day with posted ledger rows, with its report date and labels."""
    from ..functions.calendar import report_as_of

    runs = (Tables(spark, base_dir).bank_transactions
            .select(F.to_date("posted_at").alias("run_date")).distinct())
    as_of = report_as_of(F.col("run_date"))
    return runs.select("run_date", as_of.alias("as_of"), as_of.alias("daily_date"),
                       month_start(F.col("run_date")).alias("historical_date"))


# ---------------------------------------------------------------- loads into snapshot tables


def load_snapshot(spark: SparkSession, base_dir: str, upload_type: str, run_date, table: str,
                  location: str, totals: str | None = None) -> DataFrame:
    """Compute a run's snapshot and replace its slice of ``table``.

    With ``totals``, a name, monthly bank totals are kept under it beside the snapshots: the
    run then reads only ledger months that rows were posted to since the last run, and
    the report date's own. Rows posted after ``run_date`` do not count.

    ``upload_type`` is 'daily' (slice labelled by the report date) or
    'historical' (slice labelled by the first of the run month); any other
    type is rejected before anything is read.
    """
    as_of, label = snapshot_label(upload_type, L.to_date(run_date))
    loans, bank, adj = _tables(spark, base_dir)
    if totals:
        months = update_month_totals(spark, bank, run_date, totals, f"{location}_{totals}")
        bank = ledger_from_totals(months, bank, as_of, run_date)
    snap = snapshot(spark, loans, bank, adj, as_of).withColumn("date", F.lit(label))
    replace_slice(spark, table, snap, location, label)
    return spark.table(table).where(F.col("date") == F.lit(label))


def backfill_snapshots(spark: SparkSession, base_dir: str, dates: Sequence, table: str, location: str,
                       replace: bool = False, dates_per_commit: int = 12) -> list[dt.date]:
    """Write the snapshot of each report date as its own slice of ``table``.

    Dates whose slice already exists, in the catalog or only under ``location``,
    are skipped unless ``replace``. The rest are computed and committed
    ``dates_per_commit`` at a time, so a stopped run loses one group at most and a
    restart does just the missing dates. A date without active loans gets an empty
    slice and counts as done. Returns the dates written.
    """
    wanted = L.normalise_dates(dates)
    _check_weekdays(wanted)
    if not wanted:
        return []
    tables = _tables(spark, base_dir)
    ensure_partitioned_table(spark, table, snapshot_series(spark, *tables, wanted[:1]), location, "date")
    done = set() if replace else slices_present(spark, table)
    todo = [d for d in wanted if d not in done]
    for i in range(0, len(todo), dates_per_commit):
        group = todo[i:i + dates_per_commit]
        replace_slices(spark, table, snapshot_series(spark, *tables, group), location, group)
    return todo


def _loaded(spark: SparkSession, snap: DataFrame, labels: Sequence[dt.date], table: str | None, location: str | None) -> DataFrame:
    """Replace the slices of ``labels`` and return them as read back, by default in a new table of the work folder."""
    location = location or f"{new_work_dir(spark, 'snapshots')}/slices"
    table = table or location.split("/")[-2].replace("-", "_")
    replace_slices(spark, table, snap, location, labels)
    return spark.table(table).where(F.col("date").isin(list(labels))).select(SNAPSHOT_COLUMNS)


def daily_snapshot_load(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, table: str | None = None,
                        location: str | None = None) -> DataFrame:
    """Compute the daily snapshot, replace its slice of ``table`` and return it."""
    return _loaded(spark, delinquency_snapshot_daily(spark, base_dir, as_of), [L.to_date(as_of)], table, location)


def historical_snapshot_load(spark: SparkSession, base_dir: str, run_date=dt.date(2020, 8, 18), table: str | None = None,
                             location: str | None = None) -> DataFrame:
    """Compute a run's month-labelled snapshot, replace that month's slice of ``table`` and return it."""
    label = snapshot_label("historical", L.to_date(run_date))[1]
    return _loaded(spark, delinquency_snapshot_historical(spark, base_dir, run_date), [label], table, location)


def snapshot_series_load(spark: SparkSession, base_dir: str, dates=DEFAULT_SERIES, table: str | None = None,
                         location: str | None = None) -> DataFrame:
    """Compute the snapshots of past report dates, replace their slices of ``table`` and return them."""
    return _loaded(spark, delinquency_snapshot_backfill(spark, base_dir, dates), L.normalise_dates(dates), table, location)
