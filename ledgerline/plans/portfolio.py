"""Portfolio reports: how vintages age and lose money, what is due next, and who brought the loans in.

All reports reduce ledger rows to totals per loan or business before anything is
joined to them, so their last steps run on a few rows per vintage, date or person.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import holiday_dates, month_start, report_as_of, weekday
from ..operators import ledger as L
from ..sources.tables import Tables
from .delinquency import DEFAULT_AS_OF, active_series, delinquency_snapshot_daily, owed_adjusted_series, snapshot_series
from .write_offs import WRITE_OFF_TYPE, latest_loans, write_off_totals

MONEY_SUM = "decimal(38,2)"


def _months_between(start: Column, end: Column) -> Column:
    """Calendar months from the month of ``start`` to that of ``end``."""
    return ((F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)).cast("int")


def _total(amount: Column, kind: str) -> Column:
    return F.coalesce(F.sum(amount.cast(kind)), F.lit(0)).cast(kind)


def aging_by_vintage(snap: DataFrame) -> DataFrame:
    """Loans, arrears and balance per loan-date quarter and delinquency band of a snapshot."""
    out = snap.groupBy(F.trunc("loan_date", "quarter").alias("vintage"), "bins_delinquency").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("amt_delinquent").alias("amt_delinquent"),
        F.sum(F.col("loan_balance").cast("double")).alias("loan_balance"))
    whole = F.sum("loan_balance").over(Window.partitionBy("vintage"))
    return out.withColumn("balance_share", F.col("loan_balance") / whole)


def refinance_chain(loans: DataFrame, as_of: dt.date) -> DataFrame:
    """Each business's loans from the earliest on, with the balance each took over and handed on.

    ``carry_gap`` is what a loan carried in less what the one before it forwarded.
    """
    order = Window.partitionBy("business_id").orderBy("loan_date", "loan_id")
    x = owed_adjusted_series(loans, [as_of]).where(F.col("loan_date") <= F.col("as_of"))
    x = (x.withColumn("place", F.row_number().over(order)).withColumn("prior_loan_id", F.lag("loan_id").over(order))
         .withColumn("prior_fwded", F.lag("amt_owed_fwded").over(order)))
    gap = (F.col("carried_over_bal") - F.col("prior_fwded")).cast("decimal(18,2)")
    return x.select("business_id", "loan_id", "place", "loan_date", "prior_loan_id", "carried_over_bal", "prior_fwded",
                    gap.alias("carry_gap"), "amt_owed_fwded", "forwarded_amt", "owed_adj")


def late_postings(bank: DataFrame) -> DataFrame:
    """Per daily run, the bank rows valued by its report date but posted only after the run.

    A row is late for the runs from the first whose report date reaches its value
    date to the day before it was posted. Only late rows are repeated per run, and
    they are summed per loan first.
    """
    posted = F.to_date("posted_at")
    runs = bank.select(posted.alias("run_date")).where("run_date is not null").distinct()
    # Report dates lie two weekdays back, so Friday and Saturday wait four days and Sunday three.
    day = weekday(F.col("trans_date"))
    wait = F.when(day.isin(4, 5), 4).when(day == 6, 3).otherwise(2)
    late = (bank.select("txn_id", "loan_id", F.date_add("trans_date", wait).alias("from"), F.date_sub(posted, 1).alias("to"),
                        L.net(F.col("amt_paid"), F.col("amt_charged")).alias("amount"))
            .where(F.col("loan_id").isNotNull() & (F.col("from") <= F.col("to"))))
    per_loan = L.dedupe(late, "txn_id").groupBy("loan_id", "from", "to").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    per_run = (per_loan.select("loan_id", "n", "amount", F.explode(F.sequence("from", "to")).alias("run_date"))
               .groupBy("run_date", "loan_id").agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"))
               .groupBy("run_date").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("loans"), F.sum("amount").alias("amount")))
    return runs.join(per_run, "run_date", "left").select(
        "run_date", report_as_of(F.col("run_date")).alias("as_of"), F.coalesce("n", F.lit(0)).alias("late_txns"),
        F.coalesce("loans", F.lit(0)).alias("loans"), F.coalesce("amount", F.lit(0)).cast(MONEY_SUM).alias("net_change"))


def payments_due(active: DataFrame, as_of: dt.date, days_ahead: int) -> DataFrame:
    """Payments due per coming date if every active loan pays on schedule until its balance is used up.

    ``active`` has daily_payment, payment_schedule, start_date and loan_balance. Each
    loan gives at most one row per coming date, and these are summed inside each task.
    """
    ahead = [as_of + dt.timedelta(days=i) for i in range(1, days_ahead + 1)]
    closed = set(holiday_dates(as_of, as_of + dt.timedelta(days=days_ahead)))
    open_days = [d for d in ahead if d.weekday() < 5 and d not in closed]
    start = F.coalesce("start_date", F.lit(as_of))
    weekly = F.coalesce(F.lower("payment_schedule") == "weekly", F.lit(False))

    def dates(days: list[dt.date]) -> Column:
        return L.dates_array(days) if days else F.array().cast("array<date>")

    due = F.when(weekly, F.filter(dates(ahead), lambda d: (d >= start) & (F.datediff(d, start) % 7 == 0))).otherwise(
        F.filter(dates(open_days), lambda d: d >= start))
    payment = (F.col("daily_payment") * F.when(weekly, 5).otherwise(1)).cast("decimal(24,4)")
    rows = active.select(payment.alias("payment"), "loan_balance", F.posexplode(due).alias("nth", "due_date"))
    amount = F.least(F.col("payment"), F.col("loan_balance") - F.col("payment") * F.col("nth"))
    return (rows.select("due_date", amount.cast(L.PAID).alias("amount")).where("amount > 0").groupBy("due_date")
            .agg(F.count(F.lit(1)).alias("loans"), F.sum("amount").cast(L.PAID).alias("expected_amount")))


def loss_curves(loans: DataFrame, adj: DataFrame, contracts: DataFrame, as_of: dt.date) -> DataFrame:
    """Written-off amounts by months since the latest loan, summed up per month of that loan."""
    business = (latest_loans(loans, contracts).where(F.col("max_loan_date") <= F.lit(as_of))
                .join(loans.select("loan_id", "loan_amt"), "loan_id").groupBy("business_id")
                .agg(month_start(F.max("max_loan_date")).alias("vintage"), F.sum("loan_amt").alias("loan_amt")))
    lost = adj.where((F.col("trans_type") == WRITE_OFF_TYPE) & (F.col("trans_date") <= F.lit(as_of)))
    lost = L.dedupe(lost.select("adj_id", "business_id", "trans_date", "amt_paid"), "adj_id")
    month = F.greatest(_months_between(F.col("vintage"), F.col("trans_date")), F.lit(0))
    lost = (lost.join(business.select("business_id", "vintage"), "business_id").groupBy("vintage", month.alias("month_on_book"))
            .agg(_total(F.round("amt_paid", 2), MONEY_SUM).alias("write_off_amt")))
    grid = business.groupBy("vintage").agg(F.count(F.lit(1)).alias("businesses"), _total(F.col("loan_amt"), MONEY_SUM).alias("loan_amt"))
    grid = grid.withColumn("month_on_book", F.explode(F.sequence(F.lit(0), _months_between(F.col("vintage"), F.lit(as_of)))))
    so_far = Window.partitionBy("vintage").orderBy("month_on_book").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (grid.join(lost, ["vintage", "month_on_book"], "left")
            .withColumn("write_off_amt", F.coalesce("write_off_amt", F.lit(0)).cast(MONEY_SUM))
            .withColumn("cumulative_amt", F.sum("write_off_amt").over(so_far).cast(MONEY_SUM))
            .select("vintage", "month_on_book", "businesses", "loan_amt", "write_off_amt", "cumulative_amt",
                    F.try_divide(F.col("cumulative_amt").cast("double"), F.col("loan_amt").cast("double")).alias("loss_rate")))


def loans_by_representative(loans: DataFrame, applications: DataFrame, representatives: DataFrame, snap: DataFrame,
                            lost: DataFrame) -> DataFrame:
    """Volume, arrears and write-offs of the loans each representative brought in; loans of nobody share one row."""
    reps = applications.select("app_id", "rep_id").join(representatives.select("rep_id", "rep_name", "rep_type"), "rep_id")
    x = (loans.select("loan_id", "app_id", "loan_amt").join(reps, "app_id", "left")
         .join(snap.select("loan_id", "loan_balance", "amt_delinquent", F.lit(1).alias("active")), "loan_id", "left")
         .join(lost.select("loan_id", "write_off_amt", "write_off"), "loan_id", "left"))
    return x.groupBy("rep_id", "rep_name", "rep_type").agg(
        F.count(F.lit(1)).alias("loans"), _total(F.col("loan_amt"), MONEY_SUM).alias("loan_amt"),
        F.count("active").alias("active_loans"), _total(F.col("loan_balance"), "double").alias("loan_balance"),
        _total(F.col("amt_delinquent"), "double").alias("amt_delinquent"), F.count("write_off").alias("written_off"),
        _total(F.col("write_off_amt"), MONEY_SUM).alias("write_off_amt")).withColumn(
        "write_off_rate", F.col("written_off") / F.col("loans"))


def roll_forward(loans: DataFrame, bank: DataFrame, adj: DataFrame, as_of: dt.date) -> DataFrame:
    """The book's balance from month to month: what loans and refinances added, and what payments and write-offs took off.

    Covers loans with a known amount owed. The last closing balance is what they owe less what they
    have paid, in total. A balance that a refinance takes over leaves in the month of the new loan.
    """
    kind = L.PAID
    newer = Window.partitionBy("business_id").orderBy("rnkactive")
    owed = (owed_adjusted_series(loans, [as_of]).where("loan_date <= as_of")
            .withColumn("next_date", F.lag("loan_date").over(newer)).where("owed_adj is not null"))
    zero = F.lit(0).cast(kind)

    def moves(rows: DataFrame, date: str, **amounts: Column) -> DataFrame:
        names = ("new_owed", "forwarded", "collected", "written_off", "adjusted")
        return rows.groupBy(F.trunc(date, "month").cast("date").alias("month")).agg(
            *[F.sum(F.coalesce(amounts[n].cast(kind), zero)).cast(kind).alias(n) if n in amounts else zero.alias(n) for n in names])

    upto = (F.col("trans_date") <= F.lit(as_of)) & F.col("loan_id").isNotNull()
    own = owed.select("loan_id")
    amount = L.net(F.col("amt_paid"), F.col("amt_charged"))
    # One row per loan and month reaches the join with the loans.
    month = F.trunc("trans_date", "month").cast("date").alias("trans_date")
    paid = (L.dedupe(bank.where(upto).select("txn_id", "loan_id", "trans_date", "amt_paid", "amt_charged"), "txn_id")
            .groupBy("loan_id", month).agg(F.sum(amount).alias("bank")).join(own, "loan_id", "left_semi"))
    changed = (L.dedupe(adj.where(upto & L.adjustments_kept(adj)), "adj_id").groupBy("loan_id", month).agg(
        F.sum(F.when(F.col("trans_type") == WRITE_OFF_TYPE, amount)).alias("lost"),
        F.sum(F.when(F.col("trans_type") != WRITE_OFF_TYPE, amount)).alias("other")).join(own, "loan_id", "left_semi"))
    found = (moves(owed, "loan_date", new_owed=F.col("owed_adj") + F.col("forwarded_amt"))
             .union(moves(owed.where("next_date is not null"), "next_date", forwarded=F.col("forwarded_amt")))
             .union(moves(paid, "trans_date", collected=F.col("bank")))
             .union(moves(changed, "trans_date", written_off=F.col("lost"), adjusted=F.col("other"))))
    months = found.agg(F.explode(F.sequence(F.min("month"), F.trunc(F.lit(as_of), "month").cast("date"), F.expr("interval 1 month"))).alias("month"))
    parts = [c for c in found.columns if c != "month"]
    table = months.join(found.groupBy("month").agg(*[F.sum(c).alias(c) for c in parts]), "month", "left").select(
        "month", *[F.coalesce(c, zero).cast(kind).alias(c) for c in parts])
    change = F.col("new_owed") - F.col("forwarded") - F.col("collected") - F.col("written_off") - F.col("adjusted")
    # One row per month is left, so one task can add them up.
    closing = F.sum(change).over(Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)).cast(kind)
    table = table.withColumn("closing_balance", closing)
    return table.select("month", (F.col("closing_balance") - change).cast(kind).alias("opening_balance"), *parts, "closing_balance")


def month_ends(as_of: dt.date, first: int = 24, last: int = 13) -> list[dt.date]:
    """The last weekday of each month from ``first`` to ``last`` months before that of ``as_of``."""
    out = []
    for back in range(first, last - 1, -1):
        index = as_of.year * 12 + as_of.month - back
        day = dt.date(index // 12, index % 12 + 1, 1) - dt.timedelta(days=1)
        out.append(day - dt.timedelta(days=max(day.weekday() - 4, 0)))
    return out


def provision(series: DataFrame, adj: DataFrame, as_of: dt.date, past: list[dt.date], within_days: int = 365) -> DataFrame:
    """Expected loss of each delinquency band of a snapshot, from what the band's loans lost after ``past`` snapshots.

    ``series`` holds the snapshots of all these dates.
    """
    lost = L.dedupe(adj.where((F.col("trans_type") == WRITE_OFF_TYPE) & F.col("loan_id").isNotNull())
                    .select("adj_id", "loan_id", "trans_date", "amt_paid"), "adj_id")
    # A write-off counts for each past date that it follows closely enough; there are as many rows as dates at most.
    dates = F.filter(L.dates_array(past), lambda d: (d < F.col("trans_date")) & (F.datediff("trans_date", d) <= within_days))
    lost = lost.select("loan_id", F.explode(dates).alias("date"), "amt_paid").groupBy("loan_id", "date").agg(F.sum("amt_paid").alias("loss"))
    now = F.col("date") == F.lit(as_of)
    balance, loss = F.col("loan_balance").cast("double"), F.coalesce(F.col("loss").cast("double"), F.lit(0.0))
    bands = series.join(lost, ["loan_id", "date"], "left").groupBy("bins_delinquency").agg(
        _total(F.when(~now, balance), "double").alias("past_balance"), _total(F.when(~now, loss), "double").alias("past_loss"),
        F.count_if(now).alias("loans"), _total(F.when(now, balance), "double").alias("loan_balance"))
    rate = F.try_divide("past_loss", "past_balance")
    return bands.select("bins_delinquency", "past_balance", "past_loss", rate.alias("loss_rate"), "loans", "loan_balance",
                        (F.col("loan_balance") * rate).alias("provision"))


# ---------------------------------------------------------------- jobs on a folder of tables


def portfolio_roll_forward(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, base_dir)
    return roll_forward(t.loans, t.bank_transactions, t.adjustments, L.to_date(as_of))


def loss_provision(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t, as_of = Tables(spark, base_dir), L.to_date(as_of)
    past = month_ends(as_of)
    series = snapshot_series(spark, t.loans, t.bank_transactions, t.adjustments, [*past, as_of])
    return provision(series.select("loan_id", "date", "bins_delinquency", "loan_balance"), t.adjustments, as_of, past)


def arrears_aging_by_vintage(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return aging_by_vintage(delinquency_snapshot_daily(spark, base_dir, as_of))


def refinance_chains(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return refinance_chain(Tables(spark, base_dir).loans, L.to_date(as_of))


def late_posting_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_postings(Tables(spark, base_dir).bank_transactions)


def expected_collections(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, days_ahead: int = 91) -> DataFrame:
    t, as_of = Tables(spark, base_dir), L.to_date(as_of)
    return payments_due(active_series(t.loans, t.bank_transactions, t.adjustments, [as_of]), as_of, days_ahead)


def write_off_loss_curves(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, base_dir)
    return loss_curves(t.loans, t.adjustments, t.contracts, L.to_date(as_of))


def rep_loan_performance(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, base_dir)
    return loans_by_representative(t.loans, t.applications, t.representatives, delinquency_snapshot_daily(spark, base_dir, as_of),
                                   write_off_totals(t.adjustments, t.contracts, t.loans))
